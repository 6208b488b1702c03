"""Edge-case tables containing nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import json
from datetime import timedelta
from random import Random

from skyledger.functions.severity import SEVERITIES
from skyledger.schemas import FILING
from tests.builders import cancelled_flight, csv_text, flight, month_file_path, utc

# Spans more than a year, with two year boundaries and one missing month.
MONTHS = [
    "2023-11",
    "2023-12",
    *(f"2024-{n:02d}" for n in range(1, 13) if n != 4),
    "2025-01",
]

_AIRPORTS = ["AAA", "AAA", "BBB", "CCC", "DDD", "aaa", "É😀", ""]
_DELAYS = [
    -60.0,
    -1.0,
    0.0,
    0.5,
    15.0,
    15.5,
    16.0,
    60.0,
    61.0,
    120.0,
    121.0,
    1440.0,
    None,
]
_CAUSE_MINUTES = [None, 0.0, 7.0, 20.5]

_TYPICAL_VALUES = {
    "reporting_airline": ["X1", "X1", "X1", "Y2", "x1", "X1 ", ""],
    "tail_number": ["T1", "T1", "T2", "", None],
    "flight_number": [1, 2, 3],
    "origin": _AIRPORTS,
    "dest": _AIRPORTS,
    "origincityname": ["Alder, AL", "Alder, AL", 'The "Old" Alder', "AAA", None],
    "deststatename": ["Birchland", "", None],
    "crsdeptime": [0, 600, 600, 959, 1400, 2000, 2400],
    "depdelay": _DELAYS,
    "arrdelay": _DELAYS,
    "deptimeblk": [
        "0500-0559",
        "0600-0659",
        "09",
        "10",
        "14",
        "15",
        "19",
        "20",
        " 7",
        "x",
        "",
    ],
    "taxiout": [3.0, 10.0, 25.0, None],
    "distance": [1.0, 499.0, 500.0, 1499.5, 1500.0],
    "carrierdelay": _CAUSE_MINUTES,
    "weatherdelay": _CAUSE_MINUTES,
    "lateaircraftdelay": _CAUSE_MINUTES,
}
_INVALID_OVERRIDES = [
    *({name: None} for name in FILING.names),
    *[{"year": None}] * 3,
    {"year": 2019},
    {"month": 13},
    {"dayofmonth": 0},
    {"dayofweek": 9},
    {"distance": 0.0},
    {"depdelay": -61.0, "arrdelay": 1441.0},
    {"deptime": 2401},
    {"airtime": 86.0},
    {"cancelled": 1.0},
    *[{"diverted": 1.0}] * 3,
]


def _generate_flight(rng: Random, month: str) -> dict:
    day = f"{month}-{rng.choice([1, 2, 29]):02d}"
    row = {name: rng.choice(options) for name, options in _TYPICAL_VALUES.items()}
    if rng.random() < 0.1:
        code = rng.choice(["A", "B", "C", "D", "a", "E", None])
        return cancelled_flight(
            day, **row | {"arrdelay": None, "cancellationcode": code}
        )
    while rng.random() < 0.2:
        row |= rng.choice(_INVALID_OVERRIDES)
    return flight(day, **row)


def _generate_flights(rng: Random) -> list[dict]:
    rows = []
    for month in MONTHS:
        for _ in range(rng.choice([1, 1, 2, 3])):
            ingest_metadata = {
                "ingest_year": month[:4],
                "ingest_month": month[5:],
                "ingested_at": utc(2025, 3, rng.randint(1, 6)),
                "source_file": month_file_path(month, rng.choice(["a", "b"])),
            }
            new_rows = [
                _generate_flight(rng, month) for _ in range(rng.choice([5, 60, 80]))
            ]
            duplicate_rows = rng.choices(rows[-80:] + new_rows, k=20)
            rows += [row | ingest_metadata for row in new_rows + duplicate_rows]
    # The latest version of one month contains only a rejected row.
    rows.append(flight("2024-02-02", origin=None, ingested_at=utc(2025, 3, 9)))
    return rows + [flight("2024-06-01")] * (len(rows) // 2)


def _generate_landing_files(rng: Random) -> list[dict]:
    def make_csv(columns: list[str] = FILING.names, **changes) -> str:
        return csv_text(
            [_generate_flight(rng, "2024-12") | changes for _ in range(8)], columns
        )

    header, body = make_csv().split("\n", 1)
    files = {
        month_file_path("2024-11"): make_csv(),
        month_file_path("2024-11", "empty"): "",
        month_file_path("2024-11", "bare"): header,
        month_file_path("2024-12"): make_csv().replace("\n", "\r\n\r\n"),
        month_file_path("2024-12", "loud"): f"{header.upper()}\n{body}{body}".rstrip(),
        month_file_path("2024-12", "commas"): make_csv().replace("\n", ",\n"),
        month_file_path("2024-12", "words"): make_csv(
            year="soon", flightdate="2024-02-30", taxiin="NaN"
        ),
        month_file_path("2025-02"): make_csv(
            FILING.names[:30], flight_number=2**40, deptime="0705"
        ),
        month_file_path("2025-02", "wide"): make_csv(
            [*FILING.names, "Gate", "", "gate"], Gate="G, 1"
        ),
        month_file_path("2025-02", "ragged"): f'{header}\n2025,2\n,\n"",{"x," * 40}x\n',
        "backup/" + month_file_path("2024-12"): make_csv(),
        "year=2025/month=7/main_flights_2025_7.csv": make_csv(),
        "year=2025/month=03/main_flights_2025_04.csv": make_csv(),
        "year=2025/month=03/a copy + 100% [é].csv": make_csv(),
        "year=2025/month=03/export 10:30.csv": make_csv(),
        "year=2025/month=03/old.csv.gz": make_csv().replace("\n", "\n\t\n \n"),
        "year=2025/month=03/half.csv._COPYING_": make_csv(),
        "loose.csv": make_csv(flightdate=None),
    }
    rows = [
        {"path": p, "modified_at": utc(2025, 4, 1), "content": c}
        for p, c in files.items()
    ]
    return [*rows, rows[0] | {"modified_at": utc(2025, 1, 1), "content": make_csv()}]


def _generate_feed_files(rng: Random) -> list[dict]:
    def make_csv(columns: list[str], num_rows: int = 25) -> str:
        extra_values = {
            "diverted": [0.0, 1.0, 1.0],
            "Div1Airport": ["CCC", "CCC", "ccc", 'C,"C', None],
            "DivReachedDest": ["1", "1", "1.00", "0", " 1", "+1", "yes", None],
            "DivArrDelay": ["10", "-3", "0.25", "1e3", "7.", None],
            "a. b": ["é", " ", None],
            "": ["nameless"],
        }
        rows = [
            _generate_flight(rng, "2024-12")
            | {name: rng.choice(options) for name, options in extra_values.items()}
            for _ in range(num_rows)
        ]
        return csv_text(rows, columns)

    wide_cols = [
        *FILING.names,
        "Div1Airport",
        "DivReachedDest",
        "DivArrDelay",
        "a. b",
        "",
    ]
    header, body = make_csv(wide_cols).split("\n", 1)
    versions = {
        month_file_path("2024-12", "wide"): [
            make_csv(wide_cols),
            make_csv(rng.sample(wide_cols, len(wide_cols)), num_rows=9),
        ],
        month_file_path("2024-12", "marked"): [f"\ufeff{header.upper()}\r\n{body}"] * 2,
        month_file_path("2024-12", "twice"): [
            make_csv([*wide_cols, "DEST", "div1airport"])
        ],
        month_file_path("2025-01", "emptied"): [
            make_csv(wide_cols),
            make_csv(FILING.names[::-1]),
            header,
            "",
        ],
        month_file_path("2025-01", "narrow"): [
            f"{header.partition(',carrierdelay')[0]}\n{body}2025\n"
        ],
        "loose.csv": [make_csv(wide_cols)],
    }
    return [
        {"path": path, "modified_at": utc(2025, 4, day), "content": content}
        for path, contents in versions.items()
        for day, content in enumerate(contents, start=1)
    ]


def _generate_acquisition_events(rng: Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "year": month[:4],
            "month": month[5:],
            "status": rng.choice(
                ["landed", "landed", "not_published", "failed", "Failed", ""]
            ),
            "detail": rng.choice([None, "", "why " * 200]),
            "event_time": utc(2024, rng.choice([1, 12]), 31, 23, 59),
        }
        for run_id in ["run-a", "run-B", "run-é", "run-😀", "run-100%"]
        for month in rng.sample(MONTHS, 9)
    ]
    return rows + rng.sample(rows, 15)


def _generate_event_details(rng: Random) -> str | None:
    counts = [0, 7, 1_234_567, "12", "007", "many", "", 1.5, True, None, 2**63, [1]]
    expectations = [
        {
            "name": rng.choice(
                ["valid_partition", "has_flight_date", "Valid_Partition", None]
            ),
            "passed_records": rng.choice(counts),
            "failed_records": rng.choice(counts),
        }
        for _ in range(rng.randint(0, 3))
    ]
    metrics = {
        rng.choice(["num_output_rows"] * 3 + ["NUM_OUTPUT_ROWS"]): rng.choice(counts)
    }
    progress = {"metrics": metrics, "data_quality": {"expectations": expectations}}
    valid_json = json.dumps({"flow_progress": progress})
    return rng.choice(
        [valid_json] * 6
        + [valid_json[:-1], valid_json + " and more", "{}", "[]", "", None]
    )


def _generate_flow_events(rng: Random) -> list[dict]:
    def make_event(event_id: int) -> dict:
        flow = rng.choice(["lake.gold.a", "lake.gold.b", "lake.silver.c", None])
        messages = [
            *[f"Flow '{flow}' will be executed as COMPLETE_RECOMPUTE."] * 3,
            f"Flow '{flow}' was executed as A. It is now executed as B",
            f"Flow '{flow} executed as ",
            "😀\n" * 200,
            None,
        ]
        update_id = rng.choice(
            [None, *(f"update-{n}" for n in (*range(9), 0, 0, 0, 0))]
        )
        return {
            "event_id": event_id,
            "event_time": utc(2024, 12, 31, 23, 59)
            + timedelta(seconds=rng.randint(0, 30) * 4.7),
            "origin": rng.choice(
                [{"update_id": update_id, "flow_name": flow}] * 9 + [None]
            ),
            "event_type": rng.choice(
                ["flow_progress"] * 2 + ["planning_information", "other"]
            ),
            "level": rng.choice(["INFO", "METRICS", "WARN", "ERROR", "error"]),
            "message": rng.choice(messages),
            "details": _generate_event_details(rng),
        }

    latest_overrides = {
        "event_time": utc(2025, 1, 2),
        "origin": {"update_id": "update-0", "flow_name": None},
    }
    return [make_event(event_id) for event_id in range(1, 600)] + [
        make_event(0) | latest_overrides
    ]


def _generate_run_reports(rng: Random) -> list[dict]:
    def make_row(report_idx: int, seq: int) -> dict:
        rank = rng.choice([1, 1, 1, 1, 2, 3])
        return {
            "run_id": f"run-{report_idx % 15}",
            "generated_at": utc(2024, 12, 20) + timedelta(days=report_idx),
            "section": rng.choice(["1. Verdict", "5. Data quality"]),
            "seq": seq,
            "severity": SEVERITIES[rank - 1],
            "severity_rank": rank,
            "metric": rng.choice(
                ["Overall status", "Rejection rate", "rejection rate"]
            ),
            "value": rng.choice(["OK", "2%", "1.005%", "0.25%", "-1%", "3.%", "4% "]),
            "detail": "",
        }

    return [
        make_row(report_idx, seq)
        for report_idx in range(20)
        for seq in range(120 if report_idx == 19 else 4)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. Duplicates of one flight make up a third of bronze."""
    rng = Random(seed)
    return {
        "flights_raw": _generate_flights(rng),
        "landing_files": _generate_landing_files(rng),
        "ingestion_events": _generate_acquisition_events(rng),
        "flow_events": _generate_flow_events(rng),
        "run_reports": _generate_run_reports(rng),
        "feed_files": _generate_feed_files(rng),
    }
