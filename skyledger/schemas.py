"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Filing fields, in the column order of the publisher's CSV files.
FILING = build_schema(
    year=INT,
    month=INT,
    dayofmonth=INT,
    dayofweek=INT,
    flightdate=DATE,
    reporting_airline=TEXT,
    tail_number=TEXT,
    flight_number=LONG,
    origin=TEXT,
    origincityname=TEXT,
    originstatename=TEXT,
    dest=TEXT,
    destcityname=TEXT,
    deststatename=TEXT,
    crsdeptime=INT,
    deptime=INT,
    depdelay=DOUBLE,
    deptimeblk=TEXT,
    taxiout=DOUBLE,
    taxiin=DOUBLE,
    crsarrtime=INT,
    arrtime=INT,
    arrdelay=DOUBLE,
    cancelled=DOUBLE,
    cancellationcode=TEXT,
    diverted=DOUBLE,
    crselapsedtime=DOUBLE,
    actualelapsedtime=DOUBLE,
    airtime=DOUBLE,
    distance=DOUBLE,
    carrierdelay=DOUBLE,
    weatherdelay=DOUBLE,
    nasdelay=DOUBLE,
    securitydelay=DOUBLE,
    lateaircraftdelay=DOUBLE,
)

# Natural key that identifies a flight across loads.
FLIGHT_KEY = ("flightdate", "reporting_airline", "flight_number", "origin")

BRONZE = build_schema(
    FILING, source_file=TEXT, ingest_year=TEXT, ingest_month=TEXT, ingested_at=TIMESTAMP
)

# CSV fields outside the filing schema, keyed by their names in the file header.
EXTRA_FIELDS_TYPE = MapType(TEXT, TEXT)

SILVER = build_schema(BRONZE, rejection_reason=TEXT)

LANDING_FILES = build_schema(path=TEXT, modified_at=TIMESTAMP, content=TEXT)

DOWNLOADS = build_schema(
    download_id=LONG,
    feed=TEXT,
    year=TEXT,
    month=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    error_kind=TEXT,
    payload=BinaryType(),
)

ACQUISITION_EVENTS = build_schema(
    run_id=TEXT, year=TEXT, month=TEXT, status=TEXT, detail=TEXT, event_time=TIMESTAMP
)

FLOW_EVENTS = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP,
    origin=build_schema(update_id=TEXT, flow_name=TEXT),
    event_type=TEXT,
    level=TEXT,
    message=TEXT,
    details=TEXT,
)

RUN_REPORTS = build_schema(
    run_id=TEXT,
    generated_at=TIMESTAMP,
    section=TEXT,
    seq=INT,
    severity=TEXT,
    severity_rank=INT,
    metric=TEXT,
    value=TEXT,
    detail=TEXT,
)

STEWARD_RULES = build_schema(
    rule_code=TEXT, rule_name=TEXT, category=TEXT, predicate=TEXT
)
