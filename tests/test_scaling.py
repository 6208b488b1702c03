"""Tests for the query plan properties and helpers needed to handle large or skewed inputs."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from skyledger.gold.catalog import STANDARD_TABLES
from skyledger.models import flight_outcomes
from skyledger.operators import ordering, versions
from skyledger.queries import analytics, files, gold, operations
from skyledger.queries.common import read_bronze
from skyledger.schemas import LONG, TEXT, build_schema
from skyledger.session import with_size_limits, clone_session, unless_configured
from skyledger.sources import scratch
from skyledger.sources.tables import create_local_df, read_table_stream
from tests.builders import bronze_rows, flight, local_path, get_partition_sizes, values
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def many_ranges(spark):
    """Disable AQE coalescing so that small shuffles keep many partitions, like large ones."""
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", STANDARD_TABLES)
def test_gold_scans_once_and_aggregates_before_shuffle(
    spark, small_data, plan_of, name
):
    plan = plan_of(getattr(gold, name)(spark, small_data))
    operators = steps(plan)
    assert operators.count("Scan") == 1 and "source_file" not in plan
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not [
        operator for operator in operators if "Join" in operator or "Python" in operator
    ]


def test_flight_deduplication_applies_group_limit_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        versions.current_flights(read_bronze(spark, small_data), through="diverted")
    )
    operators = steps(plan)
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert "source_file" not in plan


@pytest.fixture
def sorted_parts(monkeypatch) -> list[int]:
    """Record the row count of each partition sorted when selecting the latest flight records."""
    original = versions.newest_per_flight
    partition_sizes = []

    def record_partition_sizes(df):
        partition_sizes.extend(get_partition_sizes(df))
        return original(df)

    monkeypatch.setattr(versions, "newest_per_flight", record_partition_sizes)
    return partition_sizes


def test_peer_groups_sort_flights_in_small_partitions(spark, bulky_data, sorted_parts):
    airports_df = analytics.airport_peer_groups(spark, bulky_data)
    assert values(airports_df, "airport", "departures") == [("AAA", 1500)]
    assert sorted_parts == [500, 500, 500]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize(
    "model", [analytics.late_arrival_model, analytics.block_time_model]
)
def test_flight_models_sort_flights_in_small_partitions(
    spark, bulky_data, sorted_parts, model
):
    model(spark, bulky_data)
    assert sorted_parts == [500, 500, 500]


@pytest.fixture(scope="module")
def many_flights(spark, tmp_path_factory) -> str:
    """Create a data directory with 600,000 flights that differ only by flight number."""
    data_dir = tmp_path_factory.mktemp("many")
    template_df = bronze_rows(spark, [flight()]).drop("flight_number")
    flights_df = spark.range(600_000).toDF("flight_number").crossJoin(template_df)
    flights_df.write.parquet(str(data_dir / "flights_raw.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("setting", "chosen", "tasks"),
    [
        ("spark.sql.shuffle.partitions", "1", 3),
        ("spark.sql.shuffle.partitions", "5", 5),
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1", 3),
    ],
)
def test_shuffled_flights_are_sorted_in_small_partitions(
    spark, many_flights, monkeypatch, setting, chosen, tasks
):
    monkeypatch.setattr(
        flight_outcomes, "predict_late_arrivals", lambda flights_df, *_: flights_df
    )
    no_coalesce_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    no_coalesce_conf |= {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    session = clone_session(spark, no_coalesce_conf | {setting: chosen})
    sizes = get_partition_sizes(analytics.late_arrival_model(session, many_flights))
    assert (len(sizes), sum(sizes)) == (tasks, 600_000) and max(sizes) <= 250_000
    assert session.conf.get(setting) == chosen


def test_flow_errors_apply_group_limit_before_shuffle(spark, small_data, plan_of):
    operators = steps(plan_of(operations.ops_flow_errors(spark, small_data)))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    "audit", [files.bronze_schema_inference, files.bronze_schema_drift]
)
def test_file_audits_do_not_shuffle_raw_text(spark, empty_data, plan_of, audit):
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", plan_of(audit(spark, empty_data))
    )
    assert shuffle_inputs and not re.search(
        r"\b(content|line|fields?|text)#", " ".join(shuffle_inputs)
    )


def test_silver_month_filter_prunes_partitions(spark, lake, small_data, plan_of):
    lake.silver.catch_up(read_table_stream(spark, small_data, "flights_raw"))
    plan = plan_of(lake.silver.clean().filter("year <=> 2024 AND month IN (3, 4)"))
    assert re.search(r"PartitionFilters: .*folder_year.*folder_month", plan)


def test_row_index_is_contiguous_across_range_partitions(spark, many_ranges):
    indexed_df = ordering.with_row_index(spark.range(500), [desc("id")], "position")
    assert values(indexed_df) == [(number, 499 - number) for number in range(500)]


@pytest.mark.parametrize("block_rows", [2, 50])
def test_blockwise_trailing_aggregates_match_standard_window(
    spark, many_ranges, block_rows
):
    rng = Random(5)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "cold", None]),
            "time": n,
            "size": rng.randint(0, 99),
        }
        for n in range(300)
    ]
    rows = create_local_df(spark, rows, build_schema(key=TEXT, time=LONG, size=LONG))
    total = F.sum("size")
    window_sum = total.over(
        Window.partitionBy("key").orderBy("time").rowsBetween(-6, -1)
    )
    blockwise_df = ordering.with_trailing_aggregates(
        rows, ["key"], ["time"], 6, {"sum": total}, block_rows
    )
    assert_same_rows(blockwise_df, rows.withColumn("sum", window_sum))


def test_materialize_checkpoints_to_shared_directory(spark):
    shared_dir = local_path(scratch.get_shared_folder(spark))
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    _, count = scratch.materialize_counted(spark.range(7))
    assert count == 7 and checkpoint_dir.is_relative_to(shared_dir)
    assert len(set(checkpoint_dir.glob("rdd-*")) - checkpoints_before) == 1


def test_duplicates_are_unchanged_when_candidates_exceed_broadcast_limit(
    spark, awkward_data
):
    bronze_df = read_bronze(spark, awkward_data)
    no_prefilter_df = versions.duplicate_flights(bronze_df, max_suspects=0)
    assert_same_rows(no_prefilter_df, versions.duplicate_flights(bronze_df))


def test_broadcast_hint_applies_only_within_row_limit(spark):
    df = spark.range(1)
    assert scratch.broadcast_if_small(df, scratch.MAX_BROADCAST_ROWS) is not df
    assert scratch.broadcast_if_small(df, scratch.MAX_BROADCAST_ROWS + 1) is df


def test_temporary_defaults_preserve_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with unless_configured(spark, {configured_key: "3", unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1m",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


@pytest.mark.parametrize(
    ("chosen", "held"), [(None, "2048"), ("1g", "2048"), ("1k", "1k")]
)
def test_size_limits_cap_config_and_restore_it_on_exit(spark, chosen, held):
    key = "spark.sql.files.maxPartitionBytes"
    with unless_configured(spark, {key: chosen} if chosen else {}):
        with with_size_limits(spark, {key: 2048}):
            assert spark.conf.get(key) == held
        assert spark.conf.get(key, None) == chosen
