"""Test each built-in query against its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger import queries
from skyledger.queries import feeds, files
from skyledger.session import MAX_CONCURRENT_JOBS
from tests.comparison import assert_same_rows, run_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            if callable(query) and (
                sql := getattr(module, f"{name.upper()}_SQL", None)
            ):
                yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, any_data) -> dict:
    """Return a future for each selected query. Running them concurrently halves the runtime."""
    selected_queries = {
        test.callspec.params["query"]: None
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            query: pool.submit(_compute, query, spark, any_data)
            for query in selected_queries
        }


def _compute(query, spark, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(results, any_data, query, sql):
    assert_same_rows(results[query].result(), run_sql(sql, any_data))


def test_bronze_ingest_parses_files_into_typed_rows(spark, any_data):
    bronze = files.bronze_ingest(spark, any_data).toArrow()
    assert bronze["ingested_at"].null_count == 0
    assert len(bronze["ingested_at"].unique()) <= 1
    assert_same_rows(
        bronze.drop("ingested_at"), run_sql(files.LOADED_FILINGS_SQL, any_data)
    )


def test_bronze_header_ingest_maps_columns_by_name(spark, any_data):
    bronze = feeds.bronze_header_ingest(spark, any_data).toArrow()
    assert bronze["ingested_at"].null_count == 0
    assert_same_rows(
        bronze.drop("ingested_at"), run_sql(feeds.LOADED_FEEDS_SQL, any_data)
    )


def test_update_logs_row_counts_for_every_flow(spark, any_data):
    flows = files.update_event_log(spark, any_data).toArrow()
    assert min(flows["seconds"].to_pylist()) >= 0
    assert_same_rows(
        flows.drop("seconds"), run_sql(files.FLOW_ROW_COUNTS_SQL, any_data)
    )
