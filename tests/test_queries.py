"""Compare each built-in query with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from costward.duckdb_sql import load_query_sql, get_sql_path
from costward.queries import find_queries
from tests.comparison import assert_matches_sql

QUERIES = find_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), load_query_sql(query), data_dir)


@pytest.fixture(
    scope="module", params=["small_dataset", "awkward_dataset", "empty_dataset"]
)
def checks(spark, request):
    """Run the checks for the selected queries concurrently, since each uses only one core."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_file_detection",
        "landing_to_raw_table",
        "payment_percentile_ranks",
        "provider_revision_upsert",
        "specialty_peer_outliers",
        "stream_delivery_sessions",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward_dataset, as_if_huge, name
):
    check(spark, name, awkward_dataset)


@pytest.mark.parametrize("name", ["checked_load", "describe_measures"])
def test_query_matches_reference_sql_without_aqe_ansi_or_auto_broadcast(
    spark, awkward_dataset, setting, name
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.ansi.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    check(spark, name, awkward_dataset)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_and_model_queries_handle_empty_input(spark, empty_dataset, name):
    rows = [tuple(row) for row in QUERIES[name](spark, empty_dataset).collect()]
    assert rows == (
        [("all", None, 0, 0)] if name == "approx_distinct_providers" else []
    )
