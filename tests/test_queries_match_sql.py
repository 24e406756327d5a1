"""Test that every query expressible in plain SQL returns the same result as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from airshed.queries.catalog import QUERIES
from airshed.queries.plain_sql import load_statement, list_statement_names
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    generate_messy_readings,
    write_archive,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]

# One representative query for each slicing pattern used by the operators.
SLICED_QUERIES = [
    "enrich_readings",
    "alert_incidents",
    "aqi_change_points",
    "history_range",
    "pollution_episodes",
    "range_request_summaries",
    "time_in_risk_level",
    "network_report_timeline",
    "update_feed",
    "stream_alerts",
]


def build_test_params(default_names: list[str], all_names: list[str]) -> list:
    """Return pytest parameters: `default_names` unmarked, then the rest of `all_names` marked as exhaustive."""
    return [
        *default_names,
        *(
            pytest.param(name, marks=pytest.mark.exhaustive)
            for name in all_names
            if name not in default_names
        ),
    ]


@pytest.fixture(scope="module")
def unruly_archive(tmp_path_factory) -> str:
    requests = [
        (n, timestamp_at(hours=20 + n), "range", "ARDEN", ["1h", "6H", None][n % 3])
        for n in range(20)
    ]
    return write_archive(
        tmp_path_factory.mktemp("unruly"),
        readings=generate_messy_readings(450),
        city_days=[
            ("Arden, Ostria", timestamp_at().date(), 130.0, 1.0, 1.0, None, None)
        ],
        api_requests=[*requests, (99, timestamp_at(), "range", None, "7d")],
        cities=[(1, "Arden", 0.0, 179.9), (2, "Brill", 0.0, -179.9)],
        viewer_positions=[
            (n, timestamp_at(hours=20 + n), 0.0, 179.0 - 358 * (n % 2))
            for n in range(20)
        ],
    )


@pytest.fixture(scope="module")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Compare each selected query with its reference SQL and return the completed futures by query name.

    Comparisons run concurrently because small queries leave most cores idle.
    """

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_statement(name), data_dir
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare_with_sql, name)
            for name in reversed(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", build_test_params(SLICED_QUERIES, QUERIES_WITH_SQL))
def test_query_matches_sql_with_sliced_hot_key(spark, unruly_archive, slice_at, name):
    slice_at(64)
    assert_matches_sql(
        QUERIES[name](spark, unruly_archive), load_statement(name), unruly_archive
    )


@pytest.mark.parametrize(
    "name",
    build_test_params(
        ["dashboard_summary", "cross_city_report", "nearest_city"], list(QUERIES)
    ),
)
def test_query_handles_empty_input(spark, empty_archive, name):
    result_df = QUERIES[name](spark, empty_archive)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, load_statement(name), empty_archive)
    else:
        assert result_df.isEmpty()
