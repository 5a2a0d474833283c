"""Compare each query's result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barframe.plans.segments import MIN_ROWS_CONFIG_KEY
from barframe.queries import get_all_queries, get_reference_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Return futures for the selected queries, run concurrently because a small query mostly uses a single core."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(request, outcomes, name, data):
    assert_same_rows(
        outcomes[name, data].result(),
        run_sql(get_reference_sql(QUERIES[name]), request.getfixturevalue(data)),
    )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(outcomes, name, data):
    assert outcomes[name, data].result().num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "intraday_indicators",
        "downsample_chart_series",
        "request_live_quote",
        "sector_return_totals",
    ],
)
def test_query_matches_reference_sql_with_segmented_series(
    spark, configure, market, name
):
    configure(MIN_ROWS_CONFIG_KEY, 1)
    assert_same_rows(
        QUERIES[name](spark, market), run_sql(get_reference_sql(QUERIES[name]), market)
    )
