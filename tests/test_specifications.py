"""Check that each query with a reference SQL implementation returns exactly the same rows."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketpanel import catalog
from tests.support import assert_same_rows, run_sql

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.sql_files()]

# Together, these queries cover every input table.
READERS = [
    "factor_panel",
    "universe_from_html",
    "build_prices",
    "union_batches",
    "publish_manifest",
]
GROUPED_RANKING_QUERIES = [
    "bar_revision_history",
    "membership_history",
    "publish_resume",
    "liquidity_rank",
    "cross_section_scores",
    "sector_returns",
    "momentum_quintiles",
    "signal_rank_correlation",
]


def assert_matches_sql(spark, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, catalog.build_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, request) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since each spends most of its time waiting."""
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_sql, spark, awkward_dir, name)
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", READERS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", GROUPED_RANKING_QUERIES)
def test_matches_sql_when_groups_exceed_task_size(spark, awkward_dir, tiny_tasks, name):
    assert_matches_sql(spark, awkward_dir, name)
