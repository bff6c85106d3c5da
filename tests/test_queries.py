"""Compare the built-in queries with their DuckDB reference SQL."""

from importlib import import_module

import pyarrow.parquet as pq
import pytest

from tests.support import TABLES, assert_same_rows, run_duckdb_query, get_physical_plan
from tickloom.plans.catalog import all_queries

# Physical operators that compare all pairs of rows or evaluate Python UDFs row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for filename in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(f"{odd_dir}/{filename}").empty_table(), folder / filename
        )
    return str(folder)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every write during the test, including intermediate tables."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(df, original_write=df_class.write.fget):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_market_data(spark, data_dir, written_plans, name):
    actual = QUERIES[name](spark, data_dir)
    assert_same_rows(
        actual, run_duckdb_query(data_dir, get_reference_sql(QUERIES[name]))
    )
    plans = [*written_plans, get_physical_plan(actual)]
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_segmented_series(
    spark, odd_dir, tiny_segments, name
):
    expected = run_duckdb_query(odd_dir, get_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    actual = QUERIES[name](spark, empty_dir)
    reference_sql = get_reference_sql(QUERIES[name])
    assert_same_rows(
        actual,
        (
            run_duckdb_query(empty_dir, reference_sql)
            if reference_sql
            else actual.limit(0)
        ),
    )
