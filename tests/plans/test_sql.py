import duckdb
import pytest

from loadbay.plans import get_all_plans, get_duckdb_queries
from loadbay.sources.snapshot import SCHEMAS
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{tables.folder}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", get_duckdb_queries())
def test_plan_matches_duckdb_query(run, database, name):
    result = run(get_all_plans()[name])
    expected = database.sql(get_duckdb_queries()[name]).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_rows(result, collect_rows(expected), digits=10)
