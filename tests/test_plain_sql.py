"""Tests that queries with a plain SQL equivalent match DuckDB's results on the same tables."""

import pytest

from drawhouse import plain_sql
from drawhouse.registry import QUERIES
from tests.building import make_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name in QUERIES if name in plain_sql.list_statement_names()
]

pytestmark = pytest.mark.filterwarnings(
    "ignore::drawhouse.operators.check_result.CheckFailed"
)


@pytest.mark.parametrize("name", ["order_brand_frequency", "order_brand_triples"])
def test_matches_sql_with_many_brands(spark, tmp_path, name):
    parts = [(part, f"brand {part % 65}") for part in range(200)]
    data_dir = write_tables(tmp_path, **make_edge_case_tables() | {"part": parts})
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", ["unmapped_venues"])
def test_matches_sql_with_many_venue_aliases(spark, tmp_path, name):
    aliases = [(f"SALA {number}", f"GALPAO {number}") for number in range(10_001)]
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"venue_aliases": aliases}
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
