"""Small synthetic corpora and pure Python reference implementations shared by several tests."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from drawhouse import plain_sql
from tests.building import create_df
from tests.comparing import collect_rows, assert_rows

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ne ti ro su ka mi do le pra sto ven gar ul".split()


def prose(seed, word_qtty: int, syllables=_SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_qtty)
    )


def create_docs_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add extra columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_components(ids, has_edge) -> dict:
    """Map each id to its degree and the smallest id in its connected component."""
    labels, degrees = {node: node for node in ids}, dict.fromkeys(ids, 0)
    for a, b in combinations(ids, 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((labels[a], labels[b]))
            if low != high:
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return {node: (degrees[node], labels[node]) for node in ids}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_statement(
    result, query_name: str, data_dir: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(plain_sql.statement(query_name)).to_arrow_table()
    assert result.columns == expected.column_names
    assert result.toArrow().schema.types == expected.schema.types
    assert_rows(result, collect_rows(expected))


def assert_no_python_udfs(df, capsys) -> str:
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|InArrow", plan)
    return plan
