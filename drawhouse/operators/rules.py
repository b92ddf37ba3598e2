"""Declarative data quality rules, evaluated together in one scan per table and one shuffle.

Each rule emits at most one probe record per row. The probe holds the rule's key, as integers if all
key columns are integral and as strings otherwise. Probes are counted by rule and key, and each rule
sets the maximum row count per key. Parent keys are emitted as probes that exempt a key, so foreign
key checks need no join, and skewed keys are partially aggregated before the shuffle.

Pair tables are too large to emit a probe per row, so their rules are `screened`: a prefilter reads
only the rule's columns and drops rows that cannot violate it. Only the remaining rows are probed.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, NumericType, StructType

from drawhouse.functions.keys import KEY_SEPARATOR, NULL_MARKER
from drawhouse.functions.literals import Value, literal_list, literal, struct_of
from drawhouse.operators.frames import (
    create_literal_df,
    project,
    aggregate_by,
    union_all,
)
from drawhouse.operators.kernels import rising_runs
from drawhouse.sources.scratch import broadcast_if_few, materialize_with_metrics

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


@dataclass(frozen=True)
class Rule:
    """A limit of `allowed_rows` rows per `key`, among the rows of `table` that match `applies`.

    Keys that exist in `parent`, a (table, column) pair, are exempt from the limit.
    """

    table: str
    kind: str
    columns: Sequence[str]
    key: Sequence[str]
    applies: str = "true"
    allowed_rows: int = 0
    parent: tuple[str, str] | None = None
    screened: bool = False


def unique(table: str, *columns: str) -> Rule:
    """Require a unique key. Nulls are ignored in a single column and equal in a composite key."""
    condition = f"{columns[0]} IS NOT NULL" if len(columns) == 1 else "true"
    return Rule(table, "unique", columns, columns, condition, allowed_rows=1)


def not_null(table: str, column: str, row_key: Sequence[str]) -> Rule:
    """Require the column to be non-null. Failing rows are identified by `row_key`."""
    return Rule(table, "not_null", [column], row_key, f"{column} IS NULL")


def accepted_values(table: str, column: str, values: Collection[Value]) -> Rule:
    """Require every non-null value of the column to be one of `values`."""
    return Rule(
        table,
        "accepted_values",
        [column],
        [column],
        f"{column} NOT IN ({literal_list(values)})",
    )


def foreign_key(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    kind: str = "foreign_key",
) -> Rule:
    """Require every non-null value of the column to exist in the parent column."""
    condition = f"{column} IS NOT NULL"
    return Rule(
        table, kind, [column], [column], condition, parent=(parent_table, parent_column)
    )


def rules_to_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, using its index as `rule_id`."""
    rows = [
        (
            rule_id,
            rule.table,
            ", ".join(rule.columns),
            rule.kind,
            rule.parent and rule.parent[0],
        )
        for rule_id, rule in enumerate(rules)
    ]
    string_columns = dict.fromkeys(
        ("table_nm", "column_nm", "check_cd", "parent_nm"), "string"
    )
    return create_literal_df(spark, rows, rule_id="int", **string_columns)


def evaluate_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return `key_desc`, `row_qtty` and `failed_flg` for each `rule_id` and checked key."""
    probe_exprs = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        sources = [(rule.table, rule.key, rule.applies, False)]
        if rule.parent:
            parent_table, parent_column = rule.parent
            sources.append((parent_table, [parent_column], "true", True))
        key_types = {
            dict(tables[name].dtypes).get(column)
            for name, key, *_ in sources
            for column in key
        }
        for name, key, condition, is_parent in sources:
            probe_exprs[name].append(
                _rule_key_expr(
                    rule_id, key, condition, is_parent, key_types <= _INTEGER_TYPES
                )
            )

    probes_df = union_all(
        tables[name].selectExpr(f"explode(array({', '.join(structs)})) AS probe")
        for name, structs in probe_exprs.items()
    )
    key_counts_df = aggregate_by(
        probes_df.where("probe IS NOT NULL").select("probe.*"),
        "rule_id",
        "numbers",
        "texts",
        row_qtty="count_if(NOT excuses)",
        excused="max(excuses)",
    )
    max_rows_expr = (
        f"array({literal_list(rule.allowed_rows for rule in rules)})[rule_id]"
    )
    key_parts_expr = "coalesce(texts, cast(numbers AS array<string>))"
    return project(
        key_counts_df,
        "rule_id",
        key_desc=f"array_join({key_parts_expr}, {literal(KEY_SEPARATOR)}, {literal(NULL_MARKER)})",
        row_qtty="row_qtty",
        failed_flg=f"NOT excused AND row_qtty > {max_rows_expr}",
    )


def find_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule and violating key, with the row count for that key."""
    sources = dict(tables)
    effective_rules = list(rules)
    for rule_id, rule in enumerate(rules):
        if rule.screened:
            name = f"{rule.table}/{rule_id}"
            rule = _prune_to_one_field(tables[rule.table], rule)
            sources[name], effective_rules[rule_id] = find_candidate_violations(
                tables, rule
            ), replace(rule, table=name)
    failed_df = evaluate_rules(sources, effective_rules).where("failed_flg")
    violations_df = failed_df.join(
        broadcast(rules_to_df(failed_df.sparkSession, rules)), "rule_id"
    )
    return violations_df.select(
        "table_nm", "column_nm", "check_cd", "key_desc", "row_qtty"
    )


def find_candidate_violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """Return all violating rows, with few false positives if the table is stored in sorted key runs.

    A two-integer key cannot have duplicates within a strictly increasing run, or across runs whose
    ranges do not overlap. This holds for any row order, which only affects the number of runs.
    """
    df = tables[rule.table].where(rule.applies)
    if not {dict(df.dtypes).get(column) for column in rule.key} <= _INTEGER_TYPES:
        return df
    major_expr, *minor_exprs = (f"coalesce(bigint({column}), 0)" for column in rule.key)
    if rule.kind == "unique" and len(minor_exprs) == 1:
        keys_df = project(df, major=major_expr, minor=minor_exprs[0])
        runs_df = keys_df.mapInArrow(rising_runs, "major long, low long, high long")
        overlap_expr = "low <= lag(high) OVER (PARTITION BY major ORDER BY low)"
        candidates_df = project(runs_df, "major", is_doubtful=overlap_expr).where(
            "is_doubtful"
        )
    elif (
        rule.parent
        and dict(tables[rule.parent[0]].dtypes)[rule.parent[1]] in _INTEGER_TYPES
    ):
        parent_keys_df = project(tables[rule.parent[0]], major=rule.parent[1])
        candidates_df = (
            project(df, major=major_expr).distinct().exceptAll(parent_keys_df)
        )
    else:
        return df
    major_keys_df, metrics = materialize_with_metrics(
        candidates_df.select("major").distinct(), row_qtty="count(*)"
    )
    if not metrics["row_qtty"]:
        return df.limit(0)
    return df.join(
        broadcast_if_few(major_keys_df, metrics["row_qtty"]),
        expr(major_expr) == major_keys_df[0],
        "semi",
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total `row_qtty` and the `null_qtty` for each `column_nm`, in a single scan."""
    counts_df = aggregate_by(
        df, row_qtty="count(*)", **{c: f"count_if({c} IS NULL)" for c in columns}
    )
    unpivoted_df = counts_df.unpivot(
        "row_qtty", list(columns), "column_nm", "null_qtty"
    )
    return unpivoted_df.select("column_nm", "row_qtty", "null_qtty")


def _prune_to_one_field(df: DataFrame, rule: Rule) -> Rule:
    """Rewrite a not-null rule on an array of structs to read a single numeric field.

    That field's array is null if and only if the whole array is, and is much cheaper to read.
    """
    if rule.kind != "not_null":
        return rule
    (column,) = rule.columns
    data_type = df.select(column).schema[0].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, StructType)
    ):
        return rule
    numeric_fields = [
        field.name
        for field in data_type.elementType
        if isinstance(field.dataType, NumericType)
    ]
    return (
        replace(rule, applies=f"{column}.`{numeric_fields[0]}` IS NULL")
        if numeric_fields
        else rule
    )


def _rule_key_expr(
    rule_id: int, key: Sequence[str], condition: str, is_parent: bool, is_numeric: bool
) -> str:
    def key_array_expr(sql_type: str, is_used: bool) -> str:
        casts = ", ".join(f"cast({column} AS {sql_type})" for column in key)
        return f"array({casts})" if is_used else f"cast(NULL AS array<{sql_type}>)"

    fields = {
        "rule_id": literal(rule_id),
        "numbers": key_array_expr("bigint", is_numeric),
        "texts": key_array_expr("string", not is_numeric),
        "excuses": literal(is_parent),
    }
    return f"if({condition}, {struct_of(fields)}, NULL)"
