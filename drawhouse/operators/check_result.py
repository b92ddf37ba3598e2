"""Result of a data quality check: its output rows and pass/fail status."""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame

from drawhouse.sources.scratch import materialize_with_metrics


class CheckFailed(UserWarning):
    """Warning for a failed check; use `warnings.simplefilter("error", CheckFailed)` to raise it."""

    def __init__(self, result: "CheckResult"):
        super().__init__(f"{result.name}: {result.failure_qtty} failure(s)")
        self.result = result


@dataclass(frozen=True)
class CheckResult:
    name: str
    rows: DataFrame
    failure_qtty: int

    @property
    def passed(self) -> bool:
        return self.failure_qtty == 0

    @property
    def failures(self) -> DataFrame:
        return get_failing_rows(self.rows)

    def signal(self) -> DataFrame:
        """Warn with `CheckFailed` if the check failed, and return its rows either way."""
        if not self.passed:
            warnings.warn(CheckFailed(self), stacklevel=2)
        return self.rows


def _failure_condition(df: DataFrame) -> str:
    return "NOT passed_flg" if "passed_flg" in df.columns else "true"


def get_failing_rows(df: DataFrame) -> DataFrame:
    """Return the rows where `passed_flg` is false. Without that column, every row is a failure."""
    return df.where(_failure_condition(df)).drop("passed_flg")


def run_check(name: str, df: DataFrame) -> CheckResult:
    """Materialize a check's rows and count its failures in the same pass."""
    failure_count_expr = f"count_if({_failure_condition(df)})"
    materialized, metrics = materialize_with_metrics(
        df, failure_qtty=failure_count_expr
    )
    return CheckResult(name, materialized, metrics["failure_qtty"])
