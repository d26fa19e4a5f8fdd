"""Data-quality rules evaluated as one Spark aggregation.

A rule set is a list of `Rule` objects.  Each rule contributes aggregate
columns (its violation count); `evaluate` computes every rule of a set in a
single `groupBy(...).agg(...)` pass over the data and then turns the one wide
row per group into one row per rule.  A rule passes when it has no
violations; `enforce` raises before anything is published when one fails.

Rule text follows the rule language of the original jobs, for example
'IsPrimaryKey "id"' or 'ColumnValues "latitude" between -90 and 90'.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.numbers import in_range

PASSED = "Passed"
FAILED = "Failed"


class QualityGateError(RuntimeError):
    """Raised when a rule set fails; carries the failed outcome rows."""

    def __init__(self, message: str, failed: list[dict]):
        super().__init__(message)
        self.failed = failed


@dataclass(frozen=True)
class Rule:
    """Base class: `violations()` is an aggregate Column over the rows."""

    def text(self) -> str:
        raise NotImplementedError

    def violations(self) -> Column:
        raise NotImplementedError


def _quoted(cols: Sequence[str]) -> str:
    return " ".join(f'"{c}"' for c in cols)


@dataclass(frozen=True)
class IsPrimaryKey(Rule):
    """The columns together are unique and have no null part.

    Violations are rows minus distinct fully non-null key tuples, so every
    null-bearing row and every extra copy counts once.
    """

    columns: tuple[str, ...]

    def text(self) -> str:
        return f"IsPrimaryKey {_quoted(self.columns)}"

    def violations(self) -> Column:
        return F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in self.columns])


@dataclass(frozen=True)
class IsComplete(Rule):
    """The column is never null; empty text passes."""

    column: str

    def text(self) -> str:
        return f'IsComplete "{self.column}"'

    def violations(self) -> Column:
        return F.count_if(F.col(self.column).isNull())


@dataclass(frozen=True)
class ColumnValues(Rule):
    """Numeric values lie between the bounds; null and NaN offend."""

    column: str
    lo: float
    hi: float
    inclusive: bool = True

    def text(self) -> str:
        return f'ColumnValues "{self.column}" between {_num(self.lo)} and {_num(self.hi)}'

    def violations(self) -> Column:
        return F.count_if(~in_range(F.col(self.column), self.lo, self.hi, self.inclusive))


@dataclass(frozen=True)
class ColumnLength(Rule):
    """Text length in code points lies between the bounds; null offends."""

    column: str
    lo: int
    hi: int
    inclusive: bool = False

    def text(self) -> str:
        return f'ColumnLength "{self.column}" between {self.lo} and {self.hi}'

    def violations(self) -> Column:
        return F.count_if(~in_range(F.length(self.column).cast("double"), self.lo, self.hi, self.inclusive))


def _num(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


# Rules of the cleaning job on its output: key, completeness and ranges.  The
# coordinate bounds are inclusive and the length bounds exclusive, so the
# gate agrees with the cleaning filters.
SILVER_RULES: tuple[Rule, ...] = (
    IsPrimaryKey(("id",)),
    IsComplete("name"),
    ColumnValues("longitude", -180, 180, inclusive=True),
    ColumnValues("latitude", -90, 90, inclusive=True),
    ColumnLength("phone", 7, 17, inclusive=False),
)

# Rules of the summary job on its counts.
GOLD_RULES: tuple[Rule, ...] = (
    IsPrimaryKey(("brewery_type", "state_province", "city")),
    IsComplete("brewery_type"),
    IsComplete("state_province"),
    IsComplete("city"),
)

REPORT_COLUMNS = ["rule", "outcome", "violations", "row_count"]


def evaluate(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """One outcome row per (group, rule): group columns, rule, outcome,
    violations, row_count.  All rules share a single aggregation pass."""
    group_by = list(group_by)
    metrics = [F.count(F.lit(1)).alias("_rows")]
    metrics += [r.violations().alias(f"_v{i}") for i, r in enumerate(rules)]
    wide = df.groupBy(*group_by).agg(*metrics)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.text()).alias("rule"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    long = wide.select(*group_by, F.col("_rows").alias("row_count"), F.inline(entries))
    return long.select(
        *group_by,
        "rule",
        F.when(F.col("violations") == 0, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("outcome"),
        "violations",
        "row_count",
    )


def failures(report: DataFrame) -> DataFrame:
    """The outcome rows that did not pass."""
    return report.where(F.col("outcome") != PASSED)


def enforce(report: DataFrame, stage: str, detail: bool = True) -> None:
    """Raise `QualityGateError` when any rule failed.

    Only the failed rows (at most one per rule and group) reach the driver.
    With `detail` the message lists them, otherwise it gives their number.
    """
    failed = [r.asDict() for r in failures(report).collect()]
    if not failed:
        return
    if detail:
        lines = "; ".join(f"{f['rule']}: {f['violations']} of {f['row_count']}" for f in failed)
        message = f"{stage} quality check failed: {lines}"
    else:
        message = f"{stage} quality check failed: {len(failed)} rule(s)"
    raise QualityGateError(message, failed)


def passing_groups(report: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Groups whose every rule passed (one row per group)."""
    return (
        report.groupBy(*group_by)
        .agg(F.bool_and(F.col("outcome") == PASSED).alias("_ok"))
        .where("_ok")
        .drop("_ok")
    )


def with_context(report: DataFrame, context: str, run_date: Column | str) -> DataFrame:
    """Label outcome rows with the job context and run date for publishing."""
    rd = F.col(run_date) if isinstance(run_date, str) else run_date
    return report.select(
        rd.alias("run_date"),
        F.lit(context).alias("context"),
        "rule",
        "outcome",
        "violations",
        "row_count",
    )
