"""Declarative data tests. Each rule counts its failures and reports them at a given severity."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from jazida.functions.text import matches_fully
from jazida.operators.frames import explode_structs, make_struct, union_all

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"


@dataclass(frozen=True, eq=False)
class Rule:
    """A data test on one column or a comma-separated list of columns.

    ``failures`` is an aggregate over the table or, if ``source`` is given, over the output of that
    transformation. A failing ``ERROR`` rule marks the run as failed; ``WARN`` only reports.
    Without a ``title``, the test name is built from the rule, model and column names.
    """

    name: str
    column_name: str
    failures: Column
    source: Callable[[DataFrame], DataFrame] | None = None
    severity: str = ERROR
    title: str | None = None

    def titled(self, title: str) -> "Rule":
        """Return a copy of the rule with a custom test name."""
        return replace(self, title=title)

    def as_warning(self) -> "Rule":
        """Return a copy of the rule that warns instead of failing the run."""
        return replace(self, severity=WARN)


def forbid_rows(name: str, column: str, condition: Column) -> Rule:
    """Require that no row matches a condition. Counts matching rows; a null condition passes."""
    return Rule(name, column, count_if(condition))


def expect_empty_result(
    name: str, column: str, query: Callable[[DataFrame], DataFrame]
) -> Rule:
    """Require a query over the table to return no rows. Each returned row is a failure."""
    return Rule(name, column, count("*"), query)


def not_null(*columns: str) -> list[Rule]:
    """Build one not-null rule per column. Empty strings pass."""
    return [forbid_rows("not_null", column, isnull(column)) for column in columns]


def between(column: str, min_value: float, max_value: float) -> Rule:
    """Require values to be within an inclusive range."""
    return forbid_rows("between", column, ~col(column).between(min_value, max_value))


def minimum(column: str, min_value: float) -> Rule:
    """Require values to be at least ``min_value``."""
    return forbid_rows("minimum", column, col(column) < min_value)


def matches(column: str, pattern: str) -> Rule:
    """Require values to fully match a regular expression."""
    return forbid_rows("matches", column, ~matches_fully(col(column), pattern))


def accepted_values(column: str, values: Sequence[str]) -> Rule:
    """Require values to be in the given list. Counts distinct invalid values."""
    invalid_value = when(~col(column).isin(*values), col(column))
    return Rule("accepted_values", column, count_distinct(invalid_value))


def unique(*columns: str) -> Rule:
    """Require unique keys. Counts the keys that occur more than once.

    Nulls in a single-column key are left to ``not_null``; in a composite key they compare equal.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        candidates = df.dropna(subset=columns) if len(columns) == 1 else df
        return candidates.groupBy(*columns).count().filter("count > 1")

    return expect_empty_result("unique", ",".join(columns), find_duplicate_keys)


def unique_and_composite_unique(column: str, other_column: str) -> list[Rule]:
    """Build ``unique(column)`` and ``unique(column, other_column)`` rules that share one scan."""

    def count_per_key(df: DataFrame) -> DataFrame:
        pair_counts = df.groupBy(column, other_column).count().groupBy(column)
        return pair_counts.agg(
            expr("sum(count) AS rows"), expr("count_if(count > 1) AS repeated")
        )

    return [
        Rule(
            "unique",
            column,
            count_if(isnotnull(column) & (col("rows") > 1)),
            count_per_key,
        ),
        Rule(
            "unique",
            f"{column},{other_column}",
            zeroifnull(F.sum("repeated")),
            count_per_key,
        ),
    ]


def relationships(column: str, parent: DataFrame) -> Rule:
    """Check referential integrity against the same column in ``parent``. Counts orphaned rows."""

    def find_orphans(df: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per key so that a hot key cannot skew the join.
        key_counts = df.dropna(subset=column).groupBy(column).count()
        return key_counts.join(parent.select(column).distinct(), column, "anti")

    return Rule("relationships", column, zeroifnull(F.sum("count")), find_orphans)


def run_rules(
    df: DataFrame, rules: Sequence[Rule], model: str | None = None
) -> DataFrame:
    """Return one result row per rule: ``rule``, ``column_name``, ``failures`` and ``status``.

    If ``model`` is given, rows also include the model name and a unique ``test_name``.
    All row-level rules share a single scan.
    """
    results_by_source: dict[Callable | None, list[Column]] = {}
    for rule in rules:
        labels = {"rule": rule.name, "column_name": rule.column_name}
        if model:
            default_name = f"{rule.name}_{model}_{rule.column_name.replace(',', '_')}"
            labels |= {"model": model, "test_name": rule.title or default_name}
        result = make_struct(**labels, failures=rule.failures, status=rule.severity)
        results_by_source.setdefault(rule.source, []).append(result)
    failure_counts = union_all(
        (source(df) if source else df).agg(explode_structs(results))
        for source, results in results_by_source.items()
    )
    return failure_counts.withColumn(
        "status", expr(f"IF(failures = 0, '{PASS}', status)")
    )
