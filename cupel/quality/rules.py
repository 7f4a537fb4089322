"""Declarative data quality rules, and a report that evaluates them in one scan per model."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.operators.shapes import create_literal_df, explode_records, record, union_all
from cupel.sources.tables import Check, Table

PASS, WARN, ERROR = "pass", "warn", "error"

_RULE_SCHEMA = "rule_no int, model string, column_name string, rule string, severity string, counts string"


class QualityError(Exception):
    """Raised when a table fails a rule that it must pass to be published."""


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality check on one column, with the severity to report if it fails."""

    column: str
    severity: str = field(default=ERROR, kw_only=True)

    name: ClassVar[str]
    # How non-null evidence() values are counted as failures: per row ("rows"), per distinct
    # value ("values") or per duplicated value ("repeats").
    counts: ClassVar[str] = "rows"

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the rule reads."""
        return (self.column,)

    @abstractmethod
    def evidence(self) -> Column:
        """Return the per-row string used to count failures, or null for rows to ignore."""


class RowRule(Rule):
    """A rule that is evaluated on each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def evidence(self) -> Column:
        return F.when(self.is_broken(), "")


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class InRange(RowRule):
    """Check that values are within inclusive bounds."""

    low: float = float("-inf")
    high: float = float("inf")
    name = "in_range"

    def is_broken(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class Satisfies(RowRule):
    """Check that a SQL condition on the column is never false. A null result passes."""

    condition: str
    name = "expression"

    def is_broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Check that every non-null value is one of ``values``."""

    values: tuple
    name = "accepted_values"
    counts = "values"

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def evidence(self) -> Column:
        return F.when(self.is_broken(), _as_text(self.column))


@dataclass(frozen=True)
class Unique(Rule):
    """Check that the column contains no duplicate values.

    For a composite key, list its columns in ``together`` and use ``column`` as an arbitrary
    label. Nulls in a composite key compare as equal.
    """

    together: tuple[str, ...] = ()
    name = "unique"
    counts = "repeats"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.together or (self.column,)

    def evidence(self) -> Column:
        if not self.together:
            return _as_text(self.column)
        return F.to_json(F.array(*map(_as_text, self.together)))


@dataclass(frozen=True)
class Relationship(Rule):
    """Check referential integrity: every non-null value exists in column ``key`` of ``parent``."""

    parent: str
    key: str
    name = "relationships"

    def evidence(self) -> Column:
        return _as_text(self.column)


# Maps each model name to its rules.
Suite = Mapping[str, Sequence[Rule]]


def downgrade_to_warnings(suite: Suite, model: str) -> Suite:
    """Return a copy of the suite with all rules for ``model`` set to warning severity."""
    return {**suite, model: [replace(rule, severity=WARN) for rule in suite[model]]}


def get_required_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct columns that the rules read, so a model can be pruned to them."""
    return list(dict.fromkeys(column for rule in rules for column in rule.columns))


def quality_report(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return one row per rule with its ``failures`` and ``status``, including passing rules.

    Failures for all rules are counted in one shuffle, after map-side partial aggregation.
    """
    rule_metadata, failure_dfs = [], []
    for model, rules in suite.items():
        rules_by_no = dict(enumerate(rules, start=len(rule_metadata)))
        failure_dfs += _build_failure_frames(models, model, rules_by_no)
        for rule_no, rule in rules_by_no.items():
            rule_metadata.append(
                (rule_no, model, rule.column, rule.name, rule.severity, rule.counts)
            )
    failure_counts = (
        union_all(failure_dfs)
        .filter("value IS NOT NULL")
        .groupBy("rule_no", "value")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("rule_no")
        .agg(
            F.expr(
                "map('rows', sum(weight), 'values', count(*), 'repeats', count_if(weight > 1))"
            ).alias("tally")
        )
    )
    spark = next(iter(models.values())).sparkSession
    # The counts are safe to broadcast: there is at most one row per rule.
    return (
        create_literal_df(spark, rule_metadata, _RULE_SCHEMA)
        .join(F.broadcast(failure_counts), "rule_no", "left")
        .withColumn("failures", F.expr("coalesce(tally[counts], 0)"))
        .withColumn(
            "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
        )
        .select("model", "column_name", "rule", "failures", "status")
    )


def store_report(
    table: Table,
    models: Mapping[str, DataFrame],
    suite: Suite,
    run_time: datetime,
    label: str = "rows",
) -> DataFrame:
    """Run a suite, append the results to ``table`` and return them."""
    report = quality_report(models, suite).withColumn(
        "run_time", timestamp_literal(run_time)
    )
    return table.append(report.coalesce(1), label).drop("run_time")


def enforce(model: str, rules: Sequence[Rule]) -> Check:
    """Return a check that raises ``QualityError`` if any rule fails with error severity."""

    def check(df: DataFrame) -> None:
        report = quality_report({model: df}, {model: rules})
        if errors := report.filter(F.col("status") == ERROR).collect():
            details = ", ".join(
                f"{row.rule} on {row.column_name} ({row.failures})" for row in errors
            )
            raise QualityError(f"{model} fails {details}")

    return check


def failing_rows(df: DataFrame, key: str, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per ``key`` and violated rule, with the invalid ``value`` as a string."""
    rule_results = (
        record(
            column_name=F.lit(rule.column),
            rule=F.lit(rule.name),
            value=_as_text(rule.column),
            is_broken=rule.is_broken(),
        )
        for rule in rules
    )
    return (
        df.select(key, explode_records(rule_results))
        .filter("is_broken")
        .drop("is_broken")
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return non-null keys of ``child_df`` missing from ``parent_df``, counted in ``child_rows``.

    Both DataFrames must contain only the join key columns, with matching names.
    """
    join_keys = child_df.columns
    key_counts = (
        child_df.dropna().groupBy(*join_keys).agg(F.count("*").alias("child_rows"))
    )
    return key_counts.join(parent_df.distinct(), join_keys, "left_anti")


def _build_failure_frames(
    models: Mapping[str, DataFrame], model: str, rules: Mapping[int, Rule]
) -> list[DataFrame]:
    """Build the DataFrames of ``rule_no``, ``value`` and ``weight`` used to count failures.

    Each relationship rule gets its own DataFrame; all other rules share one.
    """
    df = models[model]
    failure_dfs = []
    rule_structs = []
    for rule_no, rule in rules.items():
        if isinstance(rule, Relationship):
            parent_keys = models[rule.parent].select(_as_text(rule.key).alias("value"))
            orphans = find_orphans(
                df.select(rule.evidence().alias("value")), parent_keys
            )
            failure_dfs.append(
                orphans.toDF("value", "weight").withColumn("rule_no", F.lit(rule_no))
            )
        else:
            rule_structs.append(record(rule_no=F.lit(rule_no), value=rule.evidence()))
    if rule_structs:
        failure_dfs.append(
            df.select(explode_records(rule_structs), F.lit(1).alias("weight"))
        )
    return failure_dfs


def _as_text(column: str) -> Column:
    return F.expr(f"string(`{column}`)")
