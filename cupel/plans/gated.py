"""Builds with data quality gates: a model that fails its tests blocks downstream models.

A model with errors is not rolled back, so its output can be inspected. Downstream models are
skipped and keep the rows from their previous build. Warnings do not block the build.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel import catalog
from cupel.bronze.views import TICKET_TEXT_COLUMNS, ticket_view, user_view
from cupel.desk import marts
from cupel.desk.loads import merge_recent_tickets
from cupel.identity.loads import insert_directory_mappings, merge_new_staff
from cupel.operators.shapes import count_rows
from cupel.plans.steps import SKIPPED
from cupel.quality.rules import (
    ERROR,
    PASS,
    WARN,
    Suite,
    get_required_columns,
    store_report,
)
from cupel.quality.suites import STAFF_RULES, TICKET_GATES
from cupel.sources.tables import Table, Warehouse
from cupel.threads import run_concurrently


class ModelOutcome(NamedTuple):
    """A model's build and test result. ``errors`` and ``warnings`` are None if it was skipped."""

    model: str
    status: str
    errors: int | None
    warnings: int | None
    row_count: int


@dataclass(frozen=True)
class Model:
    """Callables that build and read a model. ``read`` returns None if it was never built."""

    build: Callable[[], object]
    read: Callable[[], DataFrame | None]


def run_gated_staff_build(
    warehouse: Warehouse,
    raw_users_df: DataFrame,
    run_time: datetime,
    rules: Suite = STAFF_RULES,
) -> list[ModelOutcome]:
    """Build and test bronze users, staff and the cross-reference, in that order."""
    users_df = user_view(raw_users_df)
    staff_table = warehouse[catalog.STAFF]
    xref_table = warehouse[catalog.STAFF_XREF]

    def build_xref() -> None:
        insert_directory_mappings(xref_table, staff_table.read(), run_time)

    layers = [
        {"bronze_users": Model(lambda: None, lambda: users_df)},
        {
            "staff": Model(
                partial(merge_new_staff, staff_table, users_df, run_time),
                staff_table.read_if_exists,
            )
        },
        {"xref": Model(build_xref, xref_table.read_if_exists)},
    ]
    return run_gated(layers, rules, warehouse[catalog.STAFF_GATE_RESULTS], run_time)


def run_gated_ticket_build(
    warehouse: Warehouse,
    raw_tickets_df: DataFrame,
    run_time: datetime,
    rules: Suite = TICKET_GATES,
) -> list[ModelOutcome]:
    """Build and test bronze tickets, then silver tickets, then the three gold ticket tables."""
    required_cols = get_required_columns(rules["bronze_tickets"])
    bronze_df = ticket_view(
        raw_tickets_df, [name for name in TICKET_TEXT_COLUMNS if name in required_cols]
    )
    silver_table = warehouse[catalog.TICKETS]
    build_silver = partial(merge_recent_tickets, silver_table, raw_tickets_df, run_time)

    def gold_model(
        table: Table, build_mart: Callable[[DataFrame, datetime], DataFrame]
    ) -> Model:
        return Model(
            lambda: table.replace(build_mart(silver_table.read(), run_time)),
            table.read_if_exists,
        )

    layers = [
        {"bronze_tickets": Model(lambda: None, lambda: bronze_df)},
        {"silver_tickets": Model(build_silver, silver_table.read_if_exists)},
        {
            "ticket_summary": gold_model(
                warehouse[catalog.TICKET_SUMMARY], marts.ticket_summary
            ),
            "daily_metrics": gold_model(
                warehouse[catalog.DAILY_METRICS], marts.daily_metrics
            ),
            "sla_performance": gold_model(
                warehouse[catalog.SLA_PERFORMANCE], marts.sla_performance
            ),
        },
    ]
    return run_gated(layers, rules, warehouse[catalog.TICKET_GATE_RESULTS], run_time)


def run_gated(
    layers: Sequence[Mapping[str, Model]],
    rules: Suite,
    results_table: Table,
    run_time: datetime,
) -> list[ModelOutcome]:
    """Build and test each layer in order. Models within a layer must not depend on each other."""
    built_dfs: dict[str, DataFrame] = {}
    outcomes: list[ModelOutcome] = []
    for layer in layers:
        if any(outcome.status == ERROR for outcome in outcomes):
            outcomes += (
                _skipped_outcome(name, model.read()) for name, model in layer.items()
            )
            continue
        run_concurrently(
            results_table.spark, *(model.build for model in layer.values())
        )
        built_dfs |= {name: model.read() for name, model in layer.items()}
        outcomes += _test_models(
            results_table, built_dfs, {name: rules[name] for name in layer}, run_time
        )
    return outcomes


def _skipped_outcome(model: str, existing_df: DataFrame | None) -> ModelOutcome:
    return ModelOutcome(
        model, SKIPPED, None, None, 0 if existing_df is None else existing_df.count()
    )


def _test_models(
    results_table: Table,
    built_dfs: Mapping[str, DataFrame],
    suite: Suite,
    run_time: datetime,
) -> list[ModelOutcome]:
    rule_results, row_counts = run_concurrently(
        results_table.spark,
        lambda: store_report(results_table, built_dfs, suite, run_time).collect(),
        lambda: dict(
            count_rows({model: built_dfs[model] for model in suite}, "model").collect()
        ),
    )
    outcomes = []
    for model in suite:
        statuses = [result.status for result in rule_results if result.model == model]
        errors = statuses.count(ERROR)
        warnings = statuses.count(WARN)
        model_status = ERROR if errors else WARN if warnings else PASS
        outcomes.append(
            ModelOutcome(model, model_status, errors, warnings, row_counts[model])
        )
    return outcomes
