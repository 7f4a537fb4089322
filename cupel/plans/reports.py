"""Refresh the report tables from a built warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cupel import catalog
from cupel.crm import queries as crm
from cupel.desk import queries as desk
from cupel.identity import queries as identity
from cupel.quality import queries as quality
from cupel.sources.scratch import scratch_scope
from cupel.sources.tables import Warehouse
from cupel.threads import run_concurrently
from cupel.workforce import queries as workforce

_DATED_REPORTS = (desk.kpi_cards, desk.volume_trend, desk.sla_trend)
REPORTS = (
    *_DATED_REPORTS,
    desk.open_breakdown,
    desk.top_categories,
    workforce.staff_activity,
    workforce.mapping_gaps,
    workforce.sla_by_requester_department,
    workforce.manager_rollup,
    workforce.inactive_staff_open_work,
    crm.deals_by_department,
    quality.orphan_references,
    identity.staff_system_coverage,
)


def refresh_reports(warehouse: Warehouse, run_time: datetime) -> dict[str, DataFrame]:
    """Overwrite the report tables and return them by name. No other table is built or modified."""

    def refresh(report: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        kwargs = {"as_of": run_time} if report in _DATED_REPORTS else {}
        with scratch_scope():
            report_df = report(warehouse.spark, warehouse.root, **kwargs)
            return report.__name__, warehouse[catalog.report(report.__name__)].replace(
                report_df
            )

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(refresh, report) for report in REPORTS)
        )
    )
