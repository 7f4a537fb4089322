"""Tests for model quality on held-out tickets and for data leakage."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cupel import catalog
from cupel.desk.tickets import get_latest_tickets
from cupel.ml import breach, category, forecast, queries
from cupel.ml.registry import load_model
from cupel.operators.shapes import create_literal_df
from cupel.plans.inputs import ModelInputs
from cupel.run_times import FORECAST_FROM
from tests.builders import at, create_input_df, ticket
from tests.support import collect_by_key, collect_sorted_rows


def read_quality_metrics(warehouse):
    return collect_by_key(warehouse[catalog.MODEL_QUALITY].read(), "metric", "value")


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.62), ("large_dir", 0.68)]
)
def test_breach_model_auc_and_calibration(
    spark, request, warehouse, tables, least_area
):
    data_dir = request.getfixturevalue(tables)
    scored_pdf = queries.predict_sla_breach(spark, data_dir, warehouse.root).toPandas()
    assert scored_pdf.breach_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna().astype({"is_breached": bool})
    num_positive = labeled_pdf.is_breached.sum()
    num_negative = (~labeled_pdf.is_breached).sum()
    rank_sum = labeled_pdf.breach_probability.rank()[labeled_pdf.is_breached].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= least_area
    assert labeled_pdf.breach_probability.mean() == pytest.approx(
        labeled_pdf.is_breached.mean(), abs=0.1
    )
    assert read_quality_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_saved_breach_model_ignores_post_creation_fields(spark, awkward_dir, warehouse):
    scored_df = queries.predict_sla_breach(spark, awkward_dir, warehouse.root)
    tickets_df = ModelInputs(spark, awkward_dir).tickets(*breach.INPUT_COLUMNS)
    reopened_df = tickets_df.withColumns(
        {"status_label": F.lit("Open"), "updated_at": F.col("due_by")}
    )
    rescored_df = breach.score(load_model(warehouse, breach.MODEL_NAME), reopened_df)
    columns = ("ticket_id", "breach_probability")
    assert set(collect_sorted_rows(scored_df, *columns)) <= set(
        collect_sorted_rows(rescored_df, *columns)
    )


def test_category_model_meets_accuracy_threshold(spark, sample_dir, warehouse):
    scored_pdf = queries.predict_ticket_category(
        spark, sample_dir, warehouse.root
    ).toPandas()
    labeled_pdf = scored_pdf.dropna(subset="category")
    accuracy = (labeled_pdf.category == labeled_pdf.predicted_category).mean()
    assert accuracy >= 0.7
    assert scored_pdf.predicted_category.notna().all()
    assert read_quality_metrics(warehouse)["accuracy"] == pytest.approx(accuracy)


def test_category_model_does_not_truncate_long_descriptions(spark):
    train_rows = [
        ticket(1, category="Print", subject="toner"),
        ticket(2, category="Net", subject="vpn"),
    ]
    model = category.train(
        get_latest_tickets(create_input_df(spark, "raw_tickets", train_rows))
    )
    test_rows = [
        ticket(n, description="- " * 50_000 + word)
        for n, word in enumerate(["TONER", "vpn"])
    ]
    scored_df = category.score(
        model, get_latest_tickets(create_input_df(spark, "raw_tickets", test_rows))
    )
    assert collect_by_key(scored_df, "ticket_id", "predicted_category") == {
        0: "Print",
        1: "Net",
    }


def test_category_model_handles_thousands_of_classes(spark):
    word_expr = "translate(string(id + 100), '0123456789', 'abcdefghij')"
    tickets_df = spark.range(3000).selectExpr(
        "id AS ticket_id",
        "string(id) AS category",
        f"{word_expr} AS subject",
        "'' AS description",
    )
    assert (
        category.quality(category.score(category.train(tickets_df), tickets_df))[
            "accuracy"
        ]
        == 1
    )


def test_models_train_on_single_ticket(spark):
    timestamps = {
        "created_at": "2025-01-01",
        "updated_at": "2025-01-03",
        "due_by": "2025-01-02",
    }
    breached_ticket = ticket(1, status=4, category="A", **timestamps)
    tickets_df = get_latest_tickets(
        create_input_df(spark, "raw_tickets", [breached_ticket])
    )
    assert (
        category.score(category.train(tickets_df), tickets_df)
        .first()
        .predicted_category
        == "A"
    )
    assert (
        breach.score(breach.train(tickets_df), tickets_df).first().breach_probability
        == 1
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir, warehouse):
    volumes_pdf = queries.forecast_ticket_volume(
        spark, large_dir, warehouse.root
    ).toPandas()
    tickets_df = ModelInputs(spark, large_dir).tickets(*forecast.INPUTS).dropna()
    age_days = F.datediff(F.lit(FORECAST_FROM), "created_at")
    baseline = tickets_df.where(age_days.between(1, 28)).count() / 28

    volumes_pdf["error"] = volumes_pdf.forecast_tickets - volumes_pdf.actual_tickets
    daily_pdf = volumes_pdf.groupby("forecast_date")[["error", "actual_tickets"]].sum()
    group_error_share = (
        volumes_pdf.groupby("group_id").error.sum().abs().sum()
        / daily_pdf.actual_tickets.sum()
    )
    assert (
        daily_pdf.error.abs().mean()
        <= 0.7 * (daily_pdf.actual_tickets - baseline).abs().mean()
    )
    assert group_error_share <= 0.35
    assert read_quality_metrics(warehouse) == pytest.approx(
        {
            "daily_mean_absolute_error": daily_pdf.error.abs().mean(),
            "group_error_share": group_error_share,
        }
    )


def test_forecast_ignores_outliers_and_future_data(spark):
    mondays = [at("2025-01-06") + timedelta(weeks=week) for week in range(12)]
    data = [(1, monday) for monday in mondays] * 10 + [(1, mondays[-2])] * 1000
    data += [(1, at("2025-03-31"))] * 3 + [(2, at("2025-04-01")), (3, at("2001-01-01"))]
    tickets_df = create_literal_df(
        spark, data, "group_id bigint, created_at timestamp_ntz"
    )
    rows = collect_sorted_rows(forecast.forecast_volume(tickets_df, date(2025, 3, 31)))
    volumes = {row[:2]: row[2:] for row in rows}
    assert len(volumes) == 2 * 28
    assert volumes[1, date(2025, 3, 31)] == (pytest.approx(10, abs=3), 3)
    assert volumes[1, date(2025, 4, 1)] == (0, 0)
    assert volumes[3, date(2025, 3, 31)] == (pytest.approx(0), 0)
