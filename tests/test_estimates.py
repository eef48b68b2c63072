"""Tests that check approximations against exact results and evaluate models on held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, lit, when

from reeltally.analytics.models.fitting import fit_ridge_regression
from reeltally.analytics.models.run_revenue import predict_run_revenue
from reeltally.analytics.models.theaters import impute_theaters
from reeltally.queries import estimates
from reeltally.queries.estimates import TRAINING_CUTOFF, LAST_COMPLETE_OPENING
from reeltally.queries.snapshot import read_tables
from reeltally.sources.tables import BRONZE_REVENUE, MOVIE_CONTROL
from tests.make import movie, revenue
from tests.support import index_by_key, column, collect_rows, stored, write_tables


def group_by_period(rows, *formats):
    groups = defaultdict(list)
    for row in rows:
        for period in ("all", *map(row["revenue_date"].strftime, formats)):
            groups[period].append(row)
    return groups


def mean_absolute_log_error(pairs):
    return fmean(
        abs(math.log(float(estimate) / float(actual))) for estimate, actual in pairs
    )


def test_approx_title_counts_are_within_three_percent(spark, data_dir):
    actual = index_by_key(estimates.approx_active_titles(spark, data_dir), "period")
    rows_by_period = group_by_period(stored(data_dir, BRONZE_REVENUE), "%Y", "%Y-%m")
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        exact_count = len({row["title"] for row in rows})
        assert actual[period]["row_count"] == len(rows)
        assert actual[period]["title_estimate"] == pytest.approx(exact_count, rel=0.03)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    actual = index_by_key(
        estimates.approx_theater_revenue_quantiles(spark, data_dir), "period"
    )
    rows_with_theaters = [
        row for row in stored(data_dir, BRONZE_REVENUE) if (row["theaters"] or 0) > 0
    ]
    rows_by_period = group_by_period(rows_with_theaters, "%Y-%m")
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        values = sorted(float(row["revenue"]) / row["theaters"] for row in rows)
        assert actual[period]["row_count"] == len(values)
        for percentile in (50, 90, 99):
            low, high = (
                math.ceil(len(values) * (10 * percentile + offset) / 1000)
                for offset in (-5, 5)
            )
            assert (
                values[low - 1] <= actual[period][f"p{percentile}"] <= values[high - 1]
            )


def test_run_revenue_model_beats_opening_week_multiplier_baseline(spark, sample_dir):
    records_by_title = defaultdict(list)
    for row in stored(sample_dir, BRONZE_REVENUE):
        records_by_title[row["title"]].append((row["revenue_date"], row["revenue"]))
    runs = {}
    for title, records in records_by_title.items():
        opening_date = min(records)[0]
        totals = [
            sum(amount for day, amount in records if (day - opening_date).days < n)
            for n in (7, 56)
        ]
        if min(totals) > 0:
            runs[title] = (opening_date, *totals)
    multiplier = median(
        run[2] / run[1] for run in runs.values() if run[0] < TRAINING_CUTOFF
    )
    holdout_runs = {
        t: run
        for t, run in runs.items()
        if TRAINING_CUTOFF <= run[0] <= LAST_COMPLETE_OPENING
    }

    predictions = estimates.predict_run_revenue(spark, sample_dir).collect()

    assert {row.title: row[1:4] for row in predictions} == holdout_runs
    error = mean_absolute_log_error(
        (row.predicted_revenue, row.actual_revenue) for row in predictions
    )
    assert error <= 0.8 * mean_absolute_log_error(
        (run[1] * multiplier, run[2]) for run in holdout_runs.values()
    )


def test_run_revenue_model_does_not_leak_data_after_opening_week(spark, sample_dir):
    (original_df,) = read_tables(spark, sample_dir, BRONZE_REVENUE)
    last_opening = date(2023, 3, 31)
    is_after_opening_week = col("revenue_date") > last_opening + timedelta(days=6)
    perturbed_df = original_df.withColumn(
        "revenue", when(is_after_opening_week, 1).otherwise(col("revenue"))
    )
    before, after = (
        index_by_key(
            predict_run_revenue(df, TRAINING_CUTOFF, last_opening),
            "title",
            "predicted_revenue",
        )
        for df in (original_df, perturbed_df)
    )
    assert after == pytest.approx(before)


def test_theater_imputation_beats_median_baseline(spark, sample_dir):
    rows = stored(sample_dir, BRONZE_REVENUE)
    labeled_rows = [row for row in rows if (row["theaters"] or 0) > 0]
    median_theaters = median(
        row["theaters"] for row in labeled_rows if row["revenue_date"] < TRAINING_CUTOFF
    )
    expected_kinds = {row["id"]: "missing" for row in rows if row["theaters"] is None}
    expected_kinds |= {
        row["id"]: "check"
        for row in labeled_rows
        if row["revenue_date"] >= TRAINING_CUTOFF
    }

    imputed_rows = index_by_key(
        estimates.impute_missing_theaters(spark, sample_dir), "id"
    ).values()

    assert {row["id"]: row["row_kind"] for row in imputed_rows} == expected_kinds
    assert min(row["estimated_theaters"] for row in imputed_rows) >= 1
    holdout_rows = [row for row in imputed_rows if row["row_kind"] == "check"]
    error = mean_absolute_log_error(
        (row["estimated_theaters"], row["theaters"]) for row in holdout_rows
    )
    assert error <= 0.2 * mean_absolute_log_error(
        (median_theaters, row["theaters"]) for row in holdout_rows
    )


def test_theater_imputation_does_not_leak_target_value(spark, samples):
    (original_df,) = read_tables(spark, str(samples / "sf0.001"), BRONZE_REVENUE)
    is_cutoff_date = col("revenue_date") == TRAINING_CUTOFF
    perturbed_df = original_df.withColumn(
        "theaters", col("theaters") * when(is_cutoff_date, 50).otherwise(1)
    )
    before, after = (
        index_by_key(impute_theaters(df, TRAINING_CUTOFF), "id", "estimated_theaters")
        for df in (original_df, perturbed_df)
    )
    changed_ids = column(
        original_df.filter(is_cutoff_date & (col("theaters") > 0)), "id"
    )
    assert changed_ids
    assert [after[record_id] for record_id in changed_ids] == [
        before[record_id] for record_id in changed_ids
    ]


def test_lookup_model_ranks_matched_movies_above_unmatched(spark, sample_dir):
    expected = {}
    for row in stored(sample_dir, MOVIE_CONTROL):
        if row["status"] in ("pending", "retry_pending"):
            expected[row["source_movie_id"]] = ("waiting", None)
        elif (
            row["status"] in ("succeeded", "not_found")
            and row["first_revenue_date"] >= TRAINING_CUTOFF
        ):
            expected[row["source_movie_id"]] = ("check", row["status"] == "succeeded")

    predictions = collect_rows(estimates.predict_lookup_success(spark, sample_dir))

    assert {
        row["source_movie_id"]: (row["row_kind"], row["was_found"])
        for row in predictions
    } == expected
    assert all(0 <= row["match_probability"] <= 1 for row in predictions)
    positive_scores, negative_scores = (
        [row["match_probability"] for row in predictions if row["was_found"] is label]
        for label in (True, False)
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.65
    )


def test_models_predict_with_little_or_no_training_data(spark, odd_dir, tmp_path):
    imputed_df = estimates.impute_missing_theaters(spark, odd_dir)
    estimated_theaters = index_by_key(imputed_df, "id", "estimated_theaters")
    assert (estimated_theaters["109"], estimated_theaters["17"]) == (
        pytest.approx(82, 0.1),
        pytest.approx(10, 0.2),
    )
    probabilities = column(
        estimates.predict_lookup_success(spark, odd_dir), "match_probability"
    )
    assert set(probabilities) == {0.75}

    post_cutoff_rows = [
        revenue(day, f"2023-05-0{day}", "New", theaters=None) for day in (1, 7)
    ]
    folder = write_tables(tmp_path, {BRONZE_REVENUE: post_cutoff_rows})
    predictions = column(
        estimates.predict_run_revenue(spark, folder), "predicted_revenue"
    )
    assert predictions == [pytest.approx(400)]
    assert column(
        estimates.impute_missing_theaters(spark, folder), "estimated_theaters"
    ) == [1, 1]


def test_ridge_regression_fits_ten_rows_without_fallback(spark):
    training_df = spark.range(10).selectExpr(
        "double(id) AS x", "double(3 * id + 1) AS y"
    )
    prediction = fit_ridge_regression(training_df, "y", ["x"], fallback=lit(0.0))
    assert column(training_df.select(prediction.alias("y")), "y") == pytest.approx(
        column(training_df, "y"), abs=1.5
    )


def test_lookup_model_uses_token_seen_once_in_large_vocabulary(spark, tmp_path):
    labeled_movies = [
        movie(f"Word{n} Word{n + 1} Word{n + 2}", status="succeeded")
        for n in range(400)
    ]
    labeled_movies += [movie("Bootleg", status="not_found")]
    pending_movies = [movie("New Bootleg", key=1), movie("New Feature", key=2)]
    folder = write_tables(tmp_path, {MOVIE_CONTROL: labeled_movies + pending_movies})
    predictions_df = estimates.predict_lookup_success(spark, folder)
    probabilities = index_by_key(predictions_df, "source_movie_id", "match_probability")
    assert probabilities[1] < probabilities[2]


def test_lookup_model_predicts_base_rate_when_features_are_constant(spark, tmp_path):
    statuses = ["succeeded"] * 30 + ["not_found"] * 10 + ["pending"]
    queue = [
        movie(f"Unique{key}", key=key, status=status)
        for key, status in enumerate(statuses)
    ]
    predictions_df = estimates.predict_lookup_success(
        spark, write_tables(tmp_path, {MOVIE_CONTROL: queue})
    )
    assert column(predictions_df, "match_probability") == [
        pytest.approx(0.75, abs=0.01)
    ]
