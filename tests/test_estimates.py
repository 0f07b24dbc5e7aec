"""Tests for sketch error bounds and for model performance against baselines on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from motorledger.analytics.refinancing import (
    approx_distinct_vehicles,
    lender_long_run_share,
)
from motorledger.models import lender, lien_flag
from motorledger.models.forecast import forecast_daily_registrations
from motorledger.models.segments import SHARE_FEATURES, showroom_segments
from motorledger.models.training import PRIOR_STRENGTHS
from motorledger.quality.deliveries import approx_reporting_delay
from motorledger.quality.lookups import approx_top_unmapped
from motorledger.sinks.store import Store
from tests.builders import make_records
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    sort_rows,
    to_sorted_tuples,
)


def compute_exact_rows(query_name, input_dir):
    return sort_rows(
        row.values() for row in run_reference_query(query_name, input_dir).to_pylist()
    )


def get_current_registrations(input_dir):
    return {
        row["src_row"]: row
        for row in run_reference_query("current_registrations", input_dir).to_pylist()
    }


def test_approx_distinct_vehicles_are_within_five_percent(
    spark, on_all_inputs, inputs_of
):
    def check(input_dir):
        estimates = to_sorted_tuples(approx_distinct_vehicles(spark, input_dir))
        for estimate, exact in zip(
            estimates,
            compute_exact_rows("exact_distinct_vehicles", input_dir),
            strict=True,
        ):
            assert estimate[:3] == exact[:3]
            assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)

    on_all_inputs(check)
    liens = [
        (f"V{n}", year) for year in (1, 2) for n in range(year * 20_000, year * 50_000)
    ]
    check(inputs_of(lien_history=make_records("vehicle_id reg_year", *liens)))


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, on_all_inputs):
    def check(input_dir):
        delays = defaultdict(list)
        for department, delay in compute_exact_rows("reporting_delays", input_dir):
            delays[department].append(delay)
        for department, *stats in approx_reporting_delay(spark, input_dir).collect():
            days = np.array(delays.pop(department))
            assert stats[:3] == [len(days), (days > 30).sum(), days.max()]
            for quantile, estimate in zip((0.5, 0.9, 0.99), stats[3:]):
                assert estimate in days
                assert (days < estimate).mean() <= quantile + 0.005
                assert (days <= estimate).mean() >= quantile - 0.005
        assert not delays

    on_all_inputs(check)


def test_approx_top_unmapped_finds_heavy_hitters_despite_long_tail(
    spark, on_all_inputs, inputs_of
):
    def check(input_dir):
        counts = dict(compute_exact_rows("unknown_creditor_counts", input_dir))
        total = sum(counts.values())
        heavy_hitters = approx_top_unmapped(spark, input_dir).collect()
        assert {key for key in counts if counts[key] > total / 200} <= {
            row[0] for row in heavy_hitters
        }
        for key, estimate, reported_total in heavy_hitters:
            assert reported_total == total
            assert abs(estimate - counts[key]) <= total / 400 <= counts[key]

    on_all_inputs(check)
    creditor_ids = [*[1] * 400, *[2] * 120, *range(10, 50_000), *[3] * 25_000]
    check(inputs_of(registrations=[{"creditor_id": key} for key in creditor_ids]))


def test_long_run_shares_match_closed_form_solution(spark, on_all_inputs):
    def check(input_dir):
        transitions = compute_exact_rows("holder_moves", input_dir)
        holder_ids = sorted({holder for _, holder, _ in transitions})
        counts = np.zeros((len(holder_ids) + 1, len(holder_ids)))
        for previous_holder, holder, lien_count in transitions:
            counts[
                [*holder_ids, None].index(previous_holder), holder_ids.index(holder)
            ] = lien_count
        transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        visits = np.linalg.solve(
            np.eye(len(holder_ids)) - 0.85 * transition_probs[:-1].T,
            transition_probs[-1],
        )
        expected = np.array(
            list(zip(holder_ids, transition_probs[-1], visits / visits.sum()))
        )
        actual = np.array(to_sorted_tuples(lender_long_run_share(spark, input_dir)))
        assert actual == pytest.approx(expected, 1e-8)

    on_all_inputs(check)


def test_lien_probabilities_are_valid_and_depend_only_on_features(spark, on_all_inputs):
    def check(input_dir):
        registrations = get_current_registrations(input_dir)
        probabilities = {}
        for prediction in lien_flag.predict_missing_lien_flag(
            spark, input_dir
        ).collect():
            row = registrations.pop(prediction.src_row)
            label = {"SI": 1, "NO": 0}.get(row["lien_1"])
            split = (
                "unlabelled"
                if label is None
                else "test" if row["file_month"] else "train"
            )
            assert (prediction.label, prediction.split_name) == (label, split)
            features = tuple(row[name] for name in lien_flag.FEATURES)
            assert (
                0
                < probabilities.setdefault(features, prediction.probability)
                == prediction.probability
                < 1
            )
        assert not registrations

    on_all_inputs(check)


def test_lien_probability_is_one_half_without_training_rows(spark, inputs_of):
    rows = make_records("src_file lien_1", ("15.032022", "SI"), ("year", None))
    predictions_df = lien_flag.predict_missing_lien_flag(
        spark, inputs_of(registrations=rows)
    )
    assert to_sorted_tuples(predictions_df, "probability") == [(0.5,)] * 2


def test_lien_model_beats_brand_rate_baseline(spark, medium_dir, output_dir):
    predictions_df = lien_flag.predict_missing_lien_flag(spark, medium_dir, output_dir)
    held_out = to_sorted_tuples(
        predictions_df.where("split_name = 'test'"), "label", "probability"
    )
    log_loss = np.mean(
        [-math.log(prob if label else 1 - prob) for label, prob in held_out]
    )
    scores = Store(spark, output_dir).read("lien_flag_scores").first()
    assert scores.log_loss == pytest.approx(log_loss)
    assert scores.log_loss < scores.baseline_log_loss
    assert scores.prior_rows in PRIOR_STRENGTHS and scores.iterations > 0


def test_imputed_lenders_are_top_lenders_or_other(spark, on_all_inputs):
    def check(input_dir):
        liens = {
            n: row
            for n, row in get_current_registrations(input_dir).items()
            if row["lien_1"] == "SI"
        }
        names = {n: row["creditor_name"] for n, row in liens.items()}
        names = {n: name.upper() for n, name in names.items() if name is not None}
        train_counts = Counter(
            name for n, name in names.items() if not liens[n]["file_month"]
        )
        classes = [
            *sorted(train_counts, key=lambda name: (-train_counts[name], name))[:20],
            "OTHER",
        ]
        predictions = lender.impute_missing_lender(spark, input_dir).collect()
        assert sorted(row.src_row for row in predictions) == sorted(liens)
        for row in predictions:
            name = names.get(row.src_row)
            assert row.label == (name if name in [*classes, None] else "OTHER")
            assert row.predicted_lender in classes and 0 <= row.confidence <= 1

    on_all_inputs(check)


def test_lender_accuracy_is_comparable_to_brand_mode_baseline(
    spark, medium_dir, output_dir
):
    predictions_df = lender.impute_missing_lender(spark, medium_dir, output_dir)
    held_out = to_sorted_tuples(
        predictions_df.where("split_name = 'test'"), "label", "predicted_lender"
    )
    scores = Store(spark, output_dir).read("lender_scores").first()
    assert scores.accuracy == pytest.approx(
        np.mean([label == predicted for label, predicted in held_out])
    )
    assert scores.accuracy >= scores.baseline_accuracy - 0.03


def test_forecast_beats_constant_baseline(spark, medium_dir, output_dir):
    forecast = forecast_daily_registrations(spark, medium_dir, output_dir).collect()
    rows = [
        row
        for row in get_current_registrations(medium_dir).values()
        if row["in_market"]
    ]
    counts = Counter(
        (row["aliased_brand"], row["reg_date"]) for row in rows if row["reg_date"]
    )
    brands = {brand for brand, day in counts if day <= date(2022, 4, 30)} - {None}
    assert Counter(row.brand for row in forecast) == dict.fromkeys(brands, 61)
    for brand, day, units, actual in forecast:
        assert 0 <= units < math.inf
        assert actual == (counts[brand, day] if day <= date(2022, 6, 15) else None)
    scores = Store(spark, output_dir).read("forecast_scores").first()
    assert scores.error <= 0.9 * scores.baseline_error


def test_forecast_uses_full_history_without_future_leakage(spark, inputs_of):
    def run_forecast(*rows):
        input_dir = inputs_of(
            registrations=make_records("brand reg_year reg_month reg_day", *rows)
        )
        return to_sorted_tuples(
            forecast_daily_registrations(spark, input_dir).drop("actual_units")
        )

    history = [("KIA", 2022, 4, 29), ("ANCIENT", 1000, 1, 1)]
    history_forecast = run_forecast(*history)
    assert len(history_forecast) == 2 * 61
    assert (
        run_forecast(*history, ("KIA", 2022, 5, 1), ("NEW", 2022, 5, 2))
        == history_forecast
    )

    def mean_units(rows, brand):
        return np.mean([units for name, _, units in rows if name == brand])

    steady_history = [("KIA", 2022, 4, day) for day in range(1, 31)] * 10
    forecast = run_forecast(
        *steady_history, ("ANCIENT", 1000, 1, 1), ("OLD", 2021, 1, 15)
    )
    assert (
        mean_units(forecast, "KIA") == pytest.approx(10, rel=0.01)
        and mean_units(forecast, "OLD") > 0
    )


def test_each_showroom_is_assigned_to_nearest_centroid(spark, on_all_inputs):
    def check(input_dir):
        segments = showroom_segments(spark, input_dir).toArrow().sort_by("showroom")
        assert_same_rows(
            segments.drop_columns("segment_no"),
            run_reference_query("showroom_profiles", input_dir),
        )
        points = np.column_stack([segments[feature] for feature in SHARE_FEATURES])
        labels = segments["segment_no"].to_numpy()
        num_segments = min(4, len(set(map(tuple, points))))
        assert list(dict.fromkeys(labels)) == list(range(1, num_segments + 1))
        centroids = np.array(
            [points[labels == n + 1].mean(axis=0) for n in range(num_segments)]
        )
        for point, label in zip(points, labels):
            distances = np.linalg.norm(centroids - point, axis=1)
            assert distances[label - 1] <= distances.min() + 1e-6

    on_all_inputs(check)
