"""Tests for dataset splits and feature engineering, using cases small enough to verify by hand."""

from math import log

import pytest
from pyspark.sql.functions import expr
from pytest import approx

from pricepanel.operators import audits, encoding, features, joins, serving
from pricepanel.operators.calendar import Calendar, Timeline, TooFewPeriods
from pricepanel.operators.quotes import filter_valid_quotes
from pricepanel.plans.inputs import quotations
from pricepanel.schema import OBSERVATION_COLUMNS
from tests.builders import (
    generate_quotes_df,
    make_quote,
    make_quotes_df,
    semester,
    values,
)
from tests.comparison import assert_same_rows, collect_tuples
from tests.work import counted_work


def flat(step, price=100.0, **changes):
    return make_quote(semester(step), price, price, **changes)


def make_filler_series(n_periods, **changes):
    """Build an unrelated series whose only purpose is to populate the calendar."""
    return [
        flat(step, zone_id="OTHER", province="ZZ", **changes)
        for step in range(n_periods)
    ]


@pytest.mark.parametrize(
    ("sizes", "labels"),
    [
        ([20] * 5, ["train", "train", "train", "val", "test"]),
        ([59, 31, 10], ["train", "train", "test"]),
        ([1], ["train"]),
    ],
)
def test_periods_are_assigned_to_splits_by_fraction_of_preceding_rows(
    spark, sizes, labels
):
    rows = [
        flat(step, price=None) for step, size in enumerate(sizes) for _ in range(size)
    ]
    assert [
        row.split for row in Timeline.of(make_quotes_df(spark, *rows)).rows
    ] == labels


def test_calendar_requires_two_periods_for_trend():
    assert Calendar((20241, 20252)).require_trend().target == 20261
    with pytest.raises(TooFewPeriods):
        Calendar((20251,)).require_trend()


def test_filter_valid_quotes_keeps_only_positive_non_inverted_ranges(spark):
    ranges = [(0.0, 5.0), (5.0, 4.0), (None, 5.0), (5.0, None), (5.0, 5.0)]
    valid_df = filter_valid_quotes(
        make_quotes_df(spark, *(make_quote(20201, *bounds) for bounds in ranges))
    )
    assert values(valid_df, "sale_min", "sale_max") == [(5.0, 5.0)]


def test_duplicates_are_averaged_on_log_scale(spark):
    averaged_df = features.average_duplicates(
        make_quotes_df(spark, flat(0, 100.0), flat(0, 400.0))
    )
    assert values(averaged_df, "n_rows", "log_mid") == [(2, approx(log(200)))]


def test_averaging_and_lags_share_one_shuffle_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    quotes_df = generate_quotes_df(spark, n_zones=1000, n_periods=20)
    with counted_work(spark) as metrics:
        assert (
            len(
                collect_tuples(
                    features.build_training_features(quotes_df, by_zone=True)
                )
            )
            == 19_000
        )
    assert metrics.shuffled < 23_000 and metrics.largest_task < 2000


def test_skewed_series_is_pre_aggregated_before_shuffle(spark, monkeypatch):
    quotes_df = generate_quotes_df(spark, n_zones=100, n_periods=20, n_repeats=8000)
    expected = collect_tuples(features.build_training_features(quotes_df))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    with counted_work(spark) as metrics:
        assert_same_rows(
            collect_tuples(features.build_training_features(quotes_df, by_zone=True)),
            expected,
        )
    assert metrics.shuffled < 3500 and metrics.largest_task < 1000


@pytest.mark.parametrize("rows_per_task", [1000, 6], ids=["ordinary", "hot"])
def test_features_handle_null_keys_duplicates_and_empty_input(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task, raising=False)
    null_keys, na_keys = (
        dict.fromkeys(["type_code", "cond", "band"], value) for value in (None, "NA")
    )
    quotes_df = make_quotes_df(
        spark,
        flat(0, 100.0, **null_keys),
        flat(0, 400.0, **na_keys),
        *[flat(1, 300.0, src_row=99, **null_keys)] * 2,
        flat(1, None, **na_keys),
        *(flat(step, zone_id=None) for step in range(2)),
        *make_filler_series(2),
    )
    features_df = features.build_training_features(quotes_df, by_zone=True)
    expected = [
        ("Z1", "NA", log(200), log(300)),
        ("OTHER", "NORMALE", log(100), log(100)),
    ]
    assert_same_rows(
        collect_tuples(
            features_df.select("zone_id", "cond", "lag1_log_mid", "log_mid")
        ),
        expected,
    )
    assert features.build_training_features(
        make_quotes_df(spark), by_zone=True
    ).isEmpty()


def test_stale_rows_are_dropped_but_still_used_for_lags(spark):
    series_rows = [
        flat(0, 1.0),
        flat(1, 2.0),
        flat(5, 8.0),
        flat(10, 64.0),
        flat(11, 70.0),
    ]
    features_df = features.build_training_features(
        make_quotes_df(spark, *series_rows, *make_filler_series(12))
    ).filter("zone_id = 'Z1'")
    assert values(features_df, "period", "lag_gap", "delta1") == [
        (semester(1), 1, None),
        (semester(5), 4, approx(log(2))),
        (semester(11), 1, approx(log(8))),
    ]


def test_series_in_two_bands_lags_within_same_period(spark):
    features_df = features.build_training_features(
        make_quotes_df(spark, flat(0, 9.0, band="C"), flat(0, 5.0))
    )
    assert values(features_df, "band", "lag_gap", "lag1_log_mid") == [
        ("C", 0, approx(log(5)))
    ]


def test_province_trend_is_lagged_by_one_period(spark):
    quotes_df = make_quotes_df(
        spark, flat(0, 100.0), flat(1, 200.0), flat(2, 800.0), flat(3, 900.0)
    )
    trends = values(
        features.build_training_features(quotes_df), "delta_prov", by=["period"]
    )
    assert trends == [None, approx(log(2)), approx(log(4))]


def test_prices_do_not_leak_into_same_or_earlier_period_features(spark, small_dir):
    def collect_features_as_of_2015(df):
        features_df = features.build_training_features(df).filter(
            "period <= 20151 AND lag_gap > 0"
        )
        return collect_tuples(
            features_df.select(*OBSERVATION_COLUMNS, *features.HISTORY_FEATURES)
        )

    quotes_df = quotations(spark, small_dir)
    tripled_prices = {
        c: expr(f"if(period = 20151, 3 * {c}, {c})") for c in ("sale_min", "sale_max")
    }
    assert_same_rows(
        collect_features_as_of_2015(quotes_df.withColumns(tripled_prices)),
        collect_features_as_of_2015(quotes_df),
    )


def test_next_period_features_use_last_valid_duplicate_and_drop_stale_history(spark):
    series_rows = [flat(0, 50.0), flat(5, 100.0), flat(5, 300.0), flat(5, -1.0)]
    quotes_df = make_quotes_df(
        spark, *series_rows, flat(2, zone_id="STALE"), *make_filler_series(7)
    )
    features_df = serving.build_next_period_features(
        quotes_df, Calendar.of(quotes_df)
    ).filter("zone_id != 'OTHER'")
    columns = (
        "zone_id",
        "lag1_log_mid",
        "delta1",
        "lag_gap",
        "delta_prov",
        "target_period",
    )
    assert values(features_df, *columns) == [
        ("Z1", approx(log(300)), None, 2, 0.0, semester(7))
    ]


def test_current_trend_includes_inverted_ranges_and_null_zones(spark):
    quotes_df = make_quotes_df(
        spark,
        flat(0),
        make_quote(semester(1), 300.0, 100.0, zone_id=None),
        flat(1, 0.0),
    )
    trend_df = serving.compute_current_province_trend(quotes_df, Calendar.of(quotes_df))
    assert values(trend_df, "n_last", "n_previous", "delta_prov") == [
        (1, 1, approx(log(2)))
    ]


def test_coverage_handles_calendars_of_more_than_64_periods(spark):
    quotes_df = make_quotes_df(
        spark, *map(flat, (0, 63, 64, 64, 128)), *make_filler_series(131)
    )
    coverage_df = audits.compute_series_coverage(quotes_df, Calendar.of(quotes_df))
    columns = ("n_periods", "longest_gap", "age", "is_fresh")
    assert values(coverage_df, *columns) == [(4, 64, 3, True), (131, 1, 1, True)]


def test_target_encoding_uses_global_mean_for_unseen_and_null_zones(spark):
    prices = [("A", 100.0), ("A", 400.0), ("B", 1600.0), (None, 400.0)]
    train_df = make_quotes_df(
        spark, *(flat(0, price, zone_id=zone) for zone, price in prices)
    )
    target_encoding = encoding.TargetEncoding.of(encoding.fit_target_encoding(train_df))
    test_df = make_quotes_df(
        spark, *(flat(1, zone_id=zone) for zone in ("A", "B", "NEW", None))
    )
    encoded_df = encoding.apply_target_encoding(test_df, target_encoding)
    assert values(encoded_df, "te_zone", by=["src_row"]) == approx(
        [*map(log, (200, 1600, 400, 400))]
    )
    assert values(encoded_df, "zone_seen", by=["src_row"]) == [True, True, False, False]
