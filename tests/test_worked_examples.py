"""Tests against hand-computed results, using synthetic locations and prices."""

from math import exp, log

from pytest import approx
from pricepanel.operators.audits import find_ambiguous_zone_lookups
from pricepanel.operators.catalog import build_zone_history
from pricepanel.operators.estimates import diff_editions, lookup_estimates, zone_options
from pricepanel.operators.serving import build_next_period_features
from pricepanel.schema import APP_SELECTIONS, ESTIMATES, ZONE_DIRECTORY
from tests.builders import (
    make_df,
    make_quote,
    make_quotes_df,
    snapshot,
    make_snapshots_df,
    values,
)


def make_estimate(mid=150.0, **overrides):
    return {**make_quote(20201), "est_mid": mid, "last_period": "2020/1", **overrides}


def test_zone_history_starts_new_interval_on_change_or_gap(spark):
    snapshots_df = make_snapshots_df(
        spark,
        *map(snapshot, [20201, 20202, 20202]),
        snapshot(20211, band=None),
        *map(snapshot, [20212, 20222]),
        snapshot(20211, zone_id="Z2"),
    )
    columns = ("zone_id", "valid_from", "valid_to", "band", "is_current")
    assert values(build_zone_history(snapshots_df), *columns) == [
        ("Z1", 20201, 20202, "B", False),
        ("Z1", 20211, 20211, None, False),
        ("Z1", 20212, 20212, "B", False),
        ("Z1", 20222, 20222, "B", True),
        ("Z2", 20211, 20211, "B", False),
    ]


def test_ambiguous_zone_code_resolves_by_period_then_load_order(spark):
    quotes_df = make_quotes_df(
        spark,
        make_quote(20202),
        make_quote(20202, town="Alto", town_code="M2", zone_id="Z2"),
        make_quote(20201, zone_id="OLD"),
        make_quote(20202, zone_code="C1", zone_id="Z3"),
        make_quote(20202, zone_code="C1", zone_id=None),
    )
    assert find_ambiguous_zone_lookups(quotes_df).collect() == [
        ("ALTO", "B1", 3, 2, 20202, 2, "Z2")
    ]


def test_zone_options_are_sorted_by_band_and_include_available_names(spark):
    outer_zone = dict(zone_code="A9", band="D", zone_id="Z2")
    estimates_df = make_df(
        spark,
        [make_estimate(**outer_zone), make_estimate(), make_estimate(cond="OTTIMO")],
        ESTIMATES,
    )
    directory_rows = [
        make_estimate(zone_name="CENTRE"),
        make_estimate(zone_name="OLD"),
        make_estimate(zone_id="UNQUOTED"),
    ]
    options_df = zone_options(
        estimates_df, make_df(spark, directory_rows, ZONE_DIRECTORY)
    )
    assert values(options_df, "position", "label") == [
        (1, "B1 — fascia B — OLD"),
        (2, "A9 — fascia D"),
    ]


def test_lookup_requires_exact_match_and_picks_lowest_zone_id(spark):
    estimates_df = make_df(
        spark, [make_estimate(300.0, zone_id="Z2"), make_estimate(150.0)], ESTIMATES
    )
    cases = [
        {"area": 2.0},
        {"area": -2.0},
        {"town": "alto"},
        {"cond": "OTTIMO"},
        {"cond": None},
    ]
    selections = [
        make_estimate(selection_id=n, **overrides) for n, overrides in enumerate(cases)
    ]
    result_df = lookup_estimates(
        make_df(spark, selections, APP_SELECTIONS), estimates_df
    )
    assert values(result_df, "found", "est_mid", "value_mid", by=["selection_id"]) == [
        (True, 150, 300),
        (True, 150, None),
        *[(False, None, None)] * 3,
    ]


def test_diff_reports_price_changes_only_above_ten_percent(spark):
    def make_edition_df(town, **mid_by_zone):
        rows = [
            make_estimate(float(mid), zone_id=zone_id, town=town)
            for zone_id, mid in mid_by_zone.items()
        ]
        return make_df(spark, rows, ESTIMATES)

    old_df = make_edition_df("ALTO", A=100, B=100, C=100, D=0, E=100)
    new_df = make_edition_df(None, A=110, B=111, C=89, D=5, F=70)
    assert values(
        diff_editions(old_df, new_df), "zone_id", "change", "town", "relative_change"
    ) == [
        ("B", "moved", None, 0.11),
        ("C", "moved", None, -0.11),
        ("D", "moved", None, None),
        ("E", "vanished", "ALTO", None),
        ("F", "appeared", None, None),
    ]
