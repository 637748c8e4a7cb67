"""Tests for request and portfolio valuation."""

from math import log

import pytest
from pytest import approx

from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators import joins, portfolios
from pricepanel.operators.calendar import Calendar, TooFewPeriods
from pricepanel.operators.valuation import Market, value_properties
from pricepanel.plans.inputs import quotations, valuation_requests
from pricepanel.runtime.session import create_local_df
from tests.builders import (
    make_constant_model_nodes,
    make_quote,
    make_quotes_df,
    make_request,
    requests,
    semester,
    values,
)
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    return QuantileModel.from_nodes(
        make_constant_model_nodes(spark, log(0.9), 0.0, log(1.1))
    )


@pytest.fixture(scope="module")
def market(spark):
    quotes_df = make_quotes_df(
        spark,
        make_quote(semester(0), zone_id="REDRAWN"),
        *(make_quote(semester(step)) for step in range(1, 7)),
        make_quote(semester(2), cond="SCADENTE"),
        make_quote(
            semester(6),
            zone_code="C1",
            zone_id="Z2",
            type_code="7",
            type_name="Attività",
        ),
    )
    return Market.of(quotes_df)


def test_request_status_reports_first_failed_check(spark, market, model):
    cases = [
        (make_request(), "ok", "NORMALE"),
        (make_request(type_query="fLaTs"), "ok", "NORMALE"),
        (make_request(zone_code="c1", type_query="ATTIVITÀ"), "ok", "NORMALE"),
        (make_request(cond="OTTIMO"), "ok", "NORMALE"),
        (make_request(cond="scadente"), "ok", "NORMALE"),
        (make_request(cond="SCADENTE"), "stale", "SCADENTE"),
        (make_request(type_query="7"), "no_history", None),
        (make_request(type_query="07"), "type_not_found", None),
        (make_request(town="alto ", type_query="castle"), "zone_not_found", None),
        (
            make_request(town=None, zone_code=None, type_query=None),
            "zone_not_found",
            None,
        ),
    ]
    valuations_df = value_properties(
        requests(spark, *(case[0] for case in cases)), market, model
    )
    actual = values(valuations_df, "status", "cond_used", "est_mid", by=["request_id"])
    assert actual == [
        (status, cond, approx(150) if status == "ok" else None)
        for _, status, cond in cases
    ]


def test_totals_are_null_for_zero_or_null_area(spark, market, model):
    requests_df = requests(
        spark, *(make_request(area=area) for area in (80.0, -1.0, 0.0, None))
    )
    valuations_df = value_properties(requests_df.union(requests_df), market, model)
    assert values(
        valuations_df, "value_min", "value_mid", "value_max", by=["request_id"]
    ) == [
        approx((7200, 12000, 17600)),
        approx((-90, -150, -220)),
        (None, None, None),
        (None, None, None),
    ]


def test_swaps_crossed_bounds_without_changing_point_estimate(spark, market):
    crossed_model = QuantileModel.from_nodes(
        make_constant_model_nodes(spark, log(1.2), log(2), log(0.5))
    )
    valuations_df = value_properties(
        requests(spark, make_request()), market, crossed_model
    )
    assert values(valuations_df, "est_min", "est_mid", "est_max") == [
        approx((100, 300, 120))
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_market_filtered_to_requests_matches_full_market_valuations(
    spark, awkward_dir, model, monkeypatch, broadcast_rows
):
    quotes_df = quotations(spark, awkward_dir)
    requests_df = valuation_requests(spark, awkward_dir).filter("town = 'città'")
    expected = collect_tuples(
        value_properties(requests_df, Market.of(quotes_df), model)
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    assert_same_rows(
        collect_tuples(
            value_properties(requests_df, Market.around(requests_df, quotes_df), model)
        ),
        expected,
    )


def test_rejects_market_with_single_period(spark, model):
    with pytest.raises(TooFewPeriods):
        value_properties(
            requests(spark, make_request()),
            Market.of(make_quotes_df(spark, make_quote(20201))),
            model,
        )


def test_forward_fills_price_until_replaced_or_stale(spark):
    calendar = Calendar(tuple(map(semester, range(8))))
    prices_df = portfolios.forward_fill_prices(
        make_quotes_df(
            spark,
            make_quote(semester(0), 10.0, 10.0),
            make_quote(semester(2), 20.0, 20.0),
        ),
        calendar,
    )
    holdings_df = create_local_df(
        spark,
        [(1, "Z1", "20", "NORMALE", 1, 2.0)],
        "portfolio_id long, zone_id string, type_code string, cond string, n_properties long,"
        " area double",
    )
    history_df = portfolios.compute_portfolio_value_history(
        holdings_df, prices_df, calendar
    )
    assert values(history_df, "total_value", by=["period"]) == [20, 20, 40, 40, 40, 40]
    assert values(history_df, "n_carried", by=["period"]) == [0, 1, 0, 1, 1, 1]
