"""Tests for trading costs and the momentum backtest against hand-calculated results."""

from datetime import timedelta

import pytest

from tests.support import DAY, make_df, make_tick
from tickyard.market.backtest import momentum_backtest
from tickyard.market.quotes import trading_costs
from tickyard.sources.catalog import SCHEMAS


def test_effective_spread_decomposes_into_realized_spread_and_price_impact(spark):
    quotes = [
        ("B", 90000, 99.0),
        ("A", 90000, 101.0),
        ("B", 90500, 100.0),
        ("A", 90501, 200.0),
    ]
    rows = [
        make_tick(msg_code=code, log_time=time, price=price)
        for code, time, price in quotes
    ]
    # The mid price moves from 100 to 100.5. Three lots are bought at 101 and one is sold at 98.
    # The third trade has no prior quote, so it is excluded from the cost metrics.
    rows += [
        make_tick(log_time=90001, price=101.0),
        make_tick(log_time=90001, price=98.0, volume=1),
        make_tick(log_time=90000),
    ]
    [daily_costs] = trading_costs(make_df(spark, rows)).collect()
    assert daily_costs[2:] == pytest.approx(
        (3, 2, 4, (3 * 2 + 4) / 4, (3 * 1 + 5) / 4, (3 * 1 - 1) / 4)
    )


def test_positions_use_prior_closes_and_carry_overnight(spark):
    prices_by_day = {
        DAY: [10.0, 11.0, 12.0, 15.0],
        DAY + timedelta(days=3): [13.0, 9.0],
    }
    rows = [
        make_tick(trade_date=day, log_time=90000 + 100 * minute, price=price)
        for day, prices in prices_by_day.items()
        for minute, price in enumerate(prices)
    ]
    commodities_df = make_df(spark, [("AA", None, 0.5, None)], SCHEMAS["commodities"])
    results = (
        momentum_backtest(make_df(spark, rows), commodities_df, [1])
        .orderBy("trade_date")
        .collect()
    )
    # The strategy goes long at 12, holds through 15 and 13, then goes short at 9.
    assert [row[3:] for row in results] == [
        (1, 3.0, 2.75, 2.75, 0.0),
        (2, -6.0, -6.5, -3.75, 6.5),
    ]
