"""Test that event detection parallelized by day exactly matches a sequential scan."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tests.support import assert_same_rows, run_sql
from tickyard.market import events, queries, sql
from tickyard.schema import CONTRACT


def naive_event_scan(prices: list[float], reference_price: float) -> list[int]:
    event_indices = []
    for index, price in enumerate(prices):
        if abs(price - reference_price) * 200 >= reference_price:
            event_indices.append(index)
            reference_price = price
    return event_indices


def test_events_match_sequential_scan(spark, data_dir):
    points = run_sql(
        data_dir,
        f"""WITH {sql.VALID_TICKS_CTES} SELECT {sql.CONTRACT_DAY}, log_time, max(price) AS price, strike::VARCHAR AS strike_text
            FROM (SELECT * REPLACE (strike + 0 AS strike) FROM trades) WHERE contract_type = 'F'
            GROUP BY {sql.CONTRACT_DAY}, log_time ORDER BY trade_date, log_time""",
    ).to_pylist()
    expected = []
    for series in naive.group_rows(points, *CONTRACT[:-1], "strike_text").values():
        event_points = [
            series[index]
            for index in naive_event_scan([point["price"] for point in series], 0.0)
        ]
        for event_no, (prev, point) in enumerate(
            zip([event_points[0], *event_points], event_points)
        ):
            del point["strike_text"]
            expected.append(
                point
                | {
                    "event_no": event_no,
                    "direction": int(np.sign(point["price"] - prev["price"])),
                }
            )
    assert_same_rows(queries.price_move_events(spark, data_dir), expected)


@settings(deadline=None)
@given(
    steps=st.lists(st.integers(-4, 4), min_size=1, max_size=200),
    entry=st.integers(980, 1020),
)
def test_daily_transitions_match_sequential_scan_for_any_reference_price(steps, entry):
    prices = (1000.0 + np.cumsum(steps)).tolist()
    daily_prices = pa.array([[5.0, 2000.0], prices, [1.0]], pa.list_(pa.float32()))
    transitions = events.build_daily_transitions(daily_prices, 200)[1].as_py()
    indices = naive_event_scan(prices, entry)
    entries = [
        candidate
        for candidate in transitions["entries"]
        if abs(candidate["price"] - entry) * 200 >= entry
    ]
    assert bool(entries) == bool(indices)
    if indices:
        assert list(entries[0].values()) == [
            indices[0],
            prices[indices[0]],
            prices[indices[-1]],
            len(indices),
        ]
        assert [transitions["steps"][index] for index in indices] == [
            *np.diff(indices),
            0,
        ]


def test_daily_transitions_prune_most_points_of_full_day():
    prices = 4000.0 + np.cumsum(
        np.random.default_rng(0).choice([-0.25, 0, 0.25], 86_400)
    )
    assert (
        len(
            events.build_daily_transitions(
                pa.array([prices.tolist()], pa.list_(pa.float32())), 200
            )[0]["entries"]
        )
        < 1000
    )
