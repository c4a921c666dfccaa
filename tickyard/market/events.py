"""Sample a price series each time it has moved by a fixed fraction since the last sample.

Each event depends on the previous one, but most of the search can still be parallelized. For any incoming
reference price, a day's first event is a new intraday high or low, and it determines all later events that
day. Each day is therefore reduced, in parallel, to a transition table from these entry points to the outgoing
reference price. Chaining the tables takes one sequential step per day, after which each day's events are
expanded in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    signum,
    sort_array,
    struct,
    transform,
    when,
)

from tickyard.market.ticks import filter_futures_trades
from tickyard.schema import CONTRACT, CONTRACT_DAY
from tickyard.workspace import materialize, ship_package

_POINTS_PER_SLICE = 250_000
_ENTRY_FIELDS = ("position", "price", "exit_price", "n_events")
_DAY_ENTRY_SCHEMA = "day_id long, first long, n_before long, entry_price double"
_TRANSITIONS_SCHEMA = "steps array<int>, entries array<struct<position: int, price: float, exit_price: float, n_events: int>>"


def find_next_events(
    prices: np.ndarray, stops: np.ndarray, threshold_divisor: float
) -> np.ndarray:
    """Return the index of the first later point that differs from each by at least ``price / threshold_divisor``.

    Points with no match get their value in ``stops``. The search is vectorized and uses binary lifting over a
    sparse table, skipping ranges whose high and low are both within the threshold.
    """
    next_indices = np.arange(1, len(prices) + 1)
    ref_prices = prices.astype(np.float64)
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= (stops - next_indices).max(initial=0):
        width, highs, lows = sparse_table[-1]
        sparse_table.append(
            (
                2 * width,
                np.maximum(highs[:-width], highs[width:]),
                np.minimum(lows[:-width], lows[width:]),
            )
        )
    for width, highs, lows in reversed(sparse_table):
        max_move = np.maximum(
            highs.take(next_indices, mode="clip") - ref_prices,
            ref_prices - lows.take(next_indices, mode="clip"),
        )
        next_indices += width * (
            (next_indices + width <= stops)
            & (max_move * threshold_divisor < ref_prices)
        )
    return next_indices


def build_daily_transitions(
    daily_prices: pa.Array, threshold_divisor: float
) -> pa.Array:
    """Build the transition table for each day, given as a list of positive float32 prices.

    ``steps`` holds the offset from each point to the next event, or 0 if there is none. ``entries`` holds the
    candidates for the day's first event, each with the event count from that point on and the last event's price.
    """
    prices = daily_prices.flatten().to_numpy()
    lengths = pc.list_value_length(daily_prices).to_numpy()
    bounds = np.append(0, np.cumsum(lengths))
    day_ids = np.repeat(np.arange(len(daily_prices)), lengths)
    indices = np.arange(len(prices))
    next_indices = find_next_events(prices, bounds[day_ids + 1], threshold_divisor)
    last_indices = np.where(next_indices < bounds[day_ids + 1], next_indices, indices)
    steps = (last_indices - indices).astype(np.int32)
    n_later_events = (last_indices != indices).astype(np.int32)
    while (last_indices[last_indices] != last_indices).any():
        n_later_events = n_later_events + n_later_events[last_indices]
        last_indices = last_indices[last_indices]

    # Positive floats sort like their bit patterns, so with the day in the high bits one running max covers all days.
    price_bits = prices.view(np.int32).astype(np.int64)
    is_new_high, is_new_low = (
        np.diff(np.maximum.accumulate((day_ids << 33) + keys), prepend=-(1 << 33)) > 0
        for keys in (price_bits, -price_bits)
    )
    entry_indices = np.flatnonzero(is_new_high | is_new_low)
    fields = [
        (entry_indices - bounds[day_ids[entry_indices]]).astype(np.int32),
        prices[entry_indices],
        prices[last_indices[entry_indices]],
        n_later_events[entry_indices] + 1,
    ]
    entries = pa.StructArray.from_arrays(fields, _ENTRY_FIELDS)
    columns = [
        pa.ListArray.from_arrays(bounds.astype(np.int32), steps),
        pa.ListArray.from_arrays(
            np.searchsorted(entry_indices, bounds).astype(np.int32), entries
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["steps", "entries"])


def _chain_days(
    batches: Iterator[pa.RecordBatch], threshold_divisor: float
) -> Iterator[pa.RecordBatch]:
    """Scan each contract's days in order and yield the entry point of every day that has an event."""
    ref_price, n_before = 0.0, 0
    for batch in batches:
        entries = batch["entries"].flatten()
        positions, prices, exit_prices, counts = (
            entries.field(name).to_numpy() for name in _ENTRY_FIELDS
        )
        bounds = np.append(
            0, np.cumsum(pc.list_value_length(batch["entries"]).to_numpy())
        )
        prices = prices.astype(np.float64)
        day_entries = []
        for row, is_first_day in enumerate(batch["opens_series"].to_pylist()):
            if is_first_day:
                ref_price, n_before = 0.0, 0
            meets_threshold = (
                np.abs(prices[bounds[row] : bounds[row + 1]] - ref_price)
                * threshold_divisor
                >= ref_price
            )
            if meets_threshold[first_match := meets_threshold.argmax()]:
                entry_index = bounds[row] + first_match
                day_entries.append(
                    (row, int(positions[entry_index]), n_before, ref_price)
                )
                ref_price = float(exit_prices[entry_index])
                n_before = n_before + int(counts[entry_index])
        if day_entries:
            rows, *entry_columns = map(pa.array, zip(*day_entries))
            yield pa.record_batch(
                [batch["day_id"].take(rows), *entry_columns],
                ["day_id", "first", "n_before", "entry_price"],
            )


def _event_positions(steps: pa.Array, firsts: pa.Array) -> pa.Array:
    """Return each day's event positions by following ``steps`` from its first event, vectorized across days."""
    flat_steps = steps.flatten().to_numpy()
    bounds = np.append(0, np.cumsum(pc.list_value_length(steps).to_numpy()))
    is_event = np.zeros(len(flat_steps), bool)
    cursors = bounds[:-1] + firsts.to_numpy()
    while len(cursors):
        is_event[cursors] = True
        cursors = (cursors + flat_steps[cursors])[flat_steps[cursors] > 0]
    event_indices = np.flatnonzero(is_event)
    offsets = np.searchsorted(event_indices, bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        (event_indices - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32),
    )


def price_move_events(ticks: DataFrame, threshold_divisor: float = 200) -> DataFrame:
    """Return the points where a future has moved by at least ``1 / threshold_divisor`` of its previous event price.

    The series uses the highest price in each second with a trade, and its first point is event 0.
    """
    ship_package(ticks.sparkSession)

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def compute_transitions(daily_prices: pa.Array) -> pa.Array:
        _, slice_starts = np.unique(
            np.cumsum(pc.list_value_length(daily_prices).to_numpy())
            // _POINTS_PER_SLICE,
            return_index=True,
        )
        return pa.concat_arrays(
            [
                build_daily_transitions(daily_prices[start:stop], threshold_divisor)
                for start, stop in zip(
                    slice_starts, [*slice_starts[1:], len(daily_prices)]
                )
            ]
        )

    contract_days = materialize(
        filter_futures_trades(ticks)
        .groupBy(*CONTRACT_DAY, "log_time")
        .agg(F.max("price").alias("price"))
        .groupBy(*CONTRACT_DAY)
        .agg(sort_array(collect_list(struct("log_time", "price"))).alias("points"))
        .withColumns(
            {
                "routes": compute_transitions("points.price"),
                "day_id": monotonically_increasing_id(),
            }
        )
    )
    is_first_day = (
        row_number().over(Window.partitionBy(*CONTRACT).orderBy("trade_date")) == 1
    )
    day_entries = (
        contract_days.select(
            *CONTRACT_DAY,
            "day_id",
            "routes.entries",
            is_first_day.alias("opens_series"),
        )
        .sortWithinPartitions(*CONTRACT_DAY)
        .mapInArrow(
            lambda batches: _chain_days(batches, threshold_divisor), _DAY_ENTRY_SCHEMA
        )
    )
    positions = arrow_udf(_event_positions, "array<int>")("routes.steps", "first")
    prev_price = coalesce(get("events", col("index") - 1)["price"], col("entry_price"))
    event_no = col("n_before") + col("index")
    return (
        contract_days.join(day_entries, "day_id")
        .withColumn("positions", positions)
        .withColumn(
            "events", transform("positions", lambda position: get("points", position))
        )
        .select("*", posexplode_outer("events").alias("index", "event"))
        .select(
            *CONTRACT,
            event_no.alias("event_no"),
            "trade_date",
            "event.*",
            when(event_no > 0, signum(col("event.price") - prev_price))
            .otherwise(0)
            .cast("int")
            .alias("direction"),
        )
    )
