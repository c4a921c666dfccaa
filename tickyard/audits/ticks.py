"""Data quality checks on loaded ticks: coverage gaps, outages, count anomalies, profiling and rule violations."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnan,
    lead,
    least,
    length,
    lit,
    rint,
    row_number,
    sequence,
    size,
    split,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from tickyard.functions.arrays import array_median
from tickyard.functions.clock import (
    SECONDS_PER_DAY,
    seconds_to_hhmmss,
    has_valid_time,
    second_of_day,
    slot_start,
)
from tickyard.functions.weekdays import is_weekday, trade_month
from tickyard.operators.joins import join_lookup
from tickyard.schema import (
    CALL,
    DELIVERY_MONTH,
    FUTURE,
    MONTH_CODES,
    PUT,
    REQUIRED_COLUMNS,
    TICK_SCHEMA,
)
from tickyard.workspace import materialize


def find_coverage_gaps(
    ticks: DataFrame,
    commodities: DataFrame,
    holidays: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find consecutive trading days on which a listed commodity has no ticks, as date ranges to backfill."""
    if start_date > end_date:
        raise ValueError("the period ends before it begins")
    day = col("trade_date")
    trading_days = (
        commodities.select(
            "comm",
            explode(sequence(lit(start_date), lit(end_date))).alias("trade_date"),
        )
        .filter(is_weekday(day))
        .join(holidays, day == col("holiday_date"), "left_anti")
    )
    daily_counts = (
        ticks.filter(day.between(start_date, end_date))
        .groupBy("comm", "trade_date")
        .count()
    )
    # Gaps and islands: the running count of days with ticks is constant within a gap and differs between gaps.
    gap_no = F.count("count").over(Window.partitionBy("comm").orderBy(day))
    return (
        trading_days.join(daily_counts, ["comm", "trade_date"], "left")
        .withColumn("gap_no", gap_no)
        .filter(col("count").isNull())
        .groupBy("comm", "gap_no")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("gap_no")
    )


def find_intraday_outages(
    ticks: DataFrame, slot_seconds: int = 900, min_expected_activity: float = 12
) -> DataFrame:
    """Find exchange-wide gaps in weekday ticks during normally active periods.

    Gaps of at least ``slot_seconds`` are measured to the second, on every date with at least one tick.
    A slot's activity is its distinct commodity count, which is robust to bursts, spread evenly between the
    earliest and latest tick times seen in that slot on any day. A gap's ``expected_activity`` is the mean
    activity of its time range across all days; ``is_outage`` is true if it reaches ``min_expected_activity``.
    ``n_day_ticks`` distinguishes an interrupted trading day from a few misdated ticks.
    """
    first, last, start, end = map(col, ("first_second", "last_second", "start", "end"))
    slot_stats = materialize(
        ticks.filter(is_weekday("trade_date") & has_valid_time())
        .groupBy("trade_date", slot_start(slot_seconds).alias("slot"))
        .agg(
            count_distinct(struct("comm")).alias("activity"),
            F.count("*").alias("n_ticks"),
            F.min(second_of_day()).alias("first_second"),
            F.max(second_of_day()).alias("last_second"),
        )
    )
    n_days = slot_stats.select("trade_date").distinct().count()
    baseline = slot_stats.groupBy("slot").agg(
        F.sum("activity").alias("activity"),
        F.min(first).alias("first_second"),
        F.max(last).alias("last_second"),
    )
    day_window = Window.partitionBy("trade_date")
    ordered_window = day_window.orderBy("slot")
    leading_gap = struct(
        lit(0).alias("start"),
        when(row_number().over(ordered_window) == 1, first - 1).alias("end"),
    )
    next_gap = struct(
        (last + 1).alias("start"),
        (lead(first, 1, SECONDS_PER_DAY).over(ordered_window) - 1).alias("end"),
    )
    overlap_ratio = greatest(least(end, last) - greatest(start, first) + 1, lit(0)) / (
        last - first + 1
    )
    return (
        slot_stats.withColumns(
            {
                "n_day_ticks": F.sum("n_ticks").over(day_window),
                "silences": array(leading_gap, next_gap),
            }
        )
        .select("trade_date", "n_day_ticks", inline("silences"))
        .filter(end - start + 1 >= slot_seconds)
        .withColumn(
            "slot",
            explode(sequence(start - start % slot_seconds, end, lit(slot_seconds))),
        )
        .join(baseline, "slot")
        .groupBy(
            "trade_date",
            seconds_to_hhmmss(start).alias("start_time"),
            seconds_to_hhmmss(end).alias("end_time"),
            "n_day_ticks",
        )
        .agg(
            F.round(F.sum(col("activity") * overlap_ratio) / max(n_days, 1), 9).alias(
                "expected_activity"
            )
        )
        .filter(col("expected_activity") > 0)
        .withColumn("is_outage", col("expected_activity") >= min_expected_activity)
    )


def detect_count_anomalies(
    ticks: DataFrame,
    lookback_days: int = 10,
    min_days: int = 5,
    min_ratio: float = 0.5,
    max_ratio: float = 1.75,
) -> DataFrame:
    """Compare each commodity's tick count per weekday with the rolling median of its preceding days."""
    history = collect_list("n_ticks").over(
        Window.partitionBy("comm").orderBy("trade_date").rowsBetween(-lookback_days, -1)
    )
    ratio = col("ratio")
    verdict = (
        when(ratio.isNull(), "unknown")
        .when(ratio < min_ratio, "low")
        .when(ratio > max_ratio, "high")
    )
    return (
        ticks.filter(col("comm").isNotNull() & is_weekday("trade_date"))
        .groupBy("comm", "trade_date")
        .agg(F.count("*").alias("n_ticks"))
        .withColumn("history", history)
        .withColumn(
            "baseline", when(size("history") >= min_days, array_median(col("history")))
        )
        .withColumn("ratio", col("n_ticks") / col("baseline"))
        .withColumn("verdict", verdict.otherwise("normal"))
        .drop("history")
    )


def _encode_profile_value(position: int, field: StructField) -> list[Column]:
    """Encode a column as (position, string value, numeric value), leaving the unused value null."""
    value, null_value = col(field.name), lit(None)
    if field.dataType == StringType():
        return [lit(position), value, null_value.cast("double")]
    numeric_value = unix_date(value) if field.dataType == DateType() else value
    return [lit(position), null_value.cast("string"), numeric_value.cast("double")]


def profile_columns(ticks: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts, skew and min/max statistics for each tick column by month.

    A single scan builds a frequency table for all columns, from which every statistic is derived.
    """
    stack_args = [
        expr
        for position, field in enumerate(TICK_SCHEMA)
        for expr in _encode_profile_value(position, field)
    ]
    numeric_positions = [
        i
        for i, field in enumerate(TICK_SCHEMA)
        if isinstance(field.dataType, NumericType)
    ]
    count = col("count")
    is_not_null = F.expr("text IS NOT NULL OR number IS NOT NULL")
    numeric_value = when(
        col("position").isin(numeric_positions) & ~isnan("number"), col("number")
    )
    return (
        ticks.withColumn("trade_month", trade_month())
        .select(
            "trade_month",
            stack(lit(len(TICK_SCHEMA)), *stack_args).alias(
                "position", "text", "number"
            ),
        )
        .groupBy("trade_month", "position", "text", "number")
        .count()
        .groupBy(
            "trade_month", get(lit(TICK_SCHEMA.names), "position").alias("column_name")
        )
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result from a null operand is not a violation."""
    price = col("price").cast("double")
    tick_size = col("tick_size")
    is_valid_price = (price > 0) & (price < math.inf)
    grid_distance = F.abs(price - rint(try_divide(price, tick_size)) * tick_size)
    return {
        "null_field": F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
        ),
        "unlisted": col("comm").isNotNull() & col("is_listed").isNull(),
        "bad_code": ~col("contract_type").isin(FUTURE, CALL, PUT)
        | ~col("mth_code").isin(*MONTH_CODES),
        "closed_day": ~is_weekday("trade_date") | col("is_holiday"),
        "bad_time": ~has_valid_time(),
        "bad_price": ~is_valid_price,
        "bad_volume": col("volume") <= 0,
        "off_grid": is_valid_price
        & (tick_size > 0)
        & ~isnan(tick_size)
        & (grid_distance > price * 1e-6),
        "expired": col("trade_date") > col("expiry_date"),
    }


def find_rule_violations(
    ticks: DataFrame, commodities: DataFrame, expiries: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return ticks that fail field, listing, expiry or calendar validation, with their ``broken_rules``."""
    return with_broken_rules(ticks, commodities, expiries, holidays).filter(
        col("broken_rules").isNotNull()
    )


def with_broken_rules(
    ticks: DataFrame, commodities: DataFrame, expiries: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add ``broken_rules``: the names of the rules each tick violates, or null if there are none."""
    lookups = [
        (
            commodities.select("comm", "tick_size", lit(True).alias("is_listed")),
            ["comm"],
        ),
        (expiries, DELIVERY_MONTH),
        (
            holidays.select(
                col("holiday_date").alias("trade_date"), lit(True).alias("is_holiday")
            ),
            ["trade_date"],
        ),
    ]
    enriched = ticks
    for lookup, join_keys in lookups:
        enriched = join_lookup(enriched, lookup, join_keys, "left")
    rule_names = concat_ws(
        ",",
        *(when(condition, name) for name, condition in _violation_conditions().items()),
    )
    return enriched.select(
        *ticks.columns,
        when(rule_names != "", split(rule_names, ",")).alias("broken_rules"),
    )


def count_violations_by_day(violations: DataFrame) -> DataFrame:
    """Count the rows returned by :func:`find_rule_violations` by date and rule."""
    exploded = violations.select(
        "trade_date", explode("broken_rules").alias("rule_name")
    )
    return exploded.groupBy("trade_date", "rule_name").agg(
        F.count("*").alias("n_ticks")
    )
