"""Futures curves and option chains. Window functions here operate on one row per contract and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickyard.functions.weekdays import is_weekday
from tickyard.market.ticks import (
    close_price,
    filter_futures_trades,
    total_volume,
    filter_trades,
)
from tickyard.schema import CALL, DELIVERY_MONTH, PUT


def _daily_futures(ticks: DataFrame) -> DataFrame:
    outright_trades = filter_futures_trades(ticks).filter(col("strike") == 0)
    return outright_trades.groupBy(*DELIVERY_MONTH, "trade_date").agg(
        close_price(), total_volume()
    )


def continuous_futures(ticks: DataFrame) -> DataFrame:
    """Build a continuous series from each commodity's most traded futures, back-adjusted by ratio at each roll.

    The ratio is the new lead contract's close divided by the previous lead's close on the roll date, or 1 if the
    previous lead did not trade that day.
    """
    month = struct("contract_year", "mth_code")
    close = col("close_price").cast("double")
    date_window = Window.partitionBy("comm").orderBy("trade_date")
    rank_window = Window.partitionBy("comm").orderBy(
        "trade_date", desc("total_volume"), "contract_year", "mth_code"
    )
    earlier_days = Window.partitionBy("comm").orderBy(unix_date("trade_date"))
    earlier_days = earlier_days.rangeBetween(Window.unboundedPreceding, -1)
    later_days = (
        Window.partitionBy("comm")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    is_lead = col("is_lead")
    old_lead = col("old_lead")
    return (
        _daily_futures(ticks)
        .filter(is_weekday("trade_date"))
        .withColumn(
            "is_lead",
            ~lag("trade_date").over(rank_window).eqNullSafe(col("trade_date")),
        )
        .withColumn(
            "old_lead", last(when(is_lead, month), ignorenulls=True).over(earlier_days)
        )
        .withColumn(
            "old_close",
            F.max(when(month == old_lead, close)).over(date_window.rangeBetween(0, 0)),
        )
        .filter(is_lead)
        .withColumn("adjustment", product(close / col("old_close")).over(later_days))
        .select(
            "comm",
            "trade_date",
            "mth_code",
            "contract_year",
            "close_price",
            coalesce(month != old_lead, lit(False)).alias("rolled"),
            (close * coalesce("adjustment", lit(1.0))).alias("adjusted_close"),
        )
    )


def term_structure(ticks: DataFrame, expiries: DataFrame) -> DataFrame:
    """Return each commodity's daily closes by expiry, with the spread and annualized carry to the next contract."""
    curve_window = Window.partitionBy("comm", "trade_date").orderBy(
        "expiry_date", "contract_year", "mth_code"
    )
    return (
        _daily_futures(ticks)
        .join(expiries, list(DELIVERY_MONTH))
        .filter("expiry_date >= trade_date")
        .withColumns(
            {
                "curve_rank": row_number().over(curve_window),
                "next_close": lead("close_price").over(curve_window).cast("double"),
                "days_between": datediff(
                    lead("expiry_date").over(curve_window), "expiry_date"
                ),
            }
        )
        .selectExpr(
            "comm",
            "trade_date",
            "mth_code",
            "contract_year",
            "curve_rank",
            "datediff(expiry_date, trade_date) AS days_left",
            "close_price",
            "next_close - close_price AS spread",
            "try_divide(ln(next_close / close_price) * 365, days_between) AS carry",
        )
    )


def option_chain(ticks: DataFrame) -> DataFrame:
    """Pivot calls and puts by delivery month, day and strike, and add the forward implied by put-call parity."""
    type_filters = {
        "call": col("contract_type") == CALL,
        "put": col("contract_type") == PUT,
    }
    closes = (
        close_price(condition).alias(f"{name}_close")
        for name, condition in type_filters.items()
    )
    volumes = (
        F.sum(when(condition, col("volume")).otherwise(0)).alias(f"{name}_volume")
        for name, condition in type_filters.items()
    )
    chain_window = Window.partitionBy(*DELIVERY_MONTH, "trade_date")
    return (
        filter_trades(ticks)
        .filter(col("contract_type").isin(CALL, PUT))
        .groupBy(*DELIVERY_MONTH, "trade_date", "strike")
        .agg(*closes, *volumes)
        .withColumns(
            {
                "implied_forward": expr("double(strike) + call_close - put_close"),
                "put_call_ratio": try_divide(
                    F.sum("put_volume").over(chain_window),
                    F.sum("call_volume").over(chain_window),
                ),
            }
        )
    )
