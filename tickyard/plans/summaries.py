"""Control totals for reconciling a load against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, when

from tickyard.operators.totals import tick_totals
from tickyard.schema import SORT_KEY


def price_ranges(ticks: DataFrame) -> DataFrame:
    """Return the totals, month partition and min/max price of a stored tick table, grouped by its sort key."""
    price = when(~isnan("price"), col("price"))
    price_bounds = F.min(price).alias("low_price"), F.max(price).alias("high_price")
    return tick_totals(
        ticks, SORT_KEY, F.max("trade_month").alias("trade_month"), *price_bounds
    )


def quarantine_totals(
    files: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return ``n_loaded``, ``n_rejected`` and ``loaded_volume`` for each ``object_path`` in ``files``."""
    loaded_totals = tick_totals(loaded, ["object_path"]).toDF(
        "object_path", "n_loaded", "loaded_volume"
    )
    rejected_counts = rejected.groupBy("object_path").agg(
        count("*").alias("n_rejected")
    )
    joined = files.join(loaded_totals, "object_path", "left").join(
        rejected_counts, "object_path", "left"
    )
    return joined.select(
        "object_path", "n_loaded", "n_rejected", "loaded_volume"
    ).fillna(0)
