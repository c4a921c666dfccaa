"""A regression model that forecasts each commodity's daily traded volume from its history.

Volumes are log-transformed and centred on the trailing median, so one model fits commodities of any size and
a duplicate load or an outlier volume has little effect on the next forecast.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    reverse,
)

from tickyard.functions.arrays import array_median
from tickyard.functions.weekdays import is_weekday
from tickyard.market.ticks import total_volume, filter_trades
from tickyard.workspace import materialize

_N_FEATURES = 4
_MAX_LOG_VOLUME = math.log(2**63)


def build_volume_examples(ticks: DataFrame, commodities: DataFrame) -> DataFrame:
    """Build one example per listed commodity and traded weekday after its first, using only lagged features."""
    comm_window = Window.partitionBy("comm").orderBy("trade_date")
    log_volume = log("actual_volume")
    level = col("level")
    history = col("history")
    lag_deviation = log("previous_volume") - level
    features = array(
        lag_deviation,
        greatest(least(lag_deviation, lit(1.0)), lit(-1.0)),
        array_median(F.slice(reverse(history), 1, 5)) - level,
        col("mean_size") - level,
    )
    return (
        filter_trades(ticks)
        .filter(is_weekday("trade_date"))
        .groupBy("comm", "trade_date")
        .agg(total_volume().alias("actual_volume"))
        .join(commodities.select("comm"), "comm")
        .withColumns(
            {
                "previous_volume": lag("actual_volume").over(comm_window),
                "history": collect_list(log_volume).over(
                    comm_window.rowsBetween(-20, -1)
                ),
                "mean_size": avg(log_volume).over(comm_window.rowsBetween(-60, -1)),
            }
        )
        .filter(col("previous_volume").isNotNull())
        .withColumn("level", array_median(history))
        .select(
            "comm",
            "trade_date",
            "actual_volume",
            "previous_volume",
            level,
            features.alias("features"),
        )
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit and save a ridge regression. An all-zero row is added so the fit is defined even for empty input."""
    training_df = examples.select(
        "features", (log("actual_volume") - col("level")).alias("label")
    )
    zero_row = examples.sparkSession.range(0, 1, 1, 1).select(
        lit([0.0] * _N_FEATURES), lit(0.0)
    )
    training_df = training_df.union(zero_row).withColumn(
        "features", array_to_vector("features")
    )
    LinearRegression(regParam=0.02, solver="normal").fit(training_df).save(model_path)


def forecast(examples: DataFrame, model_path: str) -> DataFrame:
    """Compute each example's ``predicted_volume`` with the saved model, clamped to at least one lot."""
    model = LinearRegressionModel.load(model_path)
    log_volume = greatest(
        least(col("level") + col("prediction"), lit(_MAX_LOG_VOLUME)), lit(0.0)
    )
    return model.transform(
        examples.withColumn("features", array_to_vector("features"))
    ).select(
        "comm",
        "trade_date",
        "actual_volume",
        "previous_volume",
        exp(log_volume).alias("predicted_volume"),
    )


def backtest(
    ticks: DataFrame, commodities: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on the days before ``split_date`` and forecast the remaining days."""
    examples = materialize(build_volume_examples(ticks, commodities))
    train(examples.filter(col("trade_date") < split_date), model_path)
    return forecast(examples.filter(col("trade_date") >= split_date), model_path)
