"""Logistic regression model that predicts the direction of a future's next traded price.

Bid-ask bounce makes recent price moves, and the price's position relative to the prevailing mid, predictive
of the next move. Features use only signs, which makes the model robust to mistyped prices.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    signum,
    when,
)

from tickyard.market.quotes import CONTRACT_SECOND, traded_seconds
from tickyard.schema import CONTRACT_DAY, FUTURE
from tickyard.workspace import materialize

FEATURES = ("rose", "fell", "last_move", "change_before", "side_of_mid")


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Build the features and ``went_up`` label for each second in which a future traded.

    Only seconds with an earlier trade that day and a different next price are included.
    """
    window = Window.partitionBy(*CONTRACT_DAY).orderBy("log_time")
    price = col("high_price").cast("double")
    change = col("change")
    features = {
        "rose": change > 0,
        "fell": change < 0,
        "last_move": last(when(change != 0, change), ignorenulls=True).over(window),
        "change_before": lag(change).over(window),
        "side_of_mid": signum(2 * price - col("bid_price") - col("ask_price")),
    }
    return (
        traded_seconds(ticks.filter(col("contract_type") == FUTURE))
        .withColumns(
            {
                "change": signum(price - lag(price).over(window)),
                "next_price": lead(price).over(window),
            }
        )
        .withColumns(
            {
                name: coalesce(value.cast("int"), lit(0))
                for name, value in features.items()
            }
        )
        .filter(change.isNotNull() & (col("next_price") != price))
        .select(
            *CONTRACT_SECOND, (col("next_price") > price).alias("went_up"), *FEATURES
        )
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(array(*FEATURES).cast("array<double>"))
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``.

    The features are discrete, so the optimizer iterates over their frequency table instead of the examples.
    Add-one smoothing of the all-zero feature vector keeps the fit defined for any training set, even an empty one.
    """
    smoothing = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id") == 1, *(lit(0) for _ in FEATURES)
    )
    counts = (
        examples.select("went_up", *FEATURES)
        .union(smoothing)
        .groupBy("went_up", *FEATURES)
        .count()
    )
    training_data = _with_feature_vector(counts).withColumn(
        "label", col("went_up").cast("double")
    )
    LogisticRegression(weightCol="count", regParam=0.002, tol=1e-4).fit(
        training_data
    ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score each example with the saved model, returning the probability ``p_up`` of a price increase."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(examples)
    )
    return scored.select(
        *CONTRACT_SECOND, "went_up", vector_to_array("probability")[1].alias("p_up")
    )


def backtest(ticks: DataFrame, split_date: date, model_path: str) -> DataFrame:
    """Train on the days before ``split_date`` and score the remaining days."""
    examples = materialize(build_direction_examples(ticks))
    train(examples.filter(col("trade_date") < split_date), model_path)
    return score(examples.filter(col("trade_date") >= split_date), model_path)
