"""K-means clustering of intraday volume profiles."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    expr,
    map_entries,
    map_from_entries,
    struct,
    transform,
)

from tickyard.functions.clock import hour_of_day
from tickyard.market.ticks import total_volume, filter_trades
from tickyard.workspace import materialize

HOURS = 24

Centres = dict[int, list[float]]

log = logging.getLogger(__name__)


def daily_shapes(ticks: DataFrame, commodities: DataFrame) -> DataFrame:
    """Return the 24 hourly ``volumes`` and their normalized profile, ``shape``, per listed commodity and trade date."""
    return (
        filter_trades(ticks)
        .groupBy("comm", "trade_date", hour_of_day().alias("hour"))
        .agg(total_volume())
        .join(commodities.select("comm"), "comm")
        .groupBy("comm", "trade_date")
        .agg(
            map_from_entries(collect_list(struct("hour", "total_volume"))).alias(
                "traded"
            ),
            F.sum("total_volume").alias("whole"),
        )
        .withColumn(
            "volumes",
            expr(
                f"transform(sequence(0, {HOURS - 1}), hour -> coalesce(traded[hour], 0))"
            ),
        )
        .selectExpr(
            "comm",
            "trade_date",
            "volumes",
            "transform(volumes, volume -> volume / whole) AS shape",
        )
    )


def _squared_distances(centres: Centres) -> Column:
    """Map each cluster number to the squared Euclidean distance between ``shape`` and the cluster centre."""
    entries = ", ".join(
        f"{index}, array({', '.join(f'{x!r}D' for x in centre)})"
        for index, centre in centres.items()
    )
    distance = "aggregate(zip_with(shape, mean, (x, y) -> (x - y) * (x - y)), 0D, (sum, term) -> sum + term)"
    return expr(f"transform_values(map({entries}), (number, mean) -> {distance})")


def _nearest_centre(centres: Centres) -> Column:
    pairs = transform(
        map_entries(_squared_distances(centres)),
        lambda pair: struct(pair["value"], pair["key"]),
    )
    return array_min(pairs.cast("array<struct<distance: double, cluster_no: int>>"))


def _peak_volume_period(n_periods: int) -> Column:
    width = HOURS // n_periods
    totals = array(
        *(
            expr(" + ".join(f"volumes[{p * width + h}]" for h in range(width)))
            for p in range(n_periods)
        )
    )
    return (array_position(totals, array_max(totals)) - 1).cast("int")


def _update_centres(
    shapes: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centres, float]:
    """Return the cluster centres for ``assignment`` and the fraction of rows that changed cluster."""
    mean = expr(f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS))})")
    cluster_stats = (
        shapes.select(
            "shape", assignment.alias("number"), previous_assignment.alias("before")
        )
        .groupBy("number")
        .agg(
            mean.alias("mean"),
            count("*").alias("size"),
            expr("count_if(number != before)").alias("moved"),
        )
        .collect()
    )
    change_rate = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    return {row.number: row.mean for row in cluster_stats}, change_rate


def _reseed_empty_clusters(
    shapes: DataFrame, centres: Centres, n_clusters: int
) -> Centres:
    """Reseed each empty cluster with the profile farthest from its nearest centre."""
    for cluster_no in sorted(set(range(n_clusters)) - centres.keys()):
        farthest = shapes.agg(
            F.max(struct(_nearest_centre(centres)["distance"], "shape"))["shape"]
        ).first()[0]
        centres = centres | {cluster_no: farthest}
    return centres


def cluster_shapes(
    shapes: DataFrame, n_clusters: int = 4, tolerance: float = 0.01, max_iter: int = 100
) -> DataFrame:
    """Return each day's ``peak_hour``, ``cluster_no`` and squared ``distance`` from its cluster centre.

    Lloyd's algorithm is initialized by grouping days by peak volume period, which MLlib's k-means does not
    support. The result is therefore deterministic and never worse than that baseline. Iteration stops once the
    fraction of days that would change cluster is at most ``tolerance``. Logs a warning if ``max_iter`` is hit first.
    """
    if n_clusters < 1 or HOURS % n_clusters:
        raise ValueError("n_clusters must divide the 24 hours")
    shapes = materialize(shapes)
    assignment = _peak_volume_period(n_clusters)
    centres, _ = _update_centres(shapes, assignment, assignment)
    for iteration in range(max_iter if centres else 0):
        new_assignment = _nearest_centre(
            _reseed_empty_clusters(shapes, centres, n_clusters)
        )["cluster_no"]
        new_centres, change_rate = _update_centres(shapes, new_assignment, assignment)
        if change_rate <= tolerance and len(new_centres) <= len(centres):
            break
        assignment, centres = new_assignment, new_centres
        if iteration + 1 == max_iter:
            log.warning(
                "k-means did not settle in %d steps: %.1f%% of the days still moved",
                max_iter,
                100 * change_rate,
            )
    return shapes.withColumn("cluster_no", assignment).select(
        "comm",
        "trade_date",
        expr("int(array_position(volumes, array_max(volumes)) - 1)").alias("peak_hour"),
        "cluster_no",
        _squared_distances(centres or {0: [0.0]})[col("cluster_no")].alias("distance"),
    )
