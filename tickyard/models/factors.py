"""Principal component analysis (PCA) of daily commodity returns.

The covariance matrix has one row per commodity, so it is never materialized. Its dual (the Gram matrix) has the
same nonzero eigenvalues and one row per day, so its size is bounded by the date range. Block Krylov iteration
finds the dual's leading eigenvectors using matrix products, each computed as a distributed sum over commodities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tickyard.workspace import (
    create_empty_df,
    materialize,
    materialize_with,
    ship_package,
)

_LOADINGS_SCHEMA = "comm string, factor_no int, loading double, variance_share double"
_BLOCK_SIZE = 64
_TOLERANCE = 1e-12


def return_factors(
    returns: DataFrame, n_factors: int = 3, min_returns: int = 10
) -> DataFrame:
    """Compute each commodity's ``loading`` on the leading factors, and each factor's ``variance_share``.

    Missing returns are treated as zero. Each factor's sign is chosen so its largest-magnitude loading is positive.
    """
    spark = returns.sparkSession
    ship_package(spark)
    points = collect_list(
        struct(unix_date("trade_date").alias("day"), "daily_return")
    ).alias("points")
    eligible = returns.groupBy("comm").agg(points).filter(size("points") >= min_returns)
    series, metrics = materialize_with(eligible, n_comms=count("*"))
    if not metrics["n_comms"]:
        return create_empty_df(spark, StructType.fromDDL(_LOADINGS_SCHEMA))
    n_factors = min(n_factors, metrics["n_comms"])
    days = np.sort(
        series.select(explode("points.day")).distinct().toArrow().column(0).to_numpy()
    )
    eigenvalues, eigenvectors, total_variance = _top_eigenpairs(series, days, n_factors)
    weights = eigenvectors / np.sqrt(eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_centre_returns(batch, days) @ weights)
            yield pa.record_batch(
                {
                    "comm": batch["comm"],
                    "loadings": pa.array(rows, pa.list_(pa.float64())),
                }
            )

    loadings = materialize(
        series.mapInArrow(project, "comm string, loadings array<double>")
    )
    if len(eigenvalues) < n_factors:
        loadings = _pad_zero_variance_factors(loadings, n_factors)
    exploded = loadings.select("comm", posexplode("loadings").alias("index", "loading"))
    largest = dict(
        exploded.groupBy("index")
        .agg(F.max(struct(F.abs("loading"), "loading"))["loading"])
        .collect()
    )
    signs = lit([float(np.sign(largest[index])) for index in range(n_factors)])
    explained_variance = lit([*eigenvalues.tolist(), *[0.0] * n_factors])
    return exploded.select(
        "comm",
        (col("index") + 1).alias("factor_no"),
        (col("loading") * get(signs, "index")).alias("loading"),
        try_divide(get(explained_variance, "index"), lit(total_variance)).alias(
            "variance_share"
        ),
    )


def _centre_returns(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Build a commodity-by-day matrix of returns and subtract each row's mean."""
    points = batch["points"].flatten()
    matrix = np.zeros((len(batch), len(days)))
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["points"]).to_numpy()
    )
    matrix[rows, np.searchsorted(days, points.field("day").to_numpy())] = points.field(
        "daily_return"
    ).to_numpy()
    return matrix - matrix.mean(axis=1, keepdims=True)


def _dual_product(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the product of the dual matrix and ``block``, along with the dual's trace."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(block.size + 1)
        for batch in batches:
            matrix = _centre_returns(batch, days)
            sums += np.append(matrix.T @ (matrix @ block), np.square(matrix).sum())
        yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    partial_sums = series.mapInArrow(multiply, "cell long, part double")
    sums = (
        partial_sums.groupBy("cell")
        .sum("part")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    return sums[:-1].reshape(block.shape), float(sums[-1])


def _top_eigenpairs(
    series: DataFrame, days: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return up to ``k`` of the dual's largest positive eigenvalues, their eigenvectors, and its trace.

    Each iteration extends the basis with the residuals of the leading Ritz vectors, so in the worst case the
    loop terminates when the basis spans all days.
    """
    block_size = min(len(days), _BLOCK_SIZE + k)
    basis = products = np.empty((len(days), 0))
    residuals = np.random.default_rng(0).standard_normal((len(days), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        product, trace = _dual_product(series, days, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:block_size]
        eigenvectors = eigenvectors[:, ::-1][:, :block_size]
        residuals = products @ eigenvectors - basis @ eigenvectors * eigenvalues
        if (
            basis.shape[1] == len(days)
            or np.abs(residuals[:, :k]).max() <= _TOLERANCE * trace
        ):
            positive_indices = np.flatnonzero(eigenvalues[:k] > _TOLERANCE * trace)
            return (
                eigenvalues[positive_indices],
                basis @ eigenvectors[:, positive_indices],
                trace,
            )


def _pad_zero_variance_factors(loadings: DataFrame, n_factors: int) -> DataFrame:
    """Pad to ``n_factors`` with zero-variance factors, using arbitrary unit vectors orthogonal to the others."""
    first_rows = loadings.orderBy("comm").take(n_factors)
    loading_matrix = np.array([row.loadings for row in first_rows], float)
    orthogonal_complement = np.linalg.qr(loading_matrix, mode="complete").Q[
        :, loading_matrix.shape[1] :
    ]
    padding = lit([0.0] * orthogonal_complement.shape[1])
    for row, values in zip(first_rows, orthogonal_complement.tolist()):
        padding = when(col("comm") == row.comm, lit(values)).otherwise(padding)
    return loadings.withColumn("loadings", concat("loadings", padding))
