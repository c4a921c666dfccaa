"""SparkSession setup for command-line jobs."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rebalanced writes and skew join handling require adaptive query execution (AQE).
    "spark.sql.adaptive.enabled": "true",
    # Tick data compresses so well that 1 MB of Parquet justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site of every column expression takes longer than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickyard").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
