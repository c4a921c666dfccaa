"""Run audits, analytics, sketches and models by name against a data directory or a loaded tick table."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickyard.audits import queries as audits
from tickyard.market import queries as market
from tickyard.models import queries as models
from tickyard.plans import load, maintain
from tickyard.sketches import queries as sketches
from tickyard.sources.catalog import DataFolder, read_tick_table
from tickyard.sources.csv_files import ANY_CSV_FILE, read_line_table
from tickyard.sources.tick_table import TickTable
from tickyard.workspace import new_folder

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (audits, market, sketches, models)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str | None = None,
    table: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run one of the :data:`REPORTS` on the tables in ``data_dir``.

    If ``table`` is set, the current snapshot of the tick table at that path overrides ``ticks``. If
    ``landing_dir`` is set, the uncompressed CSV files under it override ``landed_lines``.
    """
    overrides = {}
    if table is not None:
        overrides["ticks"] = read_tick_table(spark, table)
    if landing_dir is not None:
        overrides["landed_lines"] = read_line_table(spark, landing_dir, ANY_CSV_FILE)
    return REPORTS[name](spark, DataFolder(data_dir, overrides))


def report_across_maintenance(
    table: TickTable, root: str, redelivery: DataFrame, name: str
) -> DataFrame:
    """Run a report after each ``stage``: load the Zstandard files under ``root``, replace redelivered days, compact."""
    steps = {
        "loaded": lambda: load.load_table(table, root),
        "reloaded": lambda: maintain.replace_days(
            table, redelivery, new_folder(table.spark, "undated")
        ),
        "compacted": lambda: maintain.compact(table),
    }
    reports = []
    for stage, run_step in steps.items():
        run_step()
        reports.append(
            run_report(table.spark, name, table=table.path).select(
                lit(stage).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, reports)
