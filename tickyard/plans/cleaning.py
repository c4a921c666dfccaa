"""Build a cleaned, validated tick table from permissively loaded data."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, translate, trim
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tickyard.audits.ticks import with_broken_rules
from tickyard.operators.joins import null_safe_join
from tickyard.operators.multisets import expand_copies
from tickyard.plans.maintain import deduplicate_loads
from tickyard.schema import CONTRACT, TICK_SCHEMA
from tickyard.sources.table import Table
from tickyard.sources.tick_table import TickTable
from tickyard.workspace import materialize

REJECTED_SCHEMA = StructType(
    [*TICK_SCHEMA, StructField("broken_rules", ArrayType(StringType()))]
)
_CODES = ("comm", "contract_type", "mth_code", "msg_code")


def _normalize_code(column_name: str) -> Column:
    return translate(trim(column_name), ascii_lowercase, ascii_uppercase)


def clean_ticks(
    ticks: DataFrame,
    commodities: DataFrame,
    expiries: DataFrame,
    holidays: DataFrame,
    clean_table: TickTable,
    rejected_table: Table,
) -> DataFrame:
    """Deduplicate repeated loads, normalize codes, and route ticks to ``clean_table`` or ``rejected_table``.

    Returns a daily reconciliation report based on the written files, where ``n_before`` equals ``n_doubled`` plus
    ``n_rejected`` plus ``n_clean``. Identical rows are processed as one row with a count and expanded on write.
    """
    load_stats, rows = deduplicate_loads(ticks)
    needs_normalization = struct(*_CODES) != struct(
        *(_normalize_code(name).alias(name) for name in _CODES)
    )
    rows = rows.withColumns(
        {"is_mended": needs_normalization}
        | {name: _normalize_code(name) for name in _CODES}
    )
    validated = materialize(with_broken_rules(rows, commodities, expiries, holidays))
    is_valid = col("broken_rules").isNull()
    clean_files = clean_table.write(
        clean_table.arrange(expand_copies(validated.filter(is_valid)))
    )
    rejected_files = rejected_table.write(
        rejected_table.arrange(expand_copies(validated.filter(~is_valid)))
    )
    rejected_table.commit(rejected_files)
    clean_table.commit(clean_files)

    daily_metrics = [
        rejected_table.read(rejected_files)
        .groupBy("trade_date")
        .agg(count("*").alias("n_rejected")),
        validated.filter(is_valid & col("is_mended"))
        .groupBy("trade_date")
        .agg(F.sum("copies").alias("n_mended")),
        clean_table.read(clean_files)
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_clean"),
            count_distinct(*CONTRACT).alias("n_contracts"),
            F.sum("volume").alias("clean_volume"),
        ),
    ]
    report = load_stats.selectExpr(
        "trade_date", "n_before", "n_before - n_before div times_loaded AS n_doubled"
    )
    for metrics in daily_metrics:
        report = null_safe_join(report, metrics, ["trade_date"], "left")
    return report.fillna(0).select(
        *report.columns[:4], "n_clean", "n_mended", "n_contracts", "clean_volume"
    )
