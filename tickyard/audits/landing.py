"""Validity and timeliness checks for the files in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    hour,
    lit,
    minute,
    regexp_extract,
    second,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from tickyard import storage
from tickyard.audits.deliveries import header_status
from tickyard.functions.clock import SECONDS_PER_DAY
from tickyard.functions.csv_text import parse_value
from tickyard.operators.objects import map_objects
from tickyard.sources import codecs
from tickyard.sources.csv_files import read_data_lines_from_files
from tickyard.sources.lines import validate_lines, parse_header_names
from tickyard.sources.listing import list_objects, materialize_listing
from tickyard.sources.packed_files import build_scan
from tickyard.workspace import materialize

TICK_FILE_GLOB = "**/*.[cC][sS][vV]{,.[zZ][sS][tT]}"

_FILE_SUMMARY_SCHEMA = (
    "packed boolean, raw_bytes bigint, header string, sha256 string, error string"
)


def _summarize_file(uri: str) -> tuple:
    is_compressed = uri.lower().endswith(".zst")
    chunks = storage.read_chunks(uri)
    try:
        return (
            is_compressed,
            *codecs.summarize_file(
                codecs.decompress(chunks) if is_compressed else chunks
            ),
            None,
        )
    except codecs.CorruptObjectError as error:
        return is_compressed, None, None, None, str(error)


def audit_folder(
    spark: SparkSession, root: str, pattern: str = TICK_FILE_GLOB
) -> DataFrame:
    """Assign a ``verdict`` to each uncompressed or Zstandard tick file under ``root``, without modifying it.

    The first matching verdict applies: ``damaged``, ``empty``, ``bad_header``, ``copy`` (same data lines as a file
    whose path sorts earlier), ``bad_lines`` (a load would quarantine some lines), otherwise ``clean``. Each file
    is streamed once for its header and digest; its lines are then validated with parallelism based on file size.
    """
    listing_df = list_objects(spark, root, pattern)
    files_df = materialize(
        map_objects(
            listing_df,
            _summarize_file,
            ["uri"],
            _FILE_SUMMARY_SCHEMA,
            ["object_path", "stored_bytes", "uri"],
        )
    )
    uncompressed_files = materialize_listing(
        root, files_df.filter("NOT packed").select("object_path", "stored_bytes")
    )
    lines_df = read_data_lines_from_files(uncompressed_files).unionByName(
        build_scan(files_df.filter("packed")).data_lines()
    )
    lines_by_file = validate_lines(lines_df).groupBy("object_path")
    line_counts_df = lines_by_file.agg(
        count("*").alias("n"), count_if(col("reasons") != "").alias("bad")
    )
    originals_df = files_df.groupBy("sha256").agg(
        F.min("object_path").alias("original")
    )

    is_readable = col("error").isNull()
    n_lines = col("n_lines")
    audit_columns = {
        "header_status": when(is_readable, header_status(parse_header_names("header"))),
        "n_lines": when(is_readable, zeroifnull("n")),
        "n_rejected": when(is_readable, zeroifnull("bad")),
        "copy_of": when(
            (col("n") > 0) & (col("original") < col("object_path")), col("original")
        ),
    }
    verdict = (
        when(~is_readable, "damaged")
        .when(n_lines == 0, "empty")
        .when(col("header_status") != "ok", "bad_header")
        .when(col("copy_of").isNotNull(), "copy")
        .when(col("n_rejected") > 0, "bad_lines")
        .otherwise("clean")
    )
    audit_df = (
        files_df.join(line_counts_df, "object_path", "left")
        .join(originals_df, "sha256", "left")
        .withColumns(audit_columns)
    )
    return audit_df.select("object_path", verdict.alias("verdict"), *audit_columns)


def compute_delivery_delays(
    arrivals_df: DataFrame, sla_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compare each file's arrival time with a deadline ``sla_seconds`` after the end of its trade date.

    ``arrivals_df`` has ``object_path``, ``packed`` and ``landed_at``; the latest ``landed_at`` per file is used.
    The trade date is parsed from file names ending in ``_yyyyMMdd`` and an extension. ``is_redelivery`` is true
    if a file with the same name arrived earlier.
    """
    arrived_at = col("arrived")
    delay = col("delay_seconds")
    files_df = materialize(
        arrivals_df.groupBy("object_path", "packed")
        .agg(F.max("landed_at").alias("arrived"))
        .withColumn("name", substring_index("object_path", "/", -1))
    )
    date_parts = (
        regexp_extract("name", r"_([0-9]{4})([0-9]{2})([0-9]{2})\.[^_]*\z", group)
        for group in (1, 2, 3)
    )
    delay_days = datediff(arrived_at.cast("date"), "trade_date").cast("long") - 1
    elapsed_seconds = (
        (delay_days * 24 + hour(arrived_at)) * 60 + minute(arrived_at)
    ) * 60 + second(arrived_at)
    status = (
        when(delay.isNull(), "undated")
        .when(delay < 0, "early")
        .when(delay > sla_seconds, "late")
    )
    return (
        files_df.join(
            files_df.groupBy("name").agg(F.min(arrived_at).alias("first_arrival")),
            "name",
        )
        .withColumn("trade_date", parse_value(concat_ws("-", *date_parts), DateType()))
        .withColumn("delay_seconds", elapsed_seconds)
        .select(
            "object_path",
            "packed",
            "trade_date",
            delay,
            when(delay.isNotNull(), greatest(delay - sla_seconds, lit(0))).alias(
                "overdue_seconds"
            ),
            status.otherwise("on_time").alias("status"),
            (col("first_arrival") < arrived_at).alias("is_redelivery"),
        )
    )
