"""Data quality checks on landed files, for pre-load validation and post-load diagnosis."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_sort,
    arrays_overlap,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    size,
    struct,
    when,
)

from tickyard.functions.weekdays import trade_month
from tickyard.operators.joins import join_lookup
from tickyard.operators.multisets import count_copies_by_side
from tickyard.operators.objects import flat_map_objects
from tickyard.schema import HEADER_NAMES, TICK_COLUMNS
from tickyard.sources import codecs
from tickyard.sources.lines import (
    validate_lines,
    data_lines,
    build_file_index,
    extract_headers,
    with_fields,
)
from tickyard.sources.tick_table import collect_trade_dates, trade_date_filter
from tickyard.workspace import materialize, write_and_read


def find_schema_violations(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that violate the declared types or not-null constraints, with the reasons."""
    validated_df = validate_lines(data_lines(lines_df))
    # explode() evaluates the check once; a filter would be pushed down and parse each field twice.
    reasons = explode(when(col("reasons") != "", array("reasons")))
    return validated_df.select("object_path", "line_text", reasons.alias("reasons"))


def header_status(header_names: Column) -> Column:
    """Classify an array of lowercase header names as ``ok``, ``reordered``, ``changed`` or ``no_header``."""
    expected_names = lit([name.lower() for name in HEADER_NAMES])
    return (
        when(~arrays_overlap(expected_names, header_names), "no_header")
        .when(header_names == expected_names, "ok")
        .when(array_sort(header_names) == array_sort(expected_names), "reordered")
        .otherwise("changed")
    )


def detect_header_drift(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the expected header to detect drift that a positional load would miss."""
    header_names = col("names")
    expected_names = lit([name.lower() for name in HEADER_NAMES])
    return extract_headers(lines_df).select(
        "object_path",
        header_status(header_names).alias("status"),
        size(header_names).alias("n_fields"),
        array_join(array_except(expected_names, header_names), ",").alias(
            "missing_names"
        ),
        size(
            F.filter(header_names, lambda name: ~array_contains(expected_names, name))
        ).alias("n_unknown"),
    )


def diff_redeliveries(lines_df: DataFrame, changes_path: str) -> DataFrame:
    """Count each file's unchanged, added and removed data lines against the previous file with the same name.

    The added and removed lines are written to ``changes_path``. A single aggregation counts each line as +1 for
    its own file and -1 for the next version, which avoids a self-join.
    """
    version_window = Window.partitionBy("file_name").orderBy("landed_at", "object_path")
    previous_path = col("previous_path")
    next_path = col("next_path")
    files_df = materialize(
        build_file_index(lines_df)
        .withColumns(
            {
                "previous_path": lag("object_path").over(version_window),
                "next_path": lead("object_path").over(version_window),
            }
        )
        .filter(previous_path.isNotNull() | next_path.isNotNull())
        .drop("file_name", "landed_at")
    )
    signed_entries = array(
        struct(
            when(previous_path.isNotNull(), col("object_path")).alias("object_path"),
            lit(1).alias("sign"),
        ),
        struct(next_path.alias("object_path"), lit(-1).alias("sign")),
    )
    net_change = F.sum("sign")
    changes_df = (
        data_lines(lines_df, files_df)
        .select("line_text", inline(signed_entries))
        .filter(col("object_path").isNotNull())
        .groupBy("object_path", "line_text")
        .agg(
            greatest(net_change, lit(0)).alias("n_added"),
            greatest(-net_change, lit(0)).alias("n_removed"),
        )
        .filter("n_added > 0 OR n_removed > 0")
    )
    totals_df = (
        write_and_read(changes_df, changes_path)
        .groupBy("object_path")
        .agg(F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed"))
    )
    return (
        files_df.filter(previous_path.isNotNull())
        .join(totals_df, "object_path", "left")
        .fillna(0, ["n_added", "n_removed"])
        .selectExpr(
            "object_path",
            "previous_path",
            "n_data_lines - n_added AS n_kept",
            "n_added",
            "n_removed",
            "n_added + n_removed = 0 AS identical",
        )
    )


def _fingerprint_content(payload: bytes) -> Iterator[tuple[int, str]]:
    try:
        yield codecs.fingerprint(codecs.decompress([payload]))
    except codecs.CorruptObjectError:
        return


def find_duplicate_objects(objects_df: DataFrame) -> DataFrame:
    """Find Zstandard objects with identical content and mark the earliest in each group as the one to keep.

    The decompression tasks emit only lengths and SHA-256 digests, so the content is never shuffled.
    """
    content_keys = ["raw_bytes", "sha256"]
    output_schema = "raw_bytes bigint, sha256 string"
    fingerprints_df = materialize(
        flat_map_objects(
            objects_df,
            _fingerprint_content,
            ["payload"],
            output_schema,
            ["object_path", "landed_at"],
        )
    )
    duplicate_groups_df = (
        fingerprints_df.groupBy(*content_keys)
        .agg(
            F.min(struct("landed_at", "object_path"))["object_path"].alias("keep_path"),
            count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    return join_lookup(fingerprints_df, duplicate_groups_df, content_keys).selectExpr(
        "object_path",
        "keep_path",
        "object_path != keep_path AS is_redundant",
        "n_copies",
        "raw_bytes",
    )


def reconcile(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reconcile landed ticks with stored ticks for the same trade dates, accounting for duplicate rows."""
    landed_df = materialize(landed_df.select(*TICK_COLUMNS)).filter(
        col("trade_date").isNotNull()
    )
    stored_df = (
        stored_df.withColumn("trade_month", trade_month())
        .filter(trade_date_filter(collect_trade_dates(landed_df)))
        .select(*TICK_COLUMNS)
    )
    n_missing = col("n_missing")
    n_surplus = col("n_surplus")
    status = (
        when(col("n_stored") == 0, "not_loaded")
        .when(n_missing + n_surplus == 0, "equal")
        .when(n_surplus == 0, "partial")
        .when(n_missing == 0, "surplus")
        .otherwise("different")
    )
    return (
        count_copies_by_side(landed=landed_df, stored=stored_df)
        .groupBy("trade_date")
        .agg(
            F.sum("landed").alias("n_landed"),
            F.sum("stored").alias("n_stored"),
            F.sum(least("landed", "stored")).alias("n_matched"),
        )
        .selectExpr(
            "*",
            "n_landed - n_matched AS n_missing",
            "n_stored - n_matched AS n_surplus",
        )
        .withColumn("status", status)
    )


def measure_float_precision_loss(lines_df: DataFrame) -> DataFrame:
    """Count, per commodity, the published prices that lose their last digit when stored as 32-bit floats.

    The error is measured in units of that digit. Subtracting the integer part before scaling keeps every step
    exact in double precision, even though a price string may have twenty digits.
    """
    price_text = get("fields", TICK_COLUMNS.index("price"))
    prices_df = (
        with_fields(data_lines(lines_df))
        .select(get("fields", 0).alias("comm"), price_text.alias("written"))
        .filter(
            (col("comm") != "")
            & col("written").rlike(r"\A[0-9]{1,12}(\.[0-9]{1,8})?\z")
        )
        .selectExpr("comm", "written", "split_part(written, '.', 2) AS decimals")
    )
    scale = F.pow(10, length("decimals"))
    stored_fraction = expr(
        "double(float(written)) - double(substring_index(written, '.', 1))"
    )
    error_units = F.abs(stored_fraction * scale - expr("double(concat('0', decimals))"))
    return (
        prices_df.select(
            "comm", when(error_units > 0.499, error_units / scale).alias("loss")
        )
        .groupBy("comm")
        .agg(
            count("*").alias("n_prices"),
            count("loss").alias("n_lossy"),
            F.max("loss").alias("max_error"),
        )
    )
