"""Boilerplate removal: drop lines that appear on many distinct sites.

Implemented entirely in Spark SQL. Distinct sites per line are counted with a HyperLogLog sketch, which has a
bounded size and can be merged across tasks and crawls. An exact distinct count is computed only for lines
whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickyard.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    select_with_key,
    temp_column_name,
    materialize,
    text_or_empty,
    with_text,
)
from tickyard.llm.expressions import has_word, let

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 6


def extract_line_occurrences(docs: DataFrame, site: Column | None = None) -> DataFrame:
    """Return one row per line containing a word: document key, ``line_no``, and hashed ``line`` and ``site``.

    Lines are split on ``\\n`` and trimmed before hashing. ``site`` defaults to the ``source`` column but can be
    any expression, such as the host of a URL. All null sites count as a single site.
    """
    site = col("source") if site is None else site
    return (
        select_with_key(docs, site=xxhash64(site), lines=split(text_or_empty(), "\n"))
        .select(
            *KEY_COLUMNS, "site", posexplode_outer("lines").alias("line_no", "line")
        )
        .filter(has_word(col("line")))
        .withColumn("line", unhex(md5(btrim("line", lit(" \t\v\f\r")))))
    )


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Build an HLL ``sketch`` of sites per ``line``. Use ``hll_union_agg`` to merge sketches across crawls."""
    return occurrences.groupBy("line").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its ``n_sites`` count and ``is_exact`` flag.

    ``occurrences`` is scanned twice, so it should be materialized first.
    """
    margin = max(
        1,
        math.ceil(_ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites),
    )
    estimates = materialize(
        build_site_sketches(occurrences, sketch_bits)
        .select("line", hll_sketch_estimate("sketch").alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        occurrences.join(estimates.filter(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return exact_counts.unionByName(
        estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | None = None,
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    Other lines keep their order and content. Blank lines and lines repeated within only one site are never
    removed. Null text stays null, and text that is entirely boilerplate becomes empty. Duplicate rows do not
    increase site counts and are cleaned identically. With ``spare_first``, each boilerplate line is retained in
    the lowest-keyed document containing it, so that text mirrored on many sites is not lost from the corpus.
    """
    return _remove_boilerplate_lines(
        docs, "n_removed_lines", site, min_sites, spare_first
    )


def drop_boilerplate(
    docs: DataFrame,
    site: Column | None = None,
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but add no count column and drop documents that lose all their words."""
    count_col = temp_column_name("n_removed")
    cleaned = _remove_boilerplate_lines(docs, count_col, site, min_sites, spare_first)
    return cleaned.filter((col(count_col) == 0) | has_word(col("text"))).drop(count_col)


def _remove_boilerplate_lines(
    docs: DataFrame,
    count_col: str,
    site: Column | None,
    min_sites: int,
    spare_first: bool,
) -> DataFrame:
    occurrences = materialize(extract_line_occurrences(docs, site))
    boilerplate = occurrences.join(
        materialize(find_boilerplate_lines(occurrences, min_sites).select("line")),
        "line",
        "left_semi",
    )
    if spare_first:
        first_docs = boilerplate.groupBy("line").agg(
            F.min(struct(*KEY_COLUMNS)).alias("first")
        )
        boilerplate = boilerplate.join(materialize(first_docs), "line").filter(
            struct(*KEY_COLUMNS) != col("first")
        )
    removed_col = temp_column_name("removed")
    removals = materialize(
        boilerplate.groupBy(*KEY_COLUMNS).agg(collect_set("line_no").alias(removed_col))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col(removed_col)
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = when(col(removed_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    n_removed = coalesce(array_size(removed_col), lit(0)).cast("long")
    return (
        with_text(join_results(docs, removals), text)
        .withColumn(count_col, n_removed)
        .drop(removed_col)
    )
