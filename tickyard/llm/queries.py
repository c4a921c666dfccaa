"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickyard.llm import chat, pii, quality, secret_scan
from tickyard.llm.corpus import read_table, text_or_empty
from tickyard.llm.decontamination import find_contamination
from tickyard.llm.line_dedup import remove_boilerplate
from tickyard.llm.lm_scoring import score_documents
from tickyard.llm.mixing import mix_sources, compute_temperature_weights
from tickyard.llm.near_dedup import group_near_duplicates
from tickyard.llm.spans import Rule
from tickyard.llm.substring_dedup import remove_repeated_substrings


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match = get("matches", 0)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("edit_distance"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials in each document and count those matching a format learned from the corpus."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    n_format_matches = size(array_compact("secrets.bits")).cast("long")
    return scanned.select(
        *_summarize_spans(col("secrets"), secret_scan.RULES),
        n_format_matches.alias("n_in_learned_format"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return round-trip digests to verify that no turn or target is lost or duplicated."""
    window = struct(
        "first_token",
        chat.parse_new_turns().alias("turns"),
        chat.extract_target_texts().alias("targets"),
    )
    turns = flatten("windows.turns")
    targets = array_join(flatten("windows.targets"), "")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        chat.format_chats(conversations)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length(targets).cast("long").alias("loss_chars"),
            sha2(targets, 256).alias("loss_sha256"),
            "formatted_chars",
            size("windows").cast("long").alias("n_windows"),
        )
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model trained on all other documents."""
    scored = score_documents(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "n_words", "n_backoffs", "log10_score", "perplexity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, compute_temperature_weights(docs))
    return mixed.select(
        "doc_id", "source", "target_share", "block", "slot", "position", "in_mix"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII and disclosing terms in each document."""
    annotated = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return annotated.select(*_summarize_spans(col("personal_data"), pii.RULES))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines (those shared by many sources) from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *quality.RESULT_COLUMNS
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _summarize_spans(spans: Column, rules: Sequence[Rule]) -> list[Column]:
    """Return ``doc_id``, per-rule counts, a digest of rule spans, all spans as text, and the non-rule span count."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        return array_join(
            transform(
                selected_spans,
                lambda s: concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    rule_spans = filter_by_kind(*(rule.kind for rule in rules))
    return [
        col("doc_id"),
        *(
            size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in rules
        ),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (size(spans) - size(rule_spans)).cast("long").alias("n_added"),
    ]
