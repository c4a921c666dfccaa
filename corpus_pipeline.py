"""Build a training mix from raw documents: filter, remove boilerplate, deduplicate, decontaminate and interleave.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the
last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tickyard.llm.corpus import read_table, materialize
from tickyard.llm.decontamination import drop_contaminated
from tickyard.llm.line_dedup import drop_boilerplate
from tickyard.llm.mixing import mix_sources, compute_temperature_weights
from tickyard.llm.near_dedup import drop_near_duplicates
from tickyard.llm.quality import drop_low_quality


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or atypical for their language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but one document, and drop documents that become empty.

    Null sources count as a single source. Texts that were already null or empty pass through unchanged.
    """
    return drop_boilerplate(docs, spare_first=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Texts without words are never grouped."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size, and assign every document a position in the mix.

    ``position`` is the training order. An exhausted source leaves gaps in it, while the remaining sources continue
    in proportion to their weights. ``in_mix`` flags the prefix in which the target shares still hold. Null sources
    count as a single source, and duplicate rows share a position.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
