"""Null-safe joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_BYTES = 64 << 20
NUM_SALTS = 256
MAX_HOT_KEYS = 500


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = reduce(
        and_,
        (expr(f"`{key}` <=> `{right_key}`") for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from its JSON-encoded length, which tends to overstate its size in memory."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def partition_salt(n_salts: int = NUM_SALTS) -> Column:
    """Return a salt derived from the row's partition ID.

    Unlike a hash of the row's values, it can separate identical rows. Unlike a random salt, it stays the
    same when a lost partition is recomputed.
    """
    return spark_partition_id() % n_salts


def has_hot_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for rows whose key is a hot key in ``facts``.

    Scans ``facts`` once with a frequent-items sketch to find at most ``MAX_HOT_KEYS`` hot keys.
    """
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    hot_keys = expr(
        f"filter(approx_top_k(key, {MAX_HOT_KEYS}), top -> top.count * {MAX_HOT_KEYS} > count(*)).item"
    )
    return key_hash.isin(facts.select(key_hash.alias("key")).agg(hot_keys).first()[0])


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key to both sides to distribute each hot key's fact rows across many tasks.

    Only lookup rows with a hot key are replicated.
    """
    is_hot = has_hot_key(facts, keys)
    salts = sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0))
    return (
        facts.withColumn("salt", when(is_hot, partition_salt()).otherwise(0)),
        lookup.withColumn("salt", explode(salts)),
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe shuffle join with the hot keys salted."""
    return null_safe_join(
        *salt_hot_keys(facts, lookup, keys), [*keys, "salt"], how
    ).drop("salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a large, skewed ``facts`` table to a ``lookup`` table with few rows per key.

    The lookup is scanned first to estimate its size, so it should be materialized or cheap to compute. If it fits
    in ``broadcast_bytes``, it is broadcast to avoid shuffling the facts; otherwise :func:`salted_join` is used.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def prefilter_facts(
    facts: DataFrame, keys_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Filter ``facts`` with a broadcast semi join against ``keys_df`` to reduce a downstream shuffle.

    If ``keys_df`` is too large to broadcast, ``facts`` is returned unchanged, since filtering would itself
    require a shuffle. Callers must therefore still apply an exact match afterwards.
    """
    if estimate_size_bytes(keys_df) > broadcast_bytes:
        return facts
    return null_safe_join(facts, broadcast(keys_df), keys_df.columns, "left_semi")
