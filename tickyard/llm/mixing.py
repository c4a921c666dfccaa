"""Weighted interleaving of sources using Pfair scheduling.

Implemented entirely in Spark SQL. Each source is randomly ordered and split into blocks, and the mix is a
sequence of slots holding one block each. For weight ``w`` out of a total ``W``, block ``j`` is released at slot
``floor(j * W / w)`` and is due before slot ``ceil((j + 1) * W / w)``. Each slot is assigned to the released
block with the earliest deadline. No deadline is ever missed, so after any number of slots each source deviates
from its target share by less than one block.

The schedule repeats every ``W`` slots. One period is computed from the weights alone, and each document's slot
is derived with a join and arithmetic, which avoids a global sort of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickyard.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    select_with_key,
    materialize,
    materialize_with_metrics,
)
from tickyard.llm.expressions import ceil_div, floor_div, let
from tickyard.operators.joins import join_lookup, null_safe_join
from tickyard.operators.ordering import with_total_before
from tickyard.workspace import get_shuffle_partitions

_ROWS_PER_SHARD = 100_000
_SLOTS_PER_CHUNK = 512
_SCHEDULER_STATE_TYPE = "struct<served: array<long>, picks: array<struct<phase: long, lane: int, served: long>>>"


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    levels: int = 100,
    size: Column | None = None,
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from 1 to ``levels``, proportional to its size raised to ``exponent``."""
    totals, metrics = materialize_with_metrics(
        docs.groupBy("source").agg(F.sum(_effective_size(size)).alias("n")),
        n=F.max("n"),
    )
    weight = F.round(levels * F.pow(col("n") / metrics["n"], exponent))
    return totals.select(
        "source", greatest(weight, lit(1)).cast("long").alias("weight")
    )


def schedule_pfair_period(sources: DataFrame) -> DataFrame:
    """Compute one ``period`` of the schedule. Sources of equal ``weight`` are indexed from 0 by ``member``.

    Each source gets ``weight`` rows, one per ``turn``, with the slot within the period as ``phase``. Deadline
    ties are broken by lower weight, then lower member. Sources of equal weight are therefore served round-robin,
    so the scheduler only needs to track one queue (``lane``) per distinct weight.
    """
    lanes, period = col("lanes"), col("period")

    def assign_slot(state: Column, phase: Column) -> Column:
        def deadline_if_released(lane: Column, served: Column) -> Column:
            turn = floor_div(served, lane["members"])
            release_slot = floor_div(turn * period, lane["weight"])
            return when(
                release_slot <= phase, ceil_div((turn + 1) * period, lane["weight"])
            )

        def update_state(selected_lane: Column) -> Column:
            served = transform(
                state["served"],
                lambda n, lane: n + (lane == selected_lane).cast("long"),
            )
            assignment = struct(
                phase.alias("phase"),
                selected_lane.alias("lane"),
                state["served"][selected_lane].alias("served"),
            )
            return struct(
                served.alias("served"),
                array_append(state["picks"], assignment).alias("picks"),
            )

        deadlines = zip_with(lanes, state["served"], deadline_if_released)
        return let(
            let(
                deadlines,
                lambda values: array_position(values, array_min(values)).cast("int")
                - 1,
            ),
            update_state,
        )

    def schedule_chunk(served: Column, chunk_id: Column) -> Column:
        start = chunk_id.cast("long") * _SLOTS_PER_CHUNK
        phases = sequence(start, least(start + _SLOTS_PER_CHUNK, period) - 1)
        return aggregate(
            phases, struct(served, array()).cast(_SCHEDULER_STATE_TYPE), assign_slot
        )

    # The first pass keeps only each chunk's initial state; the chunks are then expanded into slots independently.
    chunk_ids = sequence(lit(0), ceil_div(period, _SLOTS_PER_CHUNK) - 1)
    initial_states = aggregate(
        chunk_ids,
        array(array_repeat(lit(0), F.size(lanes))).cast("array<array<long>>"),
        lambda acc, chunk_id: array_append(
            acc, schedule_chunk(element_at(acc, -1), chunk_id)["served"]
        ),
    )
    lane = lanes[col("lane")]
    return (
        sources.groupBy("weight")
        .agg(count("*").alias("members"))
        .agg(
            sort_array(collect_list(struct("weight", "members"))).alias("lanes"),
            F.sum(col("weight") * col("members")).alias("period"),
        )
        .filter(period > 0)
        .select(
            "*",
            posexplode(F.slice(initial_states, 1, F.size(chunk_ids))).alias(
                "stretch", "state"
            ),
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "stretch")
        .select(
            lanes, period, inline(schedule_chunk(col("state"), col("stretch"))["picks"])
        )
        .select(
            lane["weight"].alias("weight"),
            (col("served") % lane["members"]).alias("member"),
            floor_div(col("served"), lane["members"]).alias("turn"),
            "phase",
            period,
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
    max_shortfall: float = 0.01,
) -> DataFrame:
    """Interleave sources by weight, adding ``target_share``, ``block``, ``slot``, ``position`` and ``in_mix``.

    ``weights`` maps each ``source`` to an integer ``weight``; rows for the same source are summed. ``block_size``
    is measured in documents, or in units of ``size`` (such as a token count) if given. Null sizes and sizes below
    1 count as 1, and a document belongs to the block in which it starts. Sorting by ``position`` gives the
    training order, which is deterministic for the same documents and ``seed``.

    Sampling is without replacement, so the target proportions eventually break down. ``in_mix`` is true until
    exhausted sources account for ``max_shortfall`` of the total weight; with 0, until the first is exhausted.
    Later documents keep their slots, which are no longer contiguous.

    Null is treated as a regular source. Weights without documents are ignored. Documents whose source has no
    positive weight get nulls and are excluded from the mix. Duplicate rows count once and share a position.
    """
    unique_docs, metrics = materialize_with_metrics(
        select_with_key(docs, source=col("source"), size=_effective_size(size))
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("source").alias("source"), F.max("size").alias("size")),
        n_docs=count("*"),
    )
    target_weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").cast("long").alias("weight"))
        .filter("weight > 0")
    )
    block_counts = unique_docs.groupBy("source").agg(
        ceil_div(F.sum("size"), block_size).alias("n_blocks")
    )
    active_sources = materialize(
        null_safe_join(block_counts, target_weights, ["source"]).withColumn(
            "size", lit(1)
        )
    )
    sources = materialize(
        _with_shuffled_offsets(
            active_sources, ["weight"], ["source"], "member", metrics["n_docs"], seed
        )
    )
    schedule = materialize(schedule_pfair_period(sources))

    def with_slot(df: DataFrame, block_col: str) -> DataFrame:
        turns = df.withColumn("turn", col(block_col) % col("weight"))
        slot = floor_div(col(block_col), col("weight")) * col("period") + col("phase")
        return join_lookup(turns, schedule, ["weight", "member", "turn"]).withColumn(
            "slot", slot
        )

    cutoff_slot = (
        with_slot(sources, "n_blocks")
        .agg(percentile("slot", max_shortfall, col("weight")))
        .first()[0]
    )
    weighted_docs = join_lookup(unique_docs, sources.drop("n_blocks"), ["source"]).drop(
        "source"
    )
    doc_offsets = _with_shuffled_offsets(
        weighted_docs,
        ["weight", "member"],
        KEY_COLUMNS,
        "offset",
        metrics["n_docs"],
        seed,
    )
    positions = with_slot(
        doc_offsets.withColumn("block", floor_div(col("offset"), block_size)), "block"
    ).select(
        *KEY_COLUMNS,
        (col("weight") / col("period")).alias("target_share"),
        "block",
        "slot",
        (col("slot") * block_size + col("offset") % block_size).alias("position"),
    )
    return join_results(docs, materialize(positions)).withColumn(
        "in_mix", coalesce(col("slot") < lit(cutoff_slot), lit(False))
    )


def _effective_size(size: Column | None) -> Column:
    return lit(1).cast("long") if size is None else greatest(size.cast("long"), lit(1))


def _with_shuffled_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    output_col: str,
    n_rows: int,
    seed: int,
) -> DataFrame:
    """Randomly order each group and replace ``size`` with its exclusive prefix sum, named ``output_col``.

    Shards are ranges of the seeded hash used as the sort key, so the shard count does not affect the order.
    """
    shard_bits = max(
        8 * get_shuffle_partitions(df.sparkSession), n_rows // _ROWS_PER_SHARD
    ).bit_length()
    sort_key = xxhash64(lit(seed), *key_cols)
    sharded = df.withColumns(
        {"draw": sort_key, "shard": shiftright(sort_key, 64 - shard_bits)}
    )
    offsets = with_total_before(
        sharded, "size", group_cols, ["shard"], ["draw", *key_cols]
    )
    return offsets.withColumnRenamed("total_before", output_col).drop(
        "draw", "shard", "size"
    )
