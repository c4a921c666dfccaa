"""Detect credentials using fixed rules and formats learned from labelled examples.

A key assigned to ``token`` in one document is used to learn a format that detects similar unlabelled keys
elsewhere. One automaton is learned per credential kind, plus one for ordinary strings. Each candidate is then
scored by the log-likelihood ratio, in bits, of its best format against plain-text and random baselines.
"""

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickyard.llm.automata import CHARACTER_CLASSES, Automaton, learn_automaton
from tickyard.llm.batches import (
    CHUNK_BYTES,
    Words,
    build_byte_class_table,
    map_chunks,
    split_by_size,
)
from tickyard.llm.corpus import text_or_empty
from tickyard.llm.spans import Rule, match_rules
from tickyard.workspace import ship_package

# PLAIN labels non-credential examples; FORMAT labels spans detected by a learned format.
PLAIN, FORMAT = "plain", "format"
MIN_CANDIDATE_LENGTH = 16
EXAMPLES_PER_KIND = 1000
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_LENGTH = 256

RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        r"""(?i)(password|passwd|secret|token|key)["']? *[:=]""",
        lambda match: len(match[1]) >= 6,
    ),
    Rule(
        "access",
        re.compile("(AKIA[A-Z0-9]+)"),
        "AKIA",
        lambda match: len(match[1]) >= 20,
    ),
    Rule("hex", re.compile("([0-9a-f]{24,})"), "[0-9a-f]{24}", lambda match: True),
)

_CANDIDATE_ALPHABET = build_byte_class_table(rb"[A-Za-z0-9+/_.-]")
_SECRET_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string, format: string, bits: double>>"


def label_examples(docs: DataFrame, per_kind: int = EXAMPLES_PER_KIND) -> DataFrame:
    """Extract (``kind``, ``value``) training examples: ``RULES`` matches, and other candidates labelled ``PLAIN``.

    Each batch emits only the examples that :func:`learn_formats` could sample with the same ``per_kind``.
    """

    def label_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        matches_by_row = match_rules(chunk["text"], RULES)
        values_by_kind = defaultdict(set)
        for matches in matches_by_row.values():
            for kind, match in matches:
                values_by_kind[kind].add(match[1].rstrip(".=").encode())
        matched_values = set().union(*values_by_kind.values())
        values_by_kind[PLAIN] = {
            value for _, _, value in _extract_candidates(chunk["text"])
        } - matched_values
        for kind, examples in values_by_kind.items():
            valid_values = (
                value for value in examples if 0 < len(value) <= MAX_EXAMPLE_LENGTH
            )
            sample = heapq.nsmallest(per_kind, valid_values, key=_spark_hash_sort_key)
            yield {"kind": [kind] * len(sample), "value": sample}

    return map_chunks(
        docs.select(make_valid_utf8(text_or_empty()).alias("text")),
        label_chunk,
        "kind string, value string",
    )


def learn_formats(
    examples: DataFrame,
    per_kind: int = EXAMPLES_PER_KIND,
    max_examples: int = MAX_EXAMPLES,
    min_examples: int = 5,
) -> dict[str, Automaton]:
    """Learn an automaton for each ``kind`` with at least ``min_examples`` distinct values.

    Training uses a hash-based sample of at most ``per_kind`` values per kind and ``max_examples`` in total.
    Values must be printable ASCII of up to ``MAX_EXAMPLE_LENGTH`` characters; other values and nulls are skipped.
    """
    sample = (
        examples.where(
            col("kind").isNotNull()
            & col("value").rlike(rf"\A[ -~]{{1,{MAX_EXAMPLE_LENGTH}}}\z")
        )
        .select("kind", "value")
        .distinct()
        .withColumn(
            "draw",
            row_number().over(
                Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
            ),
        )
        .where(col("draw") <= per_kind)
        .orderBy("draw", "kind")
        .limit(max_examples)
    )
    values_by_kind = defaultdict(list)
    for example in sample.collect():
        values_by_kind[example["kind"]].append(example["value"].encode())
    return {
        kind: learn_automaton(values)
        for kind, values in values_by_kind.items()
        if len(values) >= min_examples
    }


def scan_secrets(
    docs: DataFrame, formats: dict[str, Automaton] | None = None, min_bits: float = 12.0
) -> DataFrame:
    """Add a ``secrets`` column of credential spans, sorted by start offset and then by ``RULES`` order.

    All rule matches are included. A candidate is a run of at least ``MIN_CANDIDATE_LENGTH`` letters, digits or
    ``+/_.-``. A candidate scoring at least ``min_bits`` adds a ``FORMAT`` span or, if rule matches contain it, sets
    their ``format`` and ``bits`` instead. The column can be passed to :func:`tickyard.llm.spans.redact`.

    ``formats`` is the output of :func:`learn_formats` and is learned from ``docs`` by default; if empty, only the
    rules apply. Null and empty texts have no spans. Rows are scanned independently and in full, without a shuffle.
    """
    ship_package(docs.sparkSession)
    formats = learn_formats(label_examples(docs)) if formats is None else formats
    find_spans = partial(_find_secret_spans, formats=formats, min_bits=min_bits)
    arrow_type = to_arrow_type(DataType.fromDDL(_SECRET_SPANS_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        chunk_ranges = split_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.array(
            [
                spans
                for start, stop in chunk_ranges
                for spans in find_spans(texts[start:stop])
            ],
            arrow_type,
        )

    return docs.withColumn(
        "secrets",
        arrow_udf(scan_batch, _SECRET_SPANS_TYPE)(make_valid_utf8(text_or_empty())),
    )


def score_candidate(
    value: bytes, formats: dict[str, Automaton]
) -> tuple[float, str | None]:
    """Return the log-likelihood ratio, in bits, and the kind of the format that best fits ``value``.

    The baseline is the better of the plain-text model and a uniform model over the character classes in ``value``.
    The uniform model prevents, say, a long number from being classified as hex just because prose has few digits.
    """
    costs = [
        (automaton.bits(value), kind)
        for kind, automaton in formats.items()
        if kind != PLAIN
    ]
    best_cost, kind = min(costs, default=(math.inf, None))
    alphabet_size = sum(
        len(char_class)
        for char_class in CHARACTER_CLASSES
        if not char_class.isdisjoint(value)
    )
    uniform_cost = len(value) * math.log2(alphabet_size) + math.log2(
        math.e * len(value)
    )
    return (
        min(uniform_cost, formats[PLAIN].bits(value) if PLAIN in formats else math.inf)
        - best_cost,
        kind,
    )


def _spark_hash_sort_key(value: bytes) -> int:
    """Return a sort key that matches the ordering of Spark's ``xxhash64`` (signed, seed 42)."""
    return xxhash.xxh64_intdigest(value, 42) ^ 1 << 63


def _extract_candidates(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    """Yield (row, start, value) for each candidate, with leading and trailing dots stripped."""
    # Encode one byte per code point so that byte offsets equal code point offsets.
    tokens = Words.split(
        [text.encode("latin-1", "replace") for text in texts.to_pylist()],
        _CANDIDATE_ALPHABET,
    )
    candidate_indices = np.flatnonzero(
        tokens.ends - tokens.starts >= MIN_CANDIDATE_LENGTH
    )
    rows = np.searchsorted(tokens.bounds, candidate_indices, "right") - 1
    locations = np.column_stack(
        [
            rows,
            tokens.origins[rows],
            tokens.starts[candidate_indices],
            tokens.ends[candidate_indices],
        ]
    )
    for row, row_offset, start, end in locations.tolist():
        left_stripped = tokens.data[start:end].lstrip(b".")
        if len(value := left_stripped.rstrip(b".")) >= MIN_CANDIDATE_LENGTH:
            yield row, end - len(left_stripped) - row_offset, value


def _find_secret_spans(
    texts: pa.Array, formats: dict[str, Automaton], min_bits: float
) -> list[list[dict]]:
    def make_span(kind: str, start: int, end: int) -> dict:
        return {"kind": kind, "start": start, "end": end, "replacement": "[secret]"}

    spans_by_row = [[] for _ in range(len(texts))]
    for row, matches in match_rules(texts, RULES).items():
        spans_by_row[row] = [make_span(kind, *match.span()) for kind, match in matches]
    for row, start, value in _extract_candidates(texts):
        bits, kind = score_candidate(value, formats)
        if bits >= min_bits:
            spans_by_row[row].append(
                make_span(FORMAT, start, start + len(value))
                | {"format": kind, "bits": bits}
            )
    return [
        _merge_covered_spans(row_spans) if len(row_spans) > 1 else row_spans
        for row_spans in spans_by_row
    ]


def _merge_covered_spans(spans: list[dict]) -> list[dict]:
    """Sort spans and merge each ``FORMAT`` span into any enclosing rule spans, copying its format and score."""
    merged, latest_by_kind = [], {}
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["kind"] != FORMAT:
            latest_by_kind[span["kind"]] = span
        elif enclosing_spans := [
            rule_span
            for rule_span in latest_by_kind.values()
            if rule_span["end"] >= span["end"]
        ]:
            for rule_span in enclosing_spans:
                rule_span.update(format=span["format"], bits=span["bits"])
            continue
        merged.append(span)
    return merged
