"""Regex-based detection and redaction of sensitive text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based and measured in code points.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tickyard.llm.corpus import with_text
from tickyard.workspace import ship_package


@dataclass(frozen=True)
class Rule:
    """A regex rule whose leftmost, non-overlapping matches become spans if they pass the ``accepts`` predicate.

    ``hint`` is a prefilter regex that must match every text containing such a span. It runs over whole batches in
    linear time, so ``pattern`` is only applied to the few candidate texts.
    """

    kind: str
    pattern: re.Pattern
    hint: str
    accepts: Callable[[re.Match], bool]


def match_rules(
    texts: pa.Array, rules: Sequence[Rule]
) -> dict[int, list[tuple[str, re.Match]]]:
    """Map each matching row's index to its (kind, match) pairs, sorted by start offset and then by rule order."""
    matches_by_row = defaultdict(list)
    for rule in rules:
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)).tolist():
            matches = filter(rule.accepts, rule.pattern.finditer(texts[row].as_py()))
            matches_by_row[row] += [(rule.kind, match) for match in matches]
    return {
        row: sorted(spans, key=lambda span: span[1].start())
        for row, spans in matches_by_row.items()
        if spans
    }


def redact(docs: DataFrame, spans: str) -> DataFrame:
    """Replace each span in ``text`` with its ``replacement``. Null text stays null.

    ``spans`` is the name of a column of spans sorted by start offset. Overlapping spans are merged and use the
    first span's replacement.
    """
    ship_package(docs.sparkSession)
    return with_text(
        docs, arrow_udf(_replace_spans, "string")(make_valid_utf8("text"), col(spans))
    )


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted_texts = []
    for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for span in row_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        redacted_texts.append("".join([*parts, text[cursor:]]) if row_spans else text)
    return pa.array(redacted_texts, pa.string())
