"""Detect PII and the correlated terms that disclose it (based on Sánchez and Batet, 2016).

The *entities* to protect are the email addresses, IP addresses, card numbers and phone numbers matched by
``RULES``. Masking them is not enough if a nearby surname or street name reveals the same information. A term's
*disclosure* score for an entity is ``PMI(entity, term) / IC(entity)``, where ``IC`` is the entity's information
content and ``PMI`` is their pointwise mutual information, both estimated from the whole corpus. A score of 1
means that the term never occurs without the entity. Terms that reach a threshold are generalised or removed
throughout the corpus.

The corpus is never shuffled. It is scanned four times: to extract entities, to find terms that co-occur with a
recurring entity, to compute those terms' document frequencies, and to locate the disclosing terms.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    log,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)

from tickyard.llm.batches import (
    Words,
    take_keys,
    map_chunks,
    random_odd_uint64,
    find_runs,
    summed_counts,
)
from tickyard.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_with_key,
    materialize,
    materialize_with_metrics,
    text_or_empty,
)
from tickyard.llm.spans import Rule, match_rules, redact

# Span kind for disclosing terms.
TERM = "term"

_MENTIONS_SCHEMA = (
    f"{KEY_SCHEMA}, kind string, start long, end long, entity long, is_first boolean"
)
_COOCCURRENCES_SCHEMA = "entity long, term long, context long, is_first boolean"
_TERM_SPANS_SCHEMA = f"{KEY_SCHEMA}, start long, end long, term long"
_BLOOM_FILTER_WORDS = 1 << 18


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        14 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


# The email and IP patterns scan a non-matching run only once, instead of retrying at each of its characters.
RULES = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        r"@[A-Za-z0-9-]+\.",
        lambda match: match[1] is not None,
    ),
    Rule(
        "ip",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ip_address,
    ),
    Rule(
        "card",
        re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        r"[0-9]([ -]?[0-9]){13}",
        _is_card_number,
    ),
    Rule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if a document contains both, at any distance. They must co-occur in at least
    ``min_support`` distinct contexts, so duplicate passages add no support. A document's context is the shortest
    passage that contains every occurrence of both, including ``context_words`` words on either side of the
    entity. A term with enough support is sanitised if its disclosure score is at least ``max_share``.
    """

    max_share: float = 0.98
    context_words: int = 20
    min_support: int = 2


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans, sorted by start offset and then by ``RULES`` order.

    Each span has a ``replacement`` and a ``disclosure`` score. An entity's replacement is its kind, such as
    ``[email]``. A ``TERM`` span is an alphanumeric token outside all entities, compared after ASCII lowercasing.
    Its replacement is the closest non-disclosing broader term, or the empty string if there is none.
    ``taxonomy`` supplies broader terms in columns ``term``, ``broader`` and ``level`` (lowest is closest).

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get the same spans
    and add no support.
    """
    texts = select_with_key(docs, text=make_valid_utf8(text_or_empty()))
    mentions = materialize(map_chunks(texts, _extract_mentions, _MENTIONS_SCHEMA))
    spans = mentions.select(*KEY_COLUMNS, "kind", "start", "end").withColumns(
        {"replacement": format_string("[%s]", "kind"), "disclosure": lit(1.0)}
    )
    terms, metrics = materialize_with_metrics(
        _find_disclosing_terms(texts, mentions, policy), n=count("*")
    )
    if metrics["n"]:
        candidate_spans = map_chunks(
            texts,
            partial(_extract_term_spans, sieve=_build_bloom_filter(terms)),
            _TERM_SPANS_SCHEMA,
        )
        term_spans = (
            candidate_spans.join(_with_replacement(terms, taxonomy), "term")
            .drop("term")
            .withColumn("kind", lit(TERM))
        )
        spans = spans.unionByName(term_spans)

    rule_rank = array_position(lit([*(rule.kind for rule in RULES), TERM]), col("kind"))
    span = struct("kind", "start", "end", "replacement", "disclosure").alias("span")
    sorted_spans = sort_array(collect_set(struct("start", rule_rank, span)))["span"]
    annotated = join_results(
        docs,
        materialize(
            spans.groupBy(*KEY_COLUMNS).agg(sorted_spans.alias("personal_data"))
        ),
    )
    return annotated.withColumn("personal_data", coalesce("personal_data", array()))


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`find_personal_data` and redact ``text``. Span offsets refer to the original text."""
    return redact(find_personal_data(docs, policy, taxonomy), "personal_data")


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that violates the policy, with its maximum ``disclosure`` score across entities."""
    entities, metrics = materialize_with_metrics(
        mentions.filter("is_first")
        .groupBy("entity")
        .agg(
            count("*").alias("n_with_entity"),
            count_distinct(*KEY_COLUMNS).alias("n_different"),
        )
        .filter(col("n_different") >= policy.min_support),
        n=count("*"),
    )
    empty_result = entities.select(
        col("entity").alias("term"), lit(0.0).alias("disclosure")
    ).limit(0)
    if not metrics["n"]:
        return empty_result
    extract_cooccurrences = partial(
        _extract_cooccurrences,
        sieve=_build_bloom_filter(entities, "entity"),
        reach=policy.context_words,
    )
    cooccurrences = materialize(
        map_chunks(texts.select("text"), extract_cooccurrences, _COOCCURRENCES_SCHEMA)
        .groupBy("entity", "term")
        .agg(
            count("*").alias("n_together"),
            count_distinct("context").alias("n_contexts"),
            count_if("is_first").alias("n"),
        )
    )
    support = col("n_contexts")
    prior = col("n_with_entity") / texts.count()
    posterior = support / (support + col("n_with_term") - col("n_together"))

    def filter_disclosing_pairs(pairs: DataFrame, doc_counts: DataFrame) -> DataFrame:
        return (
            pairs.join(
                doc_counts.groupBy("term").agg(F.sum("n").alias("n_with_term")), "term"
            )
            .withColumn(
                "disclosure", try_divide(log(posterior) - log(prior), -log(prior))
            )
            .filter(col("disclosure") >= policy.max_share)
        )

    # Additional documents containing a term can only lower its score, so pairs already below the threshold can be
    # pruned. This avoids counting common terms, for which every task would emit a count.
    supported_pairs = (
        cooccurrences.filter(support >= policy.min_support)
        .drop("n")
        .join(entities, "entity")
    )
    pairs, metrics = materialize_with_metrics(
        filter_disclosing_pairs(supported_pairs, cooccurrences).select(
            *supported_pairs.columns
        ),
        n=count("*"),
    )
    if not metrics["n"]:
        return empty_result
    count_documents = partial(
        _compute_document_frequencies, sieve=_build_bloom_filter(pairs)
    )
    doc_counts = map_chunks(
        texts.select("text"),
        count_documents,
        "term long, n long",
        combine=summed_counts,
    )
    return (
        filter_disclosing_pairs(pairs, doc_counts)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _with_replacement(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    if taxonomy is None:
        return terms.withColumn("replacement", lit(""))

    def hash_terms(phrases: pa.Array) -> pa.Array:
        words = Words.terms(phrases.fill_null("").cast(pa.binary()).to_pylist())
        return pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.hashes().view(np.int64)
        )

    hash_terms_udf = arrow_udf(hash_terms, "array<long>")
    replacements = (
        taxonomy.select(
            hash_terms_udf("term").alias("words"),
            "level",
            "broader",
            explode(hash_terms_udf("broader")).alias("term"),
        )
        .filter(size("words") == 1)
        .join(terms, "term", "left")
        .groupBy(col("words")[0].alias("narrow"), "level", "broader")
        .agg(count("disclosure").alias("n_disclosing"))
        .filter(col("n_disclosing") == 0)
        .groupBy(col("narrow").alias("term"))
        .agg(F.min(struct("level", "broader"))["broader"].alias("replacement"))
    )
    return terms.join(materialize(replacements), "term", "left").fillna(
        {"replacement": ""}
    )


def _build_bloom_filter(rows: DataFrame, column: str = "term") -> Broadcast:
    """Broadcast a 2 MB Bloom filter of the hashes in ``column``. Downstream joins remove false positives."""
    bit_mask = expr(f"shiftleft(1L, int({column} & 63))")
    word_index = (
        shiftright(column, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("place")
    )
    nonzero_words = (
        rows.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bloom_filter(hashes: np.ndarray, sieve: Broadcast) -> np.ndarray:
    return np.flatnonzero(
        sieve.value[hashes >> 6 & _BLOOM_FILTER_WORDS - 1] >> (hashes & 63) & 1
    )


def _extract_terms_and_entities(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, list[tuple[int, int, str, re.Match]]]:
    """Return the terms outside entities, their hashes, and each entity's (row, byte offset, kind, match)."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    entities = []
    for row, matches in match_rules(texts, RULES).items():
        masked = bytearray(encoded_texts[row])
        byte_offset = 0
        char_offset = 0
        for kind, match in matches:
            byte_offset = byte_offset + len(
                match.string[char_offset : match.start()].encode()
            )
            char_offset = match.start()
            masked[byte_offset : byte_offset + len(match[0])] = b" " * len(match[0])
            entities.append((row, byte_offset, kind, match))
        encoded_texts[row] = bytes(masked)
    words = Words.terms(encoded_texts)
    return words, words.hashes().view(np.int64), entities


def _hash_entity(kind: str, match: re.Match) -> int:
    normalized = (
        _extract_digits(match) if kind in ("card", "phone") else match[0].lower()
    )
    return xxhash.xxh3_64_intdigest(f"{kind}:{normalized}".encode()) - 2**63


def _extract_mentions(chunk: pa.RecordBatch) -> Iterator[dict]:
    """Yield entity mentions. ``is_first`` flags an entity's first mention per row, for counting documents."""
    rows, mentions, seen = [], [], set()
    for row, matches in match_rules(chunk["text"], RULES).items():
        for kind, match in matches:
            entity = _hash_entity(kind, match)
            rows.append(row)
            mentions.append((kind, *match.span(), entity, (row, entity) not in seen))
            seen.add((row, entity))
    if mentions:
        yield take_keys(chunk, rows) | dict(
            zip(("kind", "start", "end", "entity", "is_first"), zip(*mentions))
        )


def _extract_cooccurrences(
    chunk: pa.RecordBatch, sieve: Broadcast, reach: int
) -> Iterator[dict]:
    """Yield each row's distinct (entity, term) pairs with a ``context`` hash, for entities in the Bloom filter.

    ``is_first`` flags one entity per row, so counting the flagged pairs gives each term's document count.
    """
    words, term_hashes, entities = _extract_terms_and_entities(chunk["text"])
    entity_hashes = np.array(
        [_hash_entity(kind, match) for *_, kind, match in entities], np.int64
    )
    positions_by_row = {}
    for mention_index in _probe_bloom_filter(entity_hashes, sieve):
        row, byte_offset, *_ = entities[mention_index]
        word_position = (
            np.searchsorted(words.starts, words.origins[row] + byte_offset)
            - words.bounds[row]
        )
        positions_by_row.setdefault(row, {}).setdefault(
            entity_hashes[mention_index], []
        ).append(word_position)
    for row, positions_by_entity in positions_by_row.items():
        row_terms = term_hashes[words.bounds[row] : words.bounds[row + 1]]
        unique_terms, term_starts = np.unique(row_terms, return_index=True)
        term_stops = len(row_terms) - np.unique(row_terms[::-1], return_index=True)[1]
        hash_passages = _make_passage_hasher(row_terms)
        for entity_index, (entity, positions) in enumerate(positions_by_entity.items()):
            start = max(min(positions) - reach, 0)
            stop = min(max(positions) + reach, len(row_terms))
            context_hashes = hash_passages(
                np.minimum(term_starts, start), np.maximum(term_stops, stop)
            )
            yield {
                "entity": np.full(len(unique_terms), entity),
                "term": unique_terms,
                "context": context_hashes,
                "is_first": np.full(len(unique_terms), entity_index == 0),
            }


def _make_passage_hasher(
    term_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a polynomial hasher for ranges of ``term_hashes``. Equal passages hash the same at any offset."""
    base = int(random_odd_uint64(0, 1)[0])
    powers, inverse_powers = (
        np.cumprod(np.full(len(term_hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(term_hashes.view(np.uint64) * powers)
    )
    return lambda starts, stops: (
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _compute_document_frequencies(
    chunk: pa.RecordBatch, sieve: Broadcast
) -> Iterator[dict]:
    words, term_hashes, _ = _extract_terms_and_entities(chunk["text"])
    candidate_indices = _probe_bloom_filter(term_hashes, sieve)
    unique_terms, term_ids = np.unique(
        term_hashes[candidate_indices], return_inverse=True
    )
    term_row_keys = np.sort(term_ids * len(chunk) + words.rows()[candidate_indices])
    yield {
        "term": unique_terms,
        "n": np.bincount(term_row_keys[find_runs(term_row_keys)[0]] // len(chunk)),
    }


def _extract_term_spans(chunk: pa.RecordBatch, sieve: Broadcast) -> Iterator[dict]:
    words, term_hashes, _ = _extract_terms_and_entities(chunk["text"])
    candidate_indices = _probe_bloom_filter(term_hashes, sieve)
    rows = np.searchsorted(words.bounds, candidate_indices, "right") - 1
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    row_offsets = to_char_offsets(words.origins[rows])
    yield take_keys(chunk, rows) | {
        "start": to_char_offsets(words.starts[candidate_indices]) - row_offsets,
        "end": to_char_offsets(words.ends[candidate_indices]) - row_offsets,
        "term": term_hashes[candidate_indices],
    }
