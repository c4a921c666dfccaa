"""Quality filtering based on repetition and on a document's distance from its language profile.

Implemented entirely in Spark SQL. Document text is never shuffled: the profiles are built from aggregated
counts, and each document is then evaluated within its own partition.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tickyard.llm.corpus import temp_column_name, materialize, text_or_empty
from tickyard.llm.expressions import (
    WHITESPACE_CHARS,
    array_sum,
    has_word,
    let,
    split_words,
)
from tickyard.operators.joins import join_lookup, null_safe_join

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Uppercase letters, digits, punctuation, emphasis marks and symbols, plus a catch-all for everything else except
# whitespace and the lowercase or caseless letters that make up most prose.
_NAMED_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:'\"()\-", "!?", SYMBOLS)
_RARE_CLASSES = (
    *_NAMED_CLASSES,
    "[^" + "".join(_NAMED_CLASSES) + WHITESPACE_CHARS + r"\p{Ll}\p{Lo}\p{Lm}\p{M}]",
)

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
    "reason",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. Distances are Jensen-Shannon distances, from 0 to 1.

    Histograms of short texts can differ widely from the reference through sampling noise alone. Each distance
    check therefore requires a minimum length, and its threshold is relaxed by ``chance_factor`` times the
    expected divergence for a sample of the document's length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.27
    max_word_distance: float = 0.3
    min_chars_for_classes: int = 200
    min_words_for_histogram: int = 40
    chance_factor: float = 3.0


def build_language_profiles(
    docs: DataFrame, n_common: int = 20, min_words: int = 2000
) -> DataFrame:
    """Build a reference profile for each ``lang`` from all of its documents.

    ``class_shares`` is the character class distribution. ``word_shares`` is the distribution of ``common_words``,
    with a final bucket for all other words. Languages with fewer than ``min_words`` words are omitted. A null
    ``lang`` may be any mix of languages, so it only gets a character class distribution.
    """
    texts = docs.select("lang", text_or_empty().alias("text"))
    class_counts = (
        texts.select(
            "lang", posexplode(_count_char_classes(col("text"))).alias("class_no", "n")
        )
        .groupBy("lang", "class_no")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("class_no", "n")))["n"].alias("class_counts")
        )
    )
    # Words are never empty, so an empty-string sentinel can carry each text's word count in the same aggregation.
    tokens = texts.select(
        "lang",
        posexplode(array_append(split_words(col("text")), "")).alias(
            "position", "word"
        ),
    )
    is_total = col("word") == ""
    top_words = (
        tokens.groupBy("lang", "word")
        .agg(F.sum(when(is_total, col("position")).otherwise(1)).alias("n"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word")),
        )
        .filter(col("rank") <= n_common + 1)
        .groupBy("lang")
        .agg(
            F.max("n").alias("n_words"),
            sort_array(
                collect_list(when(~is_total, struct("rank", "word", "n")))
            ).alias("top"),
        )
        .filter(col("n_words") >= max(min_words, 1))
    )
    has_lang = col("lang").isNotNull()
    return null_safe_join(top_words, class_counts, ["lang"]).select(
        "lang",
        _normalize_counts(col("class_counts")).alias("class_shares"),
        when(has_lang, col("top.word")).alias("common_words"),
        when(
            has_lang,
            _normalize_counts(_append_other_count(col("top.n"), col("n_words"))),
        ).alias("word_shares"),
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``RESULT_COLUMNS`` to a corpus with ``text`` and ``lang`` columns.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS`` characters, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any repeated 5-gram.
    ``base_failed`` flags short or repetitive texts. ``reason`` is the first failed rule: ``too_short``,
    ``repetitive``, ``character_classes`` or ``common_words``. ``kept`` is true if no rule failed.

    ``references`` is the output of :func:`build_language_profiles` and is built from ``docs`` by default. A
    distance is null, and its check is skipped, if the text is too short or the language has no such reference.
    Null and empty texts are ``too_short``. Texts are never truncated, and duplicate rows are evaluated separately.
    """
    references = build_language_profiles(docs) if references is None else references
    lookup = references.select(
        "lang", struct("class_shares", "common_words", "word_shares").alias("reference")
    )
    row_col = temp_column_name("row")
    packed_docs = docs.drop(*RESULT_COLUMNS).select(struct("*").alias(row_col), "lang")
    metrics = _compute_metrics(
        coalesce(f"{row_col}.text", lit("")), col("reference"), rules
    )
    # Use a generator so that the result is computed once instead of being inlined into downstream filters.
    result = inline(
        array(let(metrics, lambda bound_metrics: _evaluate_rules(bound_metrics, rules)))
    )
    return join_lookup(packed_docs, materialize(lookup), ["lang"], "left").select(
        f"{row_col}.*", result
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with only their original columns."""
    temp_names = {
        name: temp_column_name("own")
        for name in docs.columns
        if name.lower() in RESULT_COLUMNS
    }
    passing_docs = assess_quality(
        docs.withColumnsRenamed(temp_names), references, rules
    ).filter("kept")
    return passing_docs.drop(*RESULT_COLUMNS).toDF(*docs.columns)


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence (base 2) between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        distribution, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(array_sum(terms, "double")) / 2)


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda bound_counts: let(
            array_sum(bound_counts),
            lambda total: transform(
                bound_counts, lambda count: try_divide(count, total)
            ),
        ),
    )


def _append_other_count(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda bound_counts: array_append(
            bound_counts, total - array_sum(bound_counts)
        ),
    )


def _count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_char_classes(text: Column) -> Column:
    """Count the characters in each of ``_RARE_CLASSES``, then whitespace, then lowercase and caseless letters.

    ASCII lowercase letters and spaces are stripped first, so most passes scan only the remaining characters.
    """

    def count_classes(rare_chars: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" "), lit("")))
        rare_counts = [
            _count_chars(char_class, rare_chars) for char_class in _RARE_CLASSES
        ]
        return _append_other_count(
            array(*rare_counts, n_spaces + _count_chars(WHITESPACE_CHARS, rare_chars)),
            length(text),
        )

    return let(regexp_replace(text, "[a-z ]+", ""), count_classes)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _count_common_words(words: Column, common_words: Column) -> Column:
    counts = let(
        F.filter(words, lambda word: array_contains(common_words, word)),
        lambda matches: transform(
            common_words, lambda word: size(matches) - size(array_remove(matches, word))
        ),
    )
    return _append_other_count(counts, size(words))


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting and comparing adjacent entries."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(increments)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )


def _count_duplicates(values: Column) -> Column:
    return let(
        values,
        lambda bound_values: size(bound_values) - size(array_distinct(bound_values)),
    )


def _count_repeated_words(words: Column) -> Column:
    n_windows = size(words) - REPEAT_WINDOW + 1
    windows = transform(
        F.slice(words, 1, n_windows),
        lambda word, start: xxhash64(
            word, *(words[start + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )
    n_repeated = let(
        windows,
        lambda bound_windows: when(
            _count_duplicates(bound_windows) > 0,
            _count_words_in_duplicate_windows(bound_windows),
        ),
    )
    return coalesce(when(n_windows > 1, n_repeated), lit(0))


def _compute_metrics(text: Column, reference: Column, rules: QualityRules) -> Column:
    def adjust_threshold(
        max_distance: float, distribution: Column, sample_size: Column
    ) -> Column:
        expected_divergence = try_divide(
            size(distribution) - 1, 8 * math.log(2) * sample_size
        )
        return sqrt(max_distance**2 + rules.chance_factor * expected_divergence)

    def build_metrics(words: Column, class_counts: Column) -> Column:
        n_chars = array_sum(class_counts)
        n_words = size(words).cast("long")
        histogram = let(
            _hash_words(reference["common_words"]),
            lambda common_words: _count_common_words(words, common_words),
        )
        class_distance = jensen_shannon_distance(
            _normalize_counts(class_counts), reference["class_shares"]
        )
        word_distance = jensen_shannon_distance(
            _normalize_counts(histogram), reference["word_shares"]
        )
        return struct(
            n_words.alias("n_words"),
            (n_chars - class_counts[len(_RARE_CLASSES)]).alias("word_chars"),
            class_counts[_RARE_CLASSES.index(SYMBOLS)].alias("n_symbols"),
            _count_duplicates(F.filter(split(text, "\n"), has_word))
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            when(n_chars >= rules.min_chars_for_classes, class_distance).alias(
                "class_distance"
            ),
            when(n_words >= rules.min_words_for_histogram, word_distance).alias(
                "word_distance"
            ),
            adjust_threshold(
                rules.max_class_distance, reference["class_shares"], n_chars
            ).alias("class_limit"),
            adjust_threshold(
                rules.max_word_distance, reference["word_shares"], n_words
            ).alias("word_limit"),
        )

    return let(
        _hash_words(split_words(text)),
        lambda words: let(
            _count_char_classes(text),
            lambda class_counts: build_metrics(words, class_counts),
        ),
    )


def _evaluate_rules(metrics: Column, rules: QualityRules) -> Column:
    is_too_short = metrics["n_words"] < rules.min_words
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(metrics["class_distance"] > metrics["class_limit"], "character_classes")
        .when(metrics["word_distance"] > metrics["word_limit"], "common_words")
    )
    rule_results = {
        "base_failed": is_too_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return struct(
        *(rule_results.get(name, metrics[name]).alias(name) for name in RESULT_COLUMNS)
    )
