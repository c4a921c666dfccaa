"""DuckDB reference SQL for validating the results of some of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x20\x09-\x0D]+')"
)

BASE_QUALITY_MEASURES = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM parts),
repeated AS (SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM repeated, unnest(range(start, start + 5)) t(place) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 10 AS unwanted
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines))
SELECT doc_id, count(*) FILTER (unwanted) AS n_removed_lines,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT unwanted), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

TRIGRAM_BACKOFF_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)),
grams AS (
    SELECT *, lag(w) OVER so_far AS v, lag(w, 2) OVER so_far AS u
    FROM tokens WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, least(place, 3) - (c1 > 0)::INT - (c2 > 0)::INT - (c3 > 0)::INT AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER so_far WHEN c2 > 0 THEN c2 / lag(c1) OVER so_far
            ELSE greatest(c1, 1) / c0 END AS ratio
    FROM elsewhere WINDOW so_far AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio) + steps * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS targets
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(targets) AS loss_chars, sha256(targets) AS loss_sha256
FROM joined
"""
