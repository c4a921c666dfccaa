"""Test secret scanning against reference regexes, and learned formats on held-out keys.

All credentials are synthetic.
"""

import hashlib
import random
import re
import string

import pytest

from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, get_physical_plan
from tickyard.llm import queries
from tickyard.llm.automata import learn_automaton
from tickyard.llm.secret_scan import (
    FORMAT,
    learn_formats,
    scan_secrets,
    score_candidate,
)
from tickyard.llm.spans import redact

ALPHANUMERIC = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def naive_spans(text: str | None) -> list[tuple]:
    rules = (
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_keys(
    seed: int, count: int, prefix: str = "demo_", alphabet: str = ALPHANUMERIC
) -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=24)) for _ in range(count)]


def test_sample_documents(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = naive_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    assert_same_rows(
        queries.secret_spans(spark, sample_dir).select(*expected[0]), expected
    )


def test_rules_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ": ",
        "'",
        "AKIA",
        "ABC123" * 3,
        "0f" * 6,
        "😀",
        " ",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [None, "", "f" * 300_000, "token" + " " * 50_000]
    actual = index_by_doc_id(
        scan_secrets(make_corpus(spark, texts), formats={}), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span["kind"], span["start"], span["end"]) for span in actual[doc_id]
        ] == naive_spans(text)


def test_automaton_states_merge_into_prefix_and_loop():
    automaton = learn_automaton(key.encode() for key in generate_fake_keys(0, 400))
    assert len(automaton.moves) <= len("demo_") + 3
    assert all(
        sum(2**-cost for cost, _ in transitions) == pytest.approx(1)
        for transitions in automaton.moves
    )


def test_learned_formats_match_held_out_keys_and_reject_other_strings():
    formats = {
        "demo": learn_automaton(key.encode() for key in generate_fake_keys(0, 300)),
        "hex": learn_automaton(
            key.encode() for key in generate_fake_keys(1, 300, "", "0123456789abcdef")
        ),
    }

    def hit_rate(values):
        return sum(
            score_candidate(value.encode(), formats)[0] >= 12 for value in values
        ) / len(values)

    assert (
        hit_rate(generate_fake_keys(2, 200)) >= 0.98
        and hit_rate(generate_fake_keys(3, 200, "", "0123456789abcdef")) >= 0.98
    )
    for alphabet in (ALPHANUMERIC, string.digits, string.ascii_lowercase):
        assert hit_rate(generate_fake_keys(4, 200, "", alphabet)) == 0


def test_formats_learned_from_assignments_detect_bare_keys(spark):
    bare_key = generate_fake_keys(1, 1)[0]
    non_secret = generate_fake_keys(2, 1, "")[0]
    texts = [
        f"é😀 see {bare_key}. Not {non_secret} or internationalisation or 1234567890123456."
    ]
    texts += [
        f"{generate_text(key, 10)} token = '{key}'"
        for key in generate_fake_keys(0, 200)
    ]
    scanned_df = scan_secrets(make_corpus(spark, texts))
    actual = index_by_doc_id(redact(scanned_df, "secrets"))
    assert [
        (span["kind"], span["start"], span["format"]) for span in actual[0]["secrets"]
    ] == [(FORMAT, 7, "assign")]
    assert actual[0]["text"] == texts[0].replace(bare_key, "[secret]") and actual[0][
        "n_chars"
    ] == len(actual[0]["text"])
    assert [(span["kind"], span["bits"] > 12) for span in actual[1]["secrets"]] == [
        ("assign", True)
    ]
    assert "hashpartitioning" not in get_physical_plan(scanned_df)


def test_learn_formats_skips_unusable_examples(spark):
    rows = [("demo", key) for key in generate_fake_keys(0, 9)] + [
        ("demo", None),
        ("demo", "é"),
        (None, "a"),
        ("rare", "b"),
    ]
    assert learn_formats(
        make_df(spark, rows * 5, "kind string, value string")
    ).keys() == {"demo"}
