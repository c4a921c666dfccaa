"""Test PII detection against reference regexes, and disclosure scoring on a corpus with known co-occurrences.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df
from tickyard.llm import pii, queries
from tickyard.llm.pii import TERM, DisclosurePolicy, find_personal_data, sanitise


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    luhn_digits = [
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(reversed(digits))
    ]
    return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


NAIVE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def naive_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in NAIVE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_cooccurrence_texts() -> list[str]:
    """Build texts where Zörblat always co-occurs with one email address, and Quenby does in 4 of 5 documents."""
    texts = [
        f"😀 note{n} Zörblat of Quenby wrote from z@mail.example today"
        for n in range(4)
    ]
    return [
        *texts,
        "a walk to Quenby",
        *(f"{generate_text(n, 20)} wrote from of today 😀" for n in range(35)),
    ]


def test_sample_documents(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = naive_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in NAIVE_RULES
        }
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    assert_same_rows(
        queries.personal_data_spans(spark, sample_dir).select(*expected[0]), expected
    )


def test_rules_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a_",
        "@",
        "b.c",
        ".",
        "1.2",
        "0255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) ",
        "0100",
        " ",
        "é",
        "-",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    actual = index_by_doc_id(
        find_personal_data(make_corpus(spark, texts)), "personal_data"
    )
    for doc_id, text in enumerate(texts):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in actual[doc_id]
            if s["kind"] != TERM
        ] == naive_spans(text)


def test_long_character_runs_scan_in_linear_time(spark):
    text = "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 x@mail.example 10.0.0.1"
    assert [
        s["kind"]
        for s in index_by_doc_id(
            find_personal_data(make_corpus(spark, [text])), "personal_data"
        )[0]
    ] == ["email", "ip"]


def test_removes_term_that_identifies_an_entity(spark):
    texts = make_cooccurrence_texts()
    sanitised = index_by_doc_id(sanitise(make_corpus(spark, texts)), "text")
    assert sanitised[0] == "😀 note0  of Quenby wrote from [email] today"
    assert [sanitised[n] for n in range(4, len(texts))] == texts[4:]


def test_stricter_policy_generalises_terms_in_all_documents(spark):
    rows = [
        ("quenby", "Zörblat county", 1),
        ("Quenby", "a town", 2),
        ("quenby", "a place", 3),
        (None, None, None),
    ]
    taxonomy_df = make_df(spark, rows, "term string, broader string, level int")
    sanitised = index_by_doc_id(
        sanitise(
            make_corpus(spark, make_cooccurrence_texts()),
            DisclosurePolicy(max_share=0.8),
            taxonomy_df,
        )
    )
    assert sanitised[4]["text"] == "a walk to a town"
    # The email address appears in 4 of 40 documents, and in 4 of the 5 that contain this term.
    assert sanitised[4]["personal_data"][0]["disclosure"] == pytest.approx(
        math.log(0.8 / 0.1) / -math.log(0.1)
    )


def test_duplicate_documents_do_not_flag_terms(spark):
    texts = make_cooccurrence_texts()[:1] * 30 + [generate_text(n) for n in range(30)]
    actual = index_by_doc_id(
        find_personal_data(make_corpus(spark, texts)), "personal_data"
    )
    assert {span["kind"] for spans in actual.values() for span in spans} == {"email"}


@pytest.mark.parametrize("n_beside", [0, 2])
def test_removes_term_regardless_of_distance_from_entity(spark, n_beside):
    heading = generate_text("heading", 30)
    footer = generate_text("footer", 30)
    pii_texts = [f"Zörblat {heading} note{n} {footer} z@mail.example" for n in range(3)]
    pii_texts += [f"Zörblat memo{n} z@mail.example" for n in range(n_beside)]
    clean_texts = [f"{heading} {generate_text(n, 20)} {footer}" for n in range(30)]
    sanitised = index_by_doc_id(
        sanitise(make_corpus(spark, pii_texts + clean_texts)), "text"
    )
    masked = [
        text.replace("Zörblat", "").replace("z@mail.example", "[email]")
        for text in pii_texts
    ]
    assert sanitised == dict(enumerate(masked + clean_texts))


def test_long_passage_repeated_across_documents_does_not_flag_terms(spark):
    passage = f"Zörblat {generate_text('before', 60)} z@mail.example {generate_text('after', 60)}"
    texts = [f"{f'note{n} ' * n}{passage} memo{n}" for n in range(4)] + [
        generate_text(n) for n in range(30)
    ]
    actual = index_by_doc_id(
        find_personal_data(make_corpus(spark, texts)), "personal_data"
    )
    assert {span["kind"] for spans in actual.values() for span in spans} == {"email"}


def test_corpus_counts_exclude_terms_shared_by_many_entities(spark, monkeypatch):
    term_counts, map_chunks = [], pii.map_chunks

    def spy_map_chunks(*args, **kwargs):
        df = map_chunks(*args, **kwargs)
        if df.columns == ["term", "n"]:
            term_counts.extend(df.collect())
        return df

    monkeypatch.setattr(pii, "map_chunks", spy_map_chunks)
    common = generate_text("common", 50)
    pii_texts = [
        f"{common} note{n} name{n // 2} a{n // 2}@mail.example b{n // 2}@mail.example"
        for n in range(20)
    ]
    sanitised = index_by_doc_id(
        sanitise(make_corpus(spark, [*pii_texts, "name0 elsewhere"])), "text"
    )
    assert len({row.term for row in term_counts}) == 10
    masked = [
        f"{common} note{n} {'name0' * (n < 2)} [email] [email]" for n in range(20)
    ]
    assert sanitised == dict(enumerate([*masked, "name0 elsewhere"]))
