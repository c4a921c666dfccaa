"""Test helpers for building small synthetic corpora and checking results."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import as_dicts, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_FUNCTION_WORDS = "the of and to a in is it".split()
_SYLLABLES = "ba ko mi tu re lo zi na pe gru sti von".split()


def generate_text(seed, n_words: int = 80) -> str:
    """Generate text with a few frequent words and many rare ones. Each seed produces a different text."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        for word in rare_words
    )


def make_corpus(spark, texts, sources=None, partitions: int = 3):
    """Build a documents DataFrame from texts or (id, text) pairs. Plain texts use their 0-based index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    sources = sources or ["site"] * len(pairs)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for (doc_id, text), source in zip(pairs, sources)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def index_by_doc_id(df, column: str | None = None) -> dict:
    """Map each ``doc_id`` to its row, or to the value of ``column`` if given."""
    return {row["doc_id"]: row[column] if column else row for row in as_dicts(df)}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the ``documents`` and ``conversations`` tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def tokenize_lowercase(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 tokens, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
