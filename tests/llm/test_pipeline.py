"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import pytest

import corpus_pipeline
from tests.llm.support import index_by_doc_id, make_corpus, generate_text
from tests.support import make_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "this footer is on every site"
    benchmark_text = generate_text("item", 30)
    clean_texts = [generate_text(n, 100) for n in range(48)]
    texts = [f"{text}\n{footer}" for text in clean_texts]
    texts += [
        "buy now " * 50,
        clean_texts[5] + " again",
        f"{generate_text('leak')} {benchmark_text}",
    ]
    sources = [f"site{n % 12}" for n in range(len(texts))]
    make_corpus(spark, texts, sources).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    mixed = index_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert {doc_id: row["text"] for doc_id, row in mixed.items()} == dict(
        enumerate([texts[0], *clean_texts[1:]])
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed.values())
    assert len({row["position"] for row in mixed.values()}) == 48


@pytest.mark.parametrize("n_hot", [1000, 4000])
def test_small_sources_do_not_limit_mix_size(spark, tmp_path, n_hot):
    sources = ["hot"] * n_hot + [f"stray{n % 10}" for n in range(50)]
    docs_df = make_corpus(spark, ["x"] * len(sources), sources)
    mixed = index_by_doc_id(corpus_pipeline.mixing(spark, docs_df, str(tmp_path)))
    assert len(mixed) == len(sources)
    assert len({row["position"] for row in mixed.values()} - {None}) == len(sources)
    assert {row["in_mix"] for row in mixed.values()} == {True, False}
