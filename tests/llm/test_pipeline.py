"""End-to-end tests for the corpus pipeline, from raw documents to tokens."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from jazida.llm.bpe import Vocabulary
from jazida.sources.workspace import spill
from tests.llm.texts import EDGE_CASE_STRINGS, make_corpus, prose


def test_each_stage_transforms_previous_stage_output(spark):
    article = prose(300, 1)
    boilerplate = prose(12, 2)
    long_text = prose(100_000, 3)
    rows = [
        (0, f"{boilerplate}\n{article}", "en", "a"),
        (1, f"{boilerplate}\n{prose(100, 4)}", None, "a"),
        (2, article, "en", "b"),
        # Line dedup misses this duplicate because its line breaks differ; n-gram dedup catches it.
        (3, article.replace("a ", "a\n"), "en", "b"),
        (4, article.upper(), "en", "b"),
        *[(5, prose(90, 5), "en", "b")] * 2,
        (None, long_text, None, None),
        *enumerate(EDGE_CASE_STRINGS, start=10),
    ]
    docs = input_docs = make_corpus(spark, rows)
    ids_by_stage = {}
    for name, stage in STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = spill(stage(spark, docs, "unused"))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert list(ids_by_stage.values())[:3] == [
        Counter([0, 1, 2, 3, 5, 5, None]),
        Counter([0, 1, 3, 5, 5, None]),
        Counter([0, 1, 5, None]),
    ]
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["bpe_encoding"]
        == {0: 3, 1: 3, 5: 3, None: 1}
    )
    tokens = docs.filter("doc_id = 1").first().token_ids
    assert Vocabulary.load(spark).decode(tokens) == prose(100, 4)


@pytest.mark.parametrize("texts", [[], [prose(60, 1), *EDGE_CASE_STRINGS]])
def test_run_reads_documents_from_data_dir(spark, tmp_path, texts):
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents"))
    assert [row.doc_id for row in run(spark, str(tmp_path)).collect()] == [0][
        : len(texts)
    ]
