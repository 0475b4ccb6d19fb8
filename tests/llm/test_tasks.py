"""Tests for applying Python functions to chunks of documents."""

from jazida.llm.tasks import CHUNK_BYTES, map_chunks, prepare_workers
from tests.llm.texts import make_corpus

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_chunks_split_on_document_boundaries_at_size_limit(spark):
    def measure_chunk(texts):
        lengths = [len(text) for text in texts.to_pylist()]
        return None, [lengths, [sum(lengths[:-1])] * len(texts)]

    sizes = [0, 3 * CHUNK_BYTES, *[CHUNK_BYTES // 3] * 20]
    docs = make_corpus(spark, ["x" * size for size in sizes])
    rows = map_chunks(docs, measure_chunk, "length int, before_last int").collect()
    assert [row[:2] for row in rows] == list(enumerate(sizes))
    assert max(row.before_last for row in rows) < CHUNK_BYTES


def test_prepare_workers_limits_arrow_batch_size_unless_configured(spark):
    session = spark.newSession()
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == str(2 * CHUNK_BYTES)
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
