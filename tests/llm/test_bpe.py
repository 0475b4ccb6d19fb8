"""Tests for BPE encoding and decoding, validated against the ``tokenizers`` library."""

import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from jazida.errors import JazidaError
from jazida.llm.bpe import (
    DEFAULT_TOKENIZER,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from jazida.llm.queries import token_round_trip
from tests.llm.texts import (
    EDGE_CASE_STRINGS,
    make_corpus,
    sort_rows,
    prose,
    sample_documents,
)

EDGE_CASE_TEXTS = [
    "it's  I'LL we've\n\n\n  x\t\t y  ",
    "a<|endoftext|> <|endoftext|><|endoftext| b",
    "a" * 30_001,
    "=" * 1_000 + "0" * 777 + " " * 500,
    "x\x85\x1c᠎​　 y",
    "ab\U00010940's \U000323b0cd ࢏1",
    prose(100_000, seed=1),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_long_and_duplicate_rows_match_reference_and_round_trip(
    spark, vocabulary, library
):
    rows = [
        *enumerate(EDGE_CASE_STRINGS + EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    encoded = encode_documents(make_corpus(spark, rows), vocabulary)
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert sort_rows(encoded.collect()) == sort_rows(
        (*row, len(row[1])) for row in expected
    )
    decoded = decode_documents(encoded, vocabulary).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_random_token_sequences_and_small_alphabets_match_reference(
    vocabulary, library
):
    rng = random.Random(0)
    for _ in range(3_000):
        concatenated_tokens = library.decode(rng.choices(range(50_256), k=4)).replace(
            " ", ""
        )
        tied_merges_text = "".join(
            rng.choices(rng.choice(["ab", "l-", "es", ".=", "01"]), k=30)
        )
        for text in (concatenated_tokens, tied_merges_text):
            assert vocabulary.encode(text).tolist() == reference_token_ids(
                library, text
            )


def test_token_unreachable_by_merges_is_not_emitted():
    tokens = [b"a", b"b", b"c", b"bc", b"ab", b"abc"]
    vocabulary = Vocabulary(tokens, [(1, 2, 3), (0, 1, 4), (4, 2, 5)], {}, "")
    assert vocabulary.encode("abcab").tolist() == [0, 3, 4]


def test_decode_handles_nulls_unknown_ids_and_partial_utf8(spark, vocabulary, library):
    partial_char_ids = reference_token_ids(library, "😀")[:1]
    rows = [(0, None), (1, []), (2, [64, None, 99_999, -1, 65]), (3, partial_char_ids)]
    encoded = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    decoded = dict(decode_documents(encoded, vocabulary).collect())
    assert decoded == {0: "", 1: "", 2: "ab", 3: library.decode(partial_char_ids)}


def test_empty_corpus(spark, vocabulary):
    assert decode_documents(
        encode_documents(make_corpus(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(JazidaError):
        Vocabulary.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_corpus_report_matches_reference(spark, small_dir, library):
    def summarize_tokens(text):
        ids = reference_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc["doc_id"], *summarize_tokens(doc["text"]))
        for doc in sample_documents(small_dir)
    ]
    assert sort_rows(token_round_trip(spark, small_dir).collect()) == sort_rows(
        expected
    )
