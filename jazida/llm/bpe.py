"""Byte-level BPE encoder and decoder. Encoding uses dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two tokens. Of all the tokens that are
suffixes of a given prefix, exactly one is therefore compatible with the last token of the preceding
prefix. A forward pass records that token for every prefix, and backtracking from the end by token
length recovers the sequence.
"""

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, size
from tokenizers import Regex, normalizers

from jazida.errors import JazidaError
from jazida.llm.tasks import map_texts, prepare_workers
from jazida.sources.filesystem import StoragePath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross pre-token boundaries.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Per-worker cache limits, about 150 MB in total.
_PRETOKEN_CACHE_SIZE = 2**19
_MAX_CACHED_PRETOKEN_LENGTH = 32
_PAIR_CACHE_SIZE = 2**18

_NO_MERGE_RANK = sys.maxsize


@dataclass
class Vocabulary:
    """A BPE tokenizer: token bytes by id, and merges in rank order as (left, right, merged) ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]
    unknown_letters: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        spec = json.loads(StoragePath(spark, path).read_text())
        if not _is_plain_byte_level(spec):
            raise JazidaError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            added_tokens,
            _find_unsupported_alphanumerics(),
        )

    def __reduce__(self):
        """Pickle without the automaton and caches, which each worker rebuilds locally."""
        return type(self), (self.tokens, self.merges, self.added, self.unknown_letters)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Added tokens found in the text map to their own ids."""
        return np.frombuffer(b"".join(self._encoded_parts(text)), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        valid_ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        return b"".join(self._spellings[valid_ids].tolist()).decode(errors="replace")

    def _encoded_parts(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self._added_token.split(text)):
            if index % 2:
                yield np.int32(self.added[part]).tobytes()
            else:
                yield b"".join(map(self._piece_ids.__getitem__, self._pieces(part)))

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._unknown.keys().isdisjoint(map(ord, set(text))):
            return _PRETOKEN_PATTERN.findall(text)
        matches = _PRETOKEN_PATTERN.finditer(text.translate(self._unknown))
        return [text[match.start() : match.end()] for match in matches]

    @cached_property
    def _added_token(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _unknown(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self.unknown_letters), "�")

    @cached_property
    def _spellings(self) -> np.ndarray:
        return np.array(self.tokens, dtype=object)

    @cached_property
    def _piece_ids(self) -> "_PieceEncoder":
        return _PieceEncoder(self)


class _PieceEncoder(dict):
    """Maps a pre-token to its packed token ids, caching the results for recent short pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        tokens = vocabulary.tokens
        merges = vocabulary.merges
        self._lengths = [len(token) for token in tokens]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Maps each token the encoder can produce to the (rank, left, right) of its merge.
        self._origins = {
            i: (-1, i, i) for i, length in enumerate(self._lengths) if length == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins.setdefault(merged, (rank, left, right))
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for token_id in self._origins:
            self._suffixes.add_word(tokens[token_id].decode("latin-1"), token_id)
        self._suffixes.make_automaton()

    def __missing__(self, pretoken: str) -> bytes:
        last_ids = self._last_tokens(pretoken.encode())
        ids, end = array("i"), len(last_ids)
        while end:
            ids.append(last_ids[end - 1])
            end -= self._lengths[last_ids[end - 1]]
        packed_ids = ids[::-1].tobytes()
        if len(self) >= _PRETOKEN_CACHE_SIZE:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = packed_ids
        return packed_ids

    def _last_tokens(self, pretoken: bytes) -> list[int]:
        """Return the last token id in the encoding of each prefix, indexed by its end offset."""
        last_ids = [None] * len(pretoken)
        lengths = self._lengths
        is_compatible = self._compatible
        for end, token_id in self._suffixes.iter(pretoken.decode("latin-1")):
            if last_ids[end] is None:
                previous_end = end - lengths[token_id]
                if previous_end < 0 or is_compatible(last_ids[previous_end], token_id):
                    last_ids[end] = token_id
        return last_ids

    def _stay_apart(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the tokens' own merges in reverse order to check every pair that was adjacent at the
        boundary. Merges of equal rank are applied left to right.
        """
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates.

    Texts are never truncated. Null or empty text produces no tokens.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoded_df = map_texts(
        docs, lambda text: (broadcast_vocab.value.encode(text),), "token_ids array<int>"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``. Nulls decode to empty text."""
    prepare_workers(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocab.value.decode(row.values) for row in batch], pa.string()
        )

    ids = coalesce(array_compact("token_ids"), F.array())
    return encoded_df.select("doc_id", decode(ids).alias("text"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, to audit a tokenizer on a corpus.

    Returns each row's ``doc_id``, its token ids as little-endian 32-bit integers in ``packed_ids``,
    and the ``decoded`` text. Null text is treated as empty.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(text: str) -> tuple[bytes, str]:
        ids = broadcast_vocab.value.encode(text)
        return ids.astype("<u4").tobytes(), broadcast_vocab.value.decode(ids)

    return map_texts(docs, encode_and_decode, "packed_ids binary, decoded string")


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in spec["added_tokens"]:
        unsupported_settings += map(token.get, ("single_word", "lstrip", "rstrip"))
    core_settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return core_settings == ("BPE", "ByteLevel", True) and not any(unsupported_settings)


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters used in vocabulary files back to bytes.

    Visible bytes represent themselves. The rest are assigned code points starting at U+0100.
    """
    placeholder_code_points = count(0x100)
    printable = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    return {
        chr(byte if byte in printable else next(placeholder_code_points)): byte
        for byte in range(0x100)
    }


@lru_cache(1)
def _find_unsupported_alphanumerics() -> str:
    """Return Unicode letters and digits too new for ``tokenizers``, which splits them as symbols."""
    pattern = r"[\p{L}\p{N}]+"
    alphanumerics = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return normalizers.Replace(Regex(pattern), "").normalize_str(alphanumerics)
