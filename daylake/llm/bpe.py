"""Byte-level BPE encoding and decoding with a given vocabulary of token ranks.

Text is split into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect
hash, and only the rest go through BPE merging. Token ids are stored in the format training data
loaders read: one BINARY value of little-endian uint32s per text. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daylake.llm.corpus import read_corpus, repartition_small_input
from daylake.llm.perfect_hash import PerfectHash
from daylake.llm.tasks import apply_to_bytes, to_struct_array
from daylake.llm.texts import decode_utf8

# The default vocabulary file in TOKENIZER_DIR and its pre-tokenization regex.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16. tiktoken uses that version and treats
# them as symbols, whereas recent releases of the regex module match them as letters and numbers.
_NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_LETTER_PATTERN = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_UNICODE_LETTERS).split())
    + "]"
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Limits of the per-worker merge cache: number of entries and pre-token length.
_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32


def _keys(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, pieces), np.uint64, len(pieces))


def _concat_by_offsets(parts: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive ``offsets``."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def byte_pair_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token as ids by merging adjacent pairs in rank order, leftmost first on ties.

    Parts form a linked list indexed by start offset and candidate pairs are kept in a heap, so
    ``n`` bytes take ``O(n log n)`` time. Pairs invalidated by a merge are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization regex. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        keys = _keys(list(ranks))
        self._slot_of = PerfectHash(keys)
        self._id_in_slot = np.zeros(len(ranks), "<u4")
        self._id_in_slot[self._slot_of(keys)] = list(ranks.values())
        self._merged: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default :data:`RANKS_FILE`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode each UTF-8 text as packed token ids, resolving each distinct pre-token once."""
        pre_tokens = pa.array(self._split(decode_utf8(texts)), pa.list_(pa.string()))
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = self._id_in_slot[self._slot_of(_keys(pieces))]
        needs_merge = pc.not_equal(self._tokens.take(ids), dict_encoded.dictionary)
        merged_ids = map(
            self._merge, pieces[needs_merge.to_numpy(zero_copy_only=False)]
        )
        direct_ids = pa.array(ids).view(pa.binary(4)).cast(pa.binary())
        packed = pc.replace_with_mask(
            direct_ids, needs_merge, pa.array(merged_ids, pa.binary())
        )
        return _concat_by_offsets(packed.take(dict_encoded.indices), pre_tokens.offsets)

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        counts, remainders = np.divmod([0, *map(len, packed)], 4)
        if remainders.any():
            raise ValueError("Packed token ids take four bytes each")
        ids = np.frombuffer(b"".join(packed), "<u4")
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        return _concat_by_offsets(tokens, np.cumsum(counts, dtype=np.int32))

    def _split(self, texts: list[str]) -> Iterator[list[str]]:
        """Split each text into pre-tokens using the Unicode 16 letter and number categories."""
        newer_flags = pc.match_substring_regex(
            pa.array(texts, pa.string()), _NEWER_LETTER_PATTERN
        )
        for text, has_newer_letters in zip(texts, newer_flags.to_pylist(), strict=True):
            if has_newer_letters:
                masked = pc.replace_substring_regex(
                    text, _NEWER_LETTER_PATTERN, _REPLACEMENT_CHAR
                ).as_py()
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text)

    def _merge(self, piece: bytes) -> bytes:
        if (packed := self._merged.get(piece)) is None:
            ids = byte_pair_encode(piece, self._ranks)
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(self._merged) >= _CACHED_PIECES:
                self._merged.clear()
            if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                self._merged[piece] = packed
        return packed


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    With ``verify``, the same task also decodes the ids into a binary ``decoded`` column. Null or
    empty text produces no ids, there are no special tokens, and duplicate rows are preserved.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[bytes]) -> pa.Array:
        fields = {"token_ids": broadcast_vocab.value.encode(texts)}
        if verify:
            fields["decoded"] = broadcast_vocab.value.decode(
                fields["token_ids"].to_pylist()
            )
        return to_struct_array(**fields)

    return_type = "token_ids BINARY, decoded BINARY" if verify else "token_ids BINARY"
    tokens = apply_to_bytes(docs.sparkSession, encode, F.col("text"), return_type)
    encoded = repartition_small_input(docs).select("doc_id", tokens.alias("tokens"))
    return encoded.selectExpr(
        "doc_id", "length(tokens.token_ids) DIV 4 AS n_tokens", "tokens.*"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded`` (empty for null).

    The output is binary because a token sequence may end mid-character. Unknown ids raise an error.
    """
    spark = encoded.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    text = apply_to_bytes(
        spark,
        lambda ids: broadcast_vocab.value.decode(ids),
        F.col("token_ids"),
        "binary",
    )
    return encoded.select("doc_id", text.alias("decoded"))


def with_digests(verified: DataFrame) -> DataFrame:
    """Add SHA-256 digests of ``token_ids`` and ``decoded``, and drop the decoded bytes."""
    return verified.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    verified = encode_documents(
        read_corpus(spark, data_dir), Vocabulary.load(), verify=True
    )
    return with_digests(verified).drop("token_ids")
