"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from campaign_metrics.llm.storage import slices

# Each match is encoded on its own: contractions, words, numbers, other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces and token pairs that a task remembers; beyond that it starts afresh.
REMEMBERED = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file, token bytes to rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder(dict):
    """Encodes pieces of text; as a dict it maps a piece to the bytes of its ids (little-endian, 32 bits each)."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT)
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.parts: dict[bytes, list[bytes]] = {}
        # The automaton takes strings; Latin-1 gives every byte one character.
        self.automaton = ahocorasick.Automaton()
        # For every token, the longest token that it begins with, if any.
        self.shorter = {}
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
            self.shorter[token] = next((p for n in range(len(token) - 1, 0, -1) if (p := token[:n]) in ranks), None)
        self.automaton.make_automaton()

    def merged(self, text: bytes, least: int = 1) -> list[bytes]:
        """The tokens of a short text by definition: the adjacent pair of lowest rank merges first, until ``least`` are left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, 1 << 32), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 32:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_merge(self, token: bytes) -> list[bytes]:
        """The two parts that merge into a token last; more parts if merging never makes it, one for a single byte."""
        found = self.parts.get(token)
        if found is None:
            found = self.parts[token] = self.merged(token, 2)
        return found

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves two tokens as they are when one follows the other.

        Their merges are undone, the latest first. If at some time the parts
        that touch could merge before the next merge on either side, they would have.
        """
        if max(len(self.last_merge(left)), len(self.last_merge(right))) > 2:
            return False
        ranks, limit = self.ranks, 1 << 32
        while ranks.get(left + right, limit) >= limit:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and ranks[left] > ranks[right]):
                limit, left = ranks[left], self.last_merge(left)[1]
            else:  # of equal ranks the pair further left merges first
                limit, right = ranks[right] + 1, self.last_merge(right)[0]
        return False

    def adjacent(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether the second token can follow the first, which is empty at the start of a piece; remembered."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fits = self.fits[pair] = not pair[0] or self.stay_apart(*pair)
        return fits

    def split(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece: the longest that fits the one before, going back where none does.

        A row of tokens is what merging gives exactly when all neighbours fit.
        Whether a place leads to a dead end doesn't depend on how it was
        reached, so each is given up at most once and the time is linear.
        """
        longest, text = self.automaton.iter_long, piece.decode("latin-1")
        dead = bytearray(len(piece) + 1)
        chosen = [b""]
        at, token = 0, next(longest(text))[1]
        while True:
            end = at + len(token)
            if not dead[end]:
                fits = self.fits.get(pair := (chosen[-1], token))
                if self.adjacent(pair) if fits is None else fits:
                    chosen.append(token)
                    if end == len(piece):
                        return chosen[1:]
                    at, token = end, next(longest(text, end))[1]
                    continue
            token = self.shorter[token]
            while token is None:
                dead[at] = 1
                given_up = chosen.pop()
                at -= len(given_up)
                token = self.shorter[given_up]

    def __missing__(self, piece: str) -> bytes:
        whole = piece.encode()
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.packed.get(whole) or b"".join(map(self.packed.__getitem__, self.split(whole)))
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of its ``text``; null counts as empty. A column of that name is replaced."""

    rest = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in slices(batches):
            found = [encoder.encode(t.as_py() or "").view(np.int32) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    return rest.mapInArrow(encode, StructType([*rest.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, and the SHA-256 of its ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers. A null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            counts, hashes, decoded = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array(hashes, pa.string()),
                    "decoded_sha256": pa.array(decoded, pa.string()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
