"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each piece of a text is a row of a segment tree over its byte positions, whose
root holds the leftmost pair of lowest rank. A merge updates the leaves of the
merged pair and its live neighbours and the path above each, so it costs the
logarithm of the piece's length. The trees of many pieces are numpy arrays that
merge in step.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.quality import free_name

#: The split pattern of the rank tables, as published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE, LETTER, NUMBER, OTHER = range(4)

NO_PAIR = np.int64(2**62)

#: Tree leaves that are merged together, and pieces whose tokens a worker keeps.
LEAVES = 1 << 20
KEPT_PIECES = 250_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs, each from its start for its length."""
    begin = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - begin, lengths)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Of each code point, whether the split pattern takes it for a letter, a number, white space or anything else."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The matches of SPLIT_PATTERN in all texts, and the number of each text's first one, then their count."""
    data, offsets = W.text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(place, offsets)
    parted = np.zeros(len(chars) + 3, bool)
    parted[first] = True
    kind = character_kinds()[chars]
    starts = parted[: len(chars)].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word is parted from the others; a blank joins the word.
    last = (kind == SPACE) & ~parted[1 : len(chars) + 1]
    last[:-1] &= kind[1:] != SPACE
    starts |= last
    starts[1:][(last & (chars == ord(" ")))[:-1]] = False
    # An apostrophe that begins a match takes one of the endings s, t, m, d, re, ve, ll.
    quote = np.flatnonzero(starts & (chars == ord("'")))
    after = np.concatenate((chars, np.zeros(2, np.uint32)))
    one, two = after[quote + 1], after[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~parted[quote + 2]
    for size, found in ((2, short), (3, long)):
        begin = quote[found & ~parted[quote + 1]]
        starts[begin + 1] = False
        end = begin + size
        starts[end[end < len(chars)]] = True
    cuts = np.flatnonzero(starts)
    bounds = np.append(place[cuts], len(data))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(cuts, first)


class Vocabulary:
    """Tokens by rank, and the rank of each pair of tokens that merges into one."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.kept = np.zeros(0, np.int32)
        self.kept_counts = np.zeros(0, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_PAIR)

    def merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, and how many each has. No piece is longer than size bytes, a power of two."""
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        token = np.full((n, size + 1), -1, np.int64)
        token[np.repeat(np.arange(n), lengths), ragged(np.zeros(n, np.int64), lengths)] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * size), NO_PAIR)
        leaves = np.where((token[:, :-1] >= 0) & (token[:, 1:] >= 0), self.pair_ranks(token[:, :-1], token[:, 1:]), NO_PAIR)
        # A node is rank * size + position, so the minimum is the leftmost pair of lowest rank.
        tree[:, size:] = np.where(leaves < NO_PAIR, leaves * size + np.arange(size), NO_PAIR)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            best = tree[live, 1]
            at = best % size
            gone = after[live, at]
            behind = after[live, gone]
            token[live, at] = best // size
            token[live, gone] = -1
            after[live, at] = behind
            before[live, np.minimum(behind, size)] = at
            ahead = before[live, at]
            self._set(tree, live, gone, np.full(len(live), NO_PAIR), size)
            right = token[live, np.minimum(behind, size)]
            self._set(tree, live, at, np.where(right >= 0, self.pair_ranks(token[live, at], right), NO_PAIR), size)
            has = ahead >= 0
            rows, ahead, at = live[has], ahead[has], at[has]
            self._set(tree, rows, ahead, self.pair_ranks(token[rows, ahead], token[rows, at]), size)
            live = live[tree[live, 1] < NO_PAIR]
        kept = token >= 0
        return token[kept], kept.sum(axis=1)

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, ranks: np.ndarray, size: int) -> None:
        """Point update of one leaf per row, and of the nodes above it."""
        tree[rows, size + at] = np.where(ranks < NO_PAIR, ranks * size + at, NO_PAIR)
        node = (size + at) >> 1
        while len(node) and node[0]:
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            node = node >> 1

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces that the worker hasn't kept; a piece that is a token as a whole is that token."""
        by_size: dict[int, list[bytes]] = {}
        whole: dict[bytes, int] = {}
        for piece in pieces:
            rank = self.ranks.get(piece)
            if rank is None:
                by_size.setdefault(1 << max(2, (len(piece) - 1).bit_length()), []).append(piece)
            else:
                whole[piece] = rank
        order = list(whole)
        found = [(np.array(list(whole.values()), np.int64), np.ones(len(whole), np.int64))]
        for size, same in by_size.items():
            step = max(1, LEAVES // size)
            found += [self.merge(same[i : i + step], size) for i in range(0, len(same), step)]
            order += same
        self.slots.update(zip(order, range(len(self.slots), len(self.slots) + len(order)), strict=True))
        self.kept = np.concatenate((self.kept, *(tokens.astype(np.int32) for tokens, _ in found)))
        self.kept_counts = np.concatenate((self.kept_counts, *(counts for _, counts in found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's begin. Each different piece is merged once."""
        pieces, first = split_pieces(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.slots) > KEPT_PIECES:
            self.forget()
        self.learn([piece for piece in different if piece not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, different), np.int64, len(different))
        at = slots[coded.indices.to_numpy()]
        ends = np.concatenate(([0], np.cumsum(self.kept_counts[at])))
        starts = np.cumsum(self.kept_counts) - self.kept_counts
        return self.kept[ragged(starts[at], self.kept_counts[at])], ends[first]

    def decode(self, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, and where each text's begin."""
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.data[ragged(self.starts[ids], lengths)], ends[begin]


@lru_cache(maxsize=2)
def vocabulary(table: bytes) -> Vocabulary:
    return Vocabulary(table)


def rank_table(path: str) -> bytes:
    """The file of ranks: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def _ids(texts: pa.Array, known: Vocabulary) -> pa.ListArray:
    ids, begin = known.encode(texts)
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids))


def _bytes(lists: pa.ListArray, known: Vocabulary) -> pa.Array:
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    data, ends = known.decode(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(counts, dtype=np.int64))))
    whole = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return whole.cast(pa.binary())


def encoded(text: Column, table: bytes) -> Column:
    """Token ids of a text; none for a null or empty text. No special tokens are recognised."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [_ids(part.column(0), vocabulary(table)) for part in W.slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded(ids: Column, table: bytes) -> Column:
    """The bytes that the ids stand for; they are a text in UTF-8 if the ids encode one. Null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        # Some hundred texts at a time, as the places of all their bytes are held at once.
        parts = [_bytes(lists.slice(at, 200), vocabulary(table)) for at in range(0, len(lists), 200)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode(ids)


def round_trip(text: Column, table: bytes) -> Column:
    """Struct of a text's token ids and the bytes they decode to.

    Spark would encode each text twice for decoded(encoded(text)) beside encoded(text).
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids, data = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.binary())]
        for part in W.slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=W.SLICE_BYTES // 2):
            ids.append(_ids(part.column(0), vocabulary(table)))
            data.append(_bytes(ids[-1], vocabulary(table)))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(data)], ["ids", "decoded"])

    return there_and_back(text)


def tokenized(documents: DataFrame, table: bytes, ids: str = "ids") -> DataFrame:
    """The documents with a column of their token ids; repeated rows are encoded alike.

    If the documents have a column of that name, underscores are added to the new one.
    """
    return documents.select("*", encoded(F.col("text"), table).alias(free_name(documents, ids)))


def document_token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    table = rank_table(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    both = documents.select("doc_id", round_trip(F.col("text"), table).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
