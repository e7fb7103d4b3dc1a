"""Byte-level BPE encoding and decoding, many words at a time.

Texts are split by the vocabulary's pattern. The distinct pieces that a task
hasn't met before are put into padded numpy matrices by length. In every
round each row of a matrix merges its leftmost pair of lowest rank, found in
a hash table of pairs, and closes the gap; rows with nothing left to merge
leave. Ids and bytes come out exactly as a sequential encoder gives them.

Results for odd rows: a null text is encoded as an empty one, without ids;
texts are encoded whole, however long; special tokens have no meaning and are
ordinary text. Columns named like a new one are replaced, all others pass
through.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, tokenizer_file, with_fields

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space, or the character that marks chunks.
BESIDE_SPACE = re.compile(r" \s|\s |\0")
#: A word of Latin letters with or without its space is one piece; most are.
LETTERS = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
NONE = np.int32(0x7FFFFFFF)
#: Pieces longer than this, such as long rows of dashes, are merged one by one with a heap.
MATRIX_WIDTH = 64
#: A worker process forgets its pieces when it holds so many.
REMEMBERED = 100_000


def token_bytes(ranks_file: bytes) -> list[bytes]:
    """The bytes of every id, from lines of a base64 token and its rank."""
    pairs = [line.split() for line in ranks_file.splitlines() if line]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary:
    """Ranks of byte strings, and a hash table from a pair of ids to the id that they merge to."""

    def __init__(self, ranks_file: bytes):
        ranks = {token: rank for rank, token in enumerate(token_bytes(ranks_file)) if token}
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[t[:k]] * self.size + ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        keys, values = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        self.bits = max(int(len(keys) * 4).bit_length(), 4)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):  # all at once, the losers of a slot try the next one
            self.probes += 1
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            won = self.keys[slot] == keys
            self.values[slot[won]] = values[won]
            keys, values, slot = keys[~won], values[~won], (slot[~won] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NONE`` where the two don't merge."""
        keys = left.astype(np.int64) * self.size + right
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return found

    def encode_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of similar length in one row, and how many each piece has."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        ids = self.of_byte[padded]
        final, sizes = ids.copy(), lengths.copy()
        ranks = np.full((len(pieces), width), NONE, dtype=np.int32)  # the last column has no pair, and fills the gaps
        if width > 1:
            row, col = np.nonzero(np.arange(width - 1) < (lengths - 1)[:, None])
            ranks[row, col] = self.ranks_of(ids[row, col], ids[row, col + 1])
        rows = np.arange(len(pieces))
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(1)  # the leftmost of the lowest
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            final[rows[done]], sizes[rows[done]] = ids[done], lengths[done]
            go = ~done
            rows, ids, ranks, lengths, at, best = rows[go], ids[go], ranks[go], lengths[go] - 1, at[go], best[go]
            if not len(rows):
                break
            here = np.arange(len(rows))
            ids[here, at] = best
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            for left in (at - 1, at):  # the merged token has new neighbours
                ok = (left >= 0) & (left + 1 < lengths)
                ranks[here[ok], left[ok]] = self.ranks_of(ids[here[ok], left[ok]], ids[here[ok], left[ok] + 1])
            last = at + 1 >= lengths
            ranks[here[last], at[last]] = NONE
        return final[columns < sizes[:, None]], sizes

    def encode_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, its pairs kept in a heap."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int:
            if i < 0 or after[i] >= len(ids):
                return NONE
            return int(self.ranks_of(np.array([ids[i]]), np.array([ids[after[i]]]))[0])

        first = self.ranks_of(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i) for i, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if (new := rank(k)) != NONE:
                    heapq.heappush(heap, (new, k))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one row, in any order; where each piece's ids end there, and how many it has."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        widths = np.where(lengths <= MATRIX_WIDTH, (lengths + 3) // 4, MATRIX_WIDTH)
        order = np.argsort(widths, kind="stable")
        blocks, counts = [], []
        for members in np.split(order, np.flatnonzero(np.diff(widths[order])) + 1):
            for k in range(0, len(members), 8192):
                some = [pieces[i] for i in members[k:k + 8192]]
                if len(some[0]) <= MATRIX_WIDTH:
                    ids, sizes = self.encode_matrix(some)
                else:
                    each = [self.encode_long(p) for p in some]
                    ids, sizes = np.concatenate(each), np.array([len(e) for e in each])
                blocks.append(ids)
                counts.append(sizes)
        ends, sizes = np.zeros((2, len(pieces)), dtype=np.int64)
        if blocks:
            sizes[order] = np.concatenate(counts)
            ends[order] = np.cumsum(sizes[order])
        return np.concatenate([self.of_byte[:0], *blocks]), ends, sizes


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Encoder:
    """Encodes texts chunk by chunk and remembers chunks; the memory starts anew when it is full.

    Where single spaces separate words, no piece of the pattern reaches over
    the start of a space, so a word with its space is a chunk that can be
    split once and looked up from then on. Other texts are split anew.
    """

    def __init__(self, words: Vocabulary, pattern: str = PATTERN):
        self.words, self.split = words, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)  # where the ids of each chunk end, after a first 0

    def chunks(self, text: str) -> list[str]:
        if BESIDE_SPACE.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def learn(self, chunks: list[str]) -> None:
        """Append the ids of new chunks to the memory."""
        split = [[c] if LETTERS(c) else self.split(c) for c in chunks]
        piece = Numbers()
        of = np.fromiter((piece[p] for pieces in split for p in pieces), dtype=np.int64)
        ids, ends, sizes = self.words.encode_pieces([p.encode() for p in piece.new])
        chunk_ends = np.concatenate([[0], np.cumsum(sizes[of])])[np.cumsum([len(p) for p in split])]
        self.ids = np.concatenate([self.ids, take_runs(ids, ends[of], sizes[of])])
        self.ends = np.concatenate([self.ends, self.ends[-1] + chunk_ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one row, and where each text's ids end."""
        if len(self.number) > REMEMBERED:
            self.forget()
        number = self.number.__getitem__
        at = [np.fromiter(map(number, self.chunks(t)), dtype=np.int64) for t in texts]
        if self.number.new:
            self.learn(self.number.new)
            self.number.new.clear()
        chunks_end = np.cumsum([len(a) for a in at])
        at = np.concatenate(at)
        ends, sizes = self.ends[at + 1], np.diff(self.ends)[at]
        return take_runs(self.ids, ends, sizes), np.concatenate([[0], np.cumsum(sizes)])[chunks_end]


@lru_cache(maxsize=1)
def encoder(ranks_file: bytes) -> Encoder:
    """One encoder for all tasks of a worker process, so that later tasks find known chunks."""
    return Encoder(vocabulary(ranks_file))


def take_runs(values: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that end at ``ends`` and have ``sizes``, one after another."""
    total = np.cumsum(sizes)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(ends - total, sizes)]


def some_texts(values: pa.Array, size: int = 1 << 19) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``size`` characters; nulls are empty."""
    group, held = [], 0
    for v in values:
        group.append(v.as_py() or "")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


class Decoder:
    """Looks up the bytes of token ids."""

    def __init__(self, ranks_file: bytes):
        tokens = token_bytes(ranks_file)
        self.line, self.sizes = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.array([len(t) for t in tokens])
        self.ends = np.cumsum(self.sizes)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ``ids``, and how many there are up to each of ``ends``."""
        # some tokens at a time, since each of their bytes takes eight while it is looked up
        parts = (ids[a:a + (1 << 17)] for a in range(0, len(ids), 1 << 17))
        text = b"".join(take_runs(self.line, self.ends[part], self.sizes[part]).tobytes() for part in parts)
        return text, np.concatenate([[0], np.cumsum(self.sizes[ids])])[ends]


def encode(df: DataFrame, ranks_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every row's whole text. ``ranks_file`` holds a base64 token and its rank a line."""

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = encoder(ranks_file)
        for batch in batches:
            for texts in some_texts(batch):  # small results keep memory low on both sides
                found, ends = words.encode(texts)
                yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(found, pa.int32()))

    return df.withColumn(ids, to_ids(F.col(text)))


def encode_and_check(df: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """Add the token ``ids`` of every row's whole text, and whether they decode to it (``intact``).

    Both in one Python worker, which holds less than one for each would.
    """

    @F.arrow_udf("ids array<int>, intact boolean")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, decoder = encoder(ranks_file), Decoder(ranks_file)
        for batch in batches:
            for texts in some_texts(batch):
                found, ends = words.encode(texts)
                ends = np.concatenate([[0], ends])
                decoded, at = decoder.decode(found, ends)
                intact = [decoded[a:b] == t.encode() for a, b, t in zip(at, at[1:], texts)]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
                yield pa.StructArray.from_arrays([ids, pa.array(intact)], ["ids", "intact"])

    return with_fields(df, to_ids(F.col(text)), ["ids", "intact"])


def decode(df: DataFrame, ranks_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of every row stand for; null ids stand for none."""

    @F.arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(ranks_file)
        for batch in batches:
            for k in range(0, len(batch), 250):
                rows = batch[k:k + 250]
                if rows.null_count:
                    rows = pa.array([r or [] for r in rows.to_pylist()], rows.type)
                text, row_ends = decoder.decode(rows.flatten().to_numpy(), rows.offsets.to_numpy() - rows.offsets[0].as_py())
                yield pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(rows), [None, pa.py_buffer(row_ends.astype(np.int64)), pa.py_buffer(text)]).cast(pa.binary())

    return df.withColumn(decoded, to_bytes(F.col(ids)))


def decimal_ids(ids: Column) -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir), "rb") as f:
        ranks_file = f.read()
    coded = decode(encode(documents(spark, data_dir).select("doc_id", "text"), ranks_file), ranks_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
