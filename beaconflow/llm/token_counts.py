"""Token counts by a unigram model, shared between words with equal beginnings.

Texts are split into pieces; a piece's tokens are the cheapest way to cut it
into vocabulary entries. A task puts its distinct pieces into a trie, in the
order of their bytes, so that each shared beginning is scored once: the best
score of a node follows from those above it. A piece's count is stored at the
node where it ends.

Results for odd rows: a null text is an empty one and has no tokens; texts are
counted whole, however long; equal texts get equal counts; of cuts that score
the same, the one with the longest last token is taken. Columns named like a
new one are replaced, all others pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import BESIDE_SPACE, LETTERS, PATTERN, some_texts, token_bytes
from .common import documents, tokenizer_file, with_fields

#: A task forgets its words when it holds so many.
REMEMBERED = 300_000


@lru_cache(maxsize=1)
def token_scores(ranks_file: bytes) -> dict[bytes, float]:
    """Log probability of every token: frequencies fall with the rank as in Zipf's law."""
    tokens = token_bytes(ranks_file)
    total = math.log(sum(1 / (rank + 3) for rank, token in enumerate(tokens) if token))
    return {token: -math.log(rank + 3) - total for rank, token in enumerate(tokens) if token}


def shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def count_pieces(pieces: list[bytes], scores: dict[bytes, float]) -> dict[bytes, tuple[int, float]]:
    """Tokens and log probability of every piece.

    The pieces come in sorted order, which walks the trie from left to right:
    ``best`` and ``tokens`` hold the path from the root to the current node,
    and a new piece only adds nodes below the beginning it shares with the
    one before.
    """
    longest, found = max(map(len, scores)), {}
    best, tokens, last = [0.0], [0], b""
    for piece in sorted(set(pieces)):
        shared = shared_prefix(last, piece)
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(piece) + 1):
            top, at = -math.inf, end - 1
            for start in range(max(0, end - longest), end):
                score = scores.get(piece[start:end])
                if score is not None and best[start] + score > top:
                    top, at = best[start] + score, start
            best.append(top)
            tokens.append(tokens[at] + 1)
        found[piece] = tokens[-1], best[-1]
        last = piece
    return found


def count_tokens(df: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` of every row's whole text."""
    kind = pa.struct([("n_tokens", pa.int64()), ("log_probability", pa.float64())])

    @F.arrow_udf("n_tokens bigint, log_probability double")
    def add_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores, split, known = token_scores(ranks_file), regex.compile(PATTERN).findall, {}
        for batch in batches:
            out = []
            for texts in some_texts(batch):
                if len(known) > REMEMBERED:
                    known.clear()
                chunks = [split(t) if BESIDE_SPACE.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts]
                new = {c: [c] if LETTERS(c) else split(c) for some in chunks for c in some if c not in known}
                counted = count_pieces([p.encode() for pieces in new.values() for p in pieces], scores)
                for chunk, pieces in new.items():
                    each = [counted[p.encode()] for p in pieces]
                    known[chunk] = sum(c[0] for c in each), math.fsum(c[1] for c in each)
                for some in chunks:
                    counts = [known[c] for c in some]
                    out.append({"n_tokens": sum(c[0] for c in counts), "log_probability": math.fsum(c[1] for c in counts)})
            yield pa.array(out, kind)

    return with_fields(df, add_up(F.col(text)), ["n_tokens", "log_probability"])


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir), "rb") as f:
        ranks_file = f.read()
    return count_tokens(documents(spark, data_dir).select("doc_id", "text"), ranks_file).drop("text")
