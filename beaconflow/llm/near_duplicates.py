"""Near-duplicate documents by an inverted join of MinHash signatures.

1. Every text becomes a set of hashed word shingles. Equal sets are one from
   here on; each set has a signature of ``COORDINATES`` minimum hashes.
2. Sets are posted under their pairs of coordinate and value. Two sets that
   agree in ``MATCHES`` coordinates must share one of the rarest
   ``COORDINATES - MATCHES + 1`` of either, so only that prefix is posted,
   and pairs that one set alone has are skipped. That leaves out what many
   documents share, such as a common passage.
3. Inside each posting list agreeing coordinates are counted; sets with enough
   of them are candidates, and connected candidates form a group.
4. Inside each group full shingle sets are compared exactly. Links that hold
   give the final components.

What grows with the corpus is joined by shuffles, never broadcast, so the
driver's memory doesn't limit it. No task holds an unbounded list or group. The
members of a large one are compared with a few of them first, and then only
those not connected yet with all others. Only connecting edges leave a task,
never all pairs.

Results for odd rows: a null or empty text has no shingles and is linked with
nothing; a text of fewer words than a shingle has one shingle of all its
words; texts are read whole, however long; null ids are no part of any
component (``component_id`` null, kept); rows with the same id and different
texts are joined by that id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .common import documents
from .links import Linked, components, connecting

COORDINATES = 32
#: Two sets with a Jaccard similarity of 0.85 agree in fewer coordinates once in fifty thousand times.
MATCHES = 18
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words of a text.

    The words are joined by single spaces; running sums over their bytes give
    the hash of any stretch by a subtraction.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = np.frombuffer(b" ".join(words), dtype=np.uint8)
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(line)]
    n = min(size, len(words))
    starts, ends = starts[:len(words) - n + 1], ends[n - 1:]
    powers = np.full(len(line) + 1, BASE)
    powers[0] = 1
    sums = np.zeros(len(line) + 1, dtype=np.uint64)
    np.cumsum((line + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = INVERSE
    return np.unique(mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts]))


def signature(found: np.ndarray) -> np.ndarray:
    """The least of all hashes in each coordinate, as 32-bit numbers."""
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for part in range(0, len(found), 4096):
        some = (found[part:part + 4096, None] * FACTORS) >> np.uint64(32)
        least = np.minimum(least, some.min(0).astype(np.uint32))
    return least.view(np.int32)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                # two independent sums over a set, besides its size
                keys.append(b"".join(int(s.sum()).to_bytes(8) for s in (mixed(found), mixed(found * BASE))) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(counts, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                "signature": pa.array(signatures, pa.list_(pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, signature array<int>")


def candidates(sets: DataFrame) -> DataFrame:
    """Edges between sets (``id``, ``signature``) that connect all pairs with ``MATCHES`` agreeing coordinates."""
    posted = sets.select("id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entry = F.struct("n", "coordinate", "value")
    listed = posted.join(shared.hint("shuffle_merge"), ["coordinate", "value"]).groupBy("id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    # entries that one set alone has come first in the order by rarity, and match nothing
    listed = materialize(listed.where(F.size("entries") >= MATCHES), "entries")
    rarest = F.slice("entries", 1, F.size("entries") - MATCHES + 1)
    agreeing = [F.col("entries.coordinate").alias("at"), F.col("entries.value").alias("values")]
    postings = listed.select("id", *agreeing, F.explode(rarest).alias("e"))
    lists = postings.select((F.col("e.coordinate") * F.lit(1 << 32) + F.col("e.value")).alias("group"), F.col("e.n").alias("n"), "id", "at", "values")

    def linker(rows: pa.Table) -> tuple[np.ndarray, Linked]:
        slots = np.zeros((rows.num_rows, COORDINATES), dtype=np.int64)
        at = rows["at"].combine_chunks()
        values = rows["values"].combine_chunks().flatten().to_numpy().astype(np.int64)
        slots[np.repeat(np.arange(rows.num_rows), np.diff(at.offsets)), at.flatten()] = values + (1 << 32)  # 0: nothing posted
        return np.arange(rows.num_rows), lambda i, others: ((slots[others] == slots[i]) & (slots[i] != 0)).sum(1) >= MATCHES

    return connecting(lists, listed.select("id", *agreeing), linker)


def verified(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect what exact links connect, inside candidate groups (``id``, ``component``)."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = groups.join(sizes.hint("shuffle_merge"), "component").select("id", F.col("component").alias("group"), "n")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")

    def linker(rows: pa.Table) -> tuple[np.ndarray, Linked]:
        sets = [shingles(t.as_py(), size) for t in rows["text"]]
        lengths = np.array([len(s) for s in sets])
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]  # an id may also have an empty text
        lengths = lengths[order]
        names, numbers = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[sets[k] for k in order]]), return_inverse=True)
        ends, marked = np.cumsum(lengths), np.zeros(len(names), dtype=np.int32)
        starts = ends - lengths

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            out = (lengths[others] * percent <= lengths[i] * 100) & (lengths[i] * percent <= lengths[others] * 100)
            near = others[out]
            if len(near):
                marked[numbers[starts[i]:ends[i]]] = 1
                low, high = near[0], near[-1]
                common = np.add.reduceat(marked[numbers[starts[low]:ends[high]]], starts[low:high + 1] - starts[low])[near - low]
                marked[numbers[starts[i]:ends[i]]] = 0
                out[out] = 100 * common >= percent * (lengths[i] + lengths[near] - common)
            return out

        return order, linked

    # members grow with the corpus, so texts meet them by a shuffle at every size
    return connecting(texts.join(members.hint("shuffle_merge"), "id"), texts, linker)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more; the one with the
    smallest id of each component is kept. ``percent`` below 80 needs fewer
    ``MATCHES``.
    """
    sketches = materialize(sketch(docs, size), "sketches")
    named = sketches.where("set_key is not null and doc_id is not null")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = materialize(sets, "sets")
    groups = materialize(components(candidates(sets)), "candidates")
    linked = components(verified(groups, docs, size, percent))
    of_set = sets.join(linked.hint("shuffle_merge"), "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    alone = sketches.where("set_key is null or doc_id is null").withColumn("component_id", F.col("doc_id"))
    found = named.join(of_set.hint("shuffle_merge"), "set_key").unionByName(alone)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by three-word shingles, from a similarity of 0.85."""
    return near_duplicates(documents(spark, data_dir), size=3, percent=85)
