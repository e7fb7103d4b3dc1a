"""Near-duplicate embeddings by range search in a robust-pruned flat graph.

1. A bounded sample of the vectors gives cluster centres. Every vector belongs
   to the shards of its nearest centres, so shards overlap. How many it
   belongs to follows from pairs made up at the lowest linked cosine: nearly
   all of them have to share a shard.
2. In each shard a pruned neighbour graph is built (``vector_graph``).
3. The adjacency lists that a vector got in its shards are united.
4. In each shard every vector searches the united graph from the medoid and
   goes on through all vectors within range. What is found is verified by the
   cosine in double precision.
5. An audit compares vectors with no, few and many found links with all
   others. If the average vector lacks too many of its links, everything runs
   again with more overlap.

A pair that shares several shards counts in the first of them alone, so tasks
return counts and connecting edges, never all pairs. Shards of many vectors
are searched block pair by block pair, so no task holds an unbounded one.

Results for odd rows: vectors that are null or zero, or hold null or
non-finite numbers, or have another length than most, are linked with nothing
and are a component of their own; so are null ids (``component_id`` null).
Rows with the same id are one vector, and each gets its result. Equal vectors
are linked. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from . import vector_graph
from .links import BLOCK, components, groups

SHARD = 1000
#: Bounds of what the driver holds: sampled vectors, centres, and audited vectors with no, few and many links each.
SAMPLE, MOST_CENTRES, AUDITED = 20_000, 2048, 500
#: Vectors with up to so many links have few; the audit also averages over them alone.
FEW = 10
#: Share of pairs at the lowest linked cosine that have to meet in some shard.
MEETING = 0.99


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that can have links, one for each id."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.where(F.col("id").isNotNull() & F.coalesce(whole, F.lit(False)))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def sample(vectors: DataFrame, size: int, seed: int) -> np.ndarray:
    """Up to ``size`` unit vectors, the first by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(size).select("vector").toArrow()
    return matrix(rows["vector"])


def centres(vectors: np.ndarray, k: int, rounds: int = 4) -> np.ndarray:
    """Spherical k-means."""
    found = vectors[np.random.default_rng(5).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def enough_overlap(vectors: np.ndarray, middle: np.ndarray, least: float) -> int:
    """In how many shards every vector has to be so that ``MEETING`` of the pairs at cosine ``least`` share one."""
    away = np.random.default_rng(6).normal(size=vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    places = lambda x: (-(x @ middle.T)).argsort(1).argsort(1)
    first_common = np.maximum(places(vectors), places(least * vectors + np.sqrt(max(1 - least ** 2, 0)) * away)).min(1)
    return int(np.quantile(first_common, MEETING, method="higher")) + 1


def choose_shards(vectors: np.ndarray, n: int, least: float, overlap: int) -> tuple[np.ndarray, int]:
    """Centres for ``n`` vectors, and in how many shards each vector has to be, ``overlap`` or more.

    A fifth of ``vectors`` has no part in the centres, as those lie closer to
    what they were made from than to other vectors; it tells the overlap.
    """
    apart = len(vectors) // 5
    while True:
        middle = centres(vectors[apart:], min(max(n * overlap // SHARD, 1), MOST_CENTRES, len(vectors) - apart))
        enough = enough_overlap(vectors[:apart] if apart else vectors, middle, least)
        if enough <= overlap:
            return middle, min(overlap, len(middle))
        overlap = enough


def deal(vectors: DataFrame, middle: np.ndarray, overlap: int) -> DataFrame:
    """Every vector once for each cell of its shards: ``shard``, ``cell``, ``block``, ``blocks``, ``shards``."""

    @F.arrow_udf("array<int>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            by = np.argpartition(-(matrix(batch) @ middle.T), overlap - 1, axis=1)[:, :overlap] if len(batch) else []
            yield pa.array(np.sort(by).tolist(), pa.list_(pa.int32()))

    assigned = vectors.withColumn("shards", nearest("vector")).withColumn("shard", F.explode("shards"))
    assigned = materialize(assigned, "shards")
    sizes = assigned.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = assigned.join(F.broadcast(sizes), "shard")  # at most MOST_CENTRES rows
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other))
    return rows.withColumn("cell", F.explode(pairs))


def build_graph(dealt: DataFrame) -> DataFrame:
    """United adjacency: ``id`` and ``near``, the ids of its neighbours in any shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["shard", "cell"]):
            ids = shard["id"].to_numpy()
            graph = vector_graph.build(matrix(shard["vector"]).astype(np.float32))
            near = [ids[row[row >= 0]] for row in graph]
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "near": pa.array(near, pa.list_(pa.int64()))})

    lists = dealt.select("shard", "cell", "id", "vector").repartition("shard", "cell").sortWithinPartitions("shard", "cell", "id")
    each = lists.mapInArrow(run, "id bigint, near array<bigint>")
    return each.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def search_graph(dealt: DataFrame, graph: DataFrame, least: float) -> DataFrame:
    """Rows of ``a`` with a number of links ``n``, and connecting edges ``a``, ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["shard", "cell"]):
            ids, vectors = shard["id"].to_numpy(), matrix(shard["vector"])
            found = find(ids, vectors, shard["near"].combine_chunks(), least)
            r, c = np.nonzero(found)
            # each pair counts in its first common shard, and there in the cell of its two blocks
            shards = shard["shards"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            own, blocks = shard["shard"][0].as_py(), shard["blocks"][0].as_py()
            earlier = np.zeros(len(r), dtype=bool)
            for k in range(shards.shape[1]):
                earlier |= (shards[r, k] < own) & (shards[r, k, None] == shards[c]).any(1)
            block = shard["block"].to_numpy()
            cell = np.minimum(block[r], block[c]) * blocks + np.maximum(block[r], block[c])
            counts = np.bincount(r[~earlier & (cell == shard["cell"][0].as_py())], minlength=len(ids))
            edges, label = [], np.arange(len(ids))
            for i in np.flatnonzero(found.any(1)):
                others = np.flatnonzero(found[i] & (label != label[i]))
                if len(others):
                    joined, first = np.unique(label[others], return_index=True)
                    edges += [(i, k) for k in others[first]]
                    label[np.isin(label, joined)] = label[i]
            some = np.flatnonzero(counts)
            a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(np.r_[ids[some], ids[a]], pa.int64()),
                "b": pa.array([None] * len(some) + ids[b].tolist(), pa.int64()),
                "n": pa.array(np.r_[counts[some], np.zeros(len(a), dtype=np.int64)], pa.int64())})

    rows = dealt.join(graph, "id").repartition("shard", "cell").sortWithinPartitions("shard", "cell", "id")
    return rows.select("shard", "cell", "id", "vector", "near", "shards", "block", "blocks").mapInArrow(run, "a bigint, b bigint, n bigint")


def find(ids: np.ndarray, vectors: np.ndarray, near: pa.ListArray, least: float) -> np.ndarray:
    """For every two vectors of a shard, whether the search found them linked. ``ids`` ascend."""
    lists, sizes = near.flatten().to_numpy(), np.diff(near.offsets.to_numpy())
    at = np.minimum(np.searchsorted(ids, lists), len(ids) - 1)
    graph = np.full((len(ids), max(int(sizes.max()), 1)), -1)
    row = np.repeat(np.arange(len(ids)), sizes)
    graph[row, np.arange(len(lists)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(ids[at] == lists, at, -1)
    single = vectors.astype(np.float32)
    _, _, found = vector_graph.search(single, graph, vector_graph.medoid(single), single, least - 1e-4, np.arange(len(ids)))
    r, c = np.nonzero(found | found.T)
    checked = np.zeros_like(found)
    for k in range(0, len(r), 100_000):
        some = slice(k, k + 100_000)
        checked[r[some], c[some]] = np.einsum("id,id->i", vectors[r[some]], vectors[c[some]]) >= least
    np.fill_diagonal(checked, False)
    return checked


def audit(vectors: DataFrame, counts: DataFrame, least: float) -> float:
    """Share of its links that was found for the average vector that has any, or few if that is less.

    Up to ``AUDITED`` vectors each with no, few and many found links are
    compared with all others, and stand for all vectors of their kind.
    """
    links = F.coalesce("n_links", F.lit(0))
    kind = F.when(links == 0, 0).when(links <= FEW, 1).otherwise(2)
    told = materialize(vectors.select("id").join(counts, "id", "left").select("id", links.alias("n_links"), kind.alias("kind")), "audited")
    sizes = {r["kind"]: r["count"] for r in told.groupBy("kind").count().collect()}
    chosen = [told.where(F.col("kind") == k).orderBy(F.xxhash64(F.lit(3), "id"), "id").limit(AUDITED) for k in range(3)]
    chosen = vectors.join(F.broadcast(chosen[0].unionAll(chosen[1]).unionAll(chosen[2])), "id").toArrow()
    some, kinds, found = matrix(chosen["vector"]), chosen["kind"].to_numpy(), chosen["n_links"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(some), dtype=np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                total += (matrix(batch["vector"].slice(k, 2000)) @ some.T >= least).sum(0)
        yield pa.RecordBatch.from_pydict({"n": pa.array([total.tolist()], pa.list_(pa.int64()))})

    total = np.full(len(some), -1)  # each meets itself
    sums = vectors.select("vector").mapInArrow(run, "n array<bigint>").select(F.posexplode("n").alias("at", "n"))
    for r in sums.groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[r["at"]] += r["n"]
    weight = np.array([sizes.get(k, 0) for k in range(3)])[kinds] / np.bincount(kinds, minlength=3)[kinds]
    share = np.minimum(found, total) / np.maximum(total, 1)
    linked = [total > 0, (total > 0) & (total <= FEW)]
    return min((float(np.average(share[x], weights=weight[x])) for x in linked if x.any()), default=1.0)


def similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.95, overlap: int = 2) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``id``, ``vector``)."""
    rows = materialize(usable(vectors), "vectors")
    n = rows.count()
    if n:
        middle, overlap = choose_shards(sample(rows, SAMPLE, 1), n, least, overlap)
    while n:
        dealt = deal(rows, middle, overlap)
        found = materialize(search_graph(dealt, build_graph(dealt), least), "vector-links")
        counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
        if overlap == len(middle) or audit(rows, counts, least) >= recall:
            break
        overlap = min(2 * overlap, len(middle))
    if not n:
        found_all = vectors.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    else:
        groups_ = components(found.where("b is not null").select("a", "b"))
        found_all = vectors.select("id").join(counts, "id", "left").join(groups_, "id", "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return found_all.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings from a cosine of 0.95."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return similar_vectors(rows).withColumnRenamed("id", "vec_id")
