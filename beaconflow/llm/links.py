"""Groups of linked rows: connected components, and comparisons inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import for_join

#: Members of a group that meet in one task, about; larger groups are compared block by block.
BLOCK = 1500
#: Members of a larger group, about, that all others are compared with first.
PIVOTS = 16

#: ``linked(i, others)`` says which of the ascending positions ``others`` are linked with position ``i``.
Linked = Callable[[int, np.ndarray], np.ndarray]
#: Tells the rows of a table that can have links, in an order of its own, and how to look up links by positions in it.
Linker = Callable[[pa.Table], tuple[np.ndarray, Linked]]


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges`` (columns ``a``, ``b``).

    In each round every id joins the neighbour that comes first in a random
    order, and edges are drawn anew between what remains. That takes about
    the logarithm of the longest chain in rounds; each is written out.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps, level = [], 0
    while n := edges.count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(level), F.col(c)), F.col(c).alias("id"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        joined = for_join(materialize(first.select(F.col("a").alias("id"), F.least("near", order("a"))["id"].alias("to")), "joined"), n)
        left, right = (joined.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = materialize(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
        steps.append(joined)
        level += 1
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:  # from the last round back to the first
        last = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = steps.pop().join(last, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "roots")
    least = roots.groupBy("to").agg(F.min("id").alias("least"))
    return roots.join(least.hint("shuffle_merge"), "to").select("id", F.least("least", "to").alias("component"))


def connecting(rows: DataFrame, compared: DataFrame, linker: Linker) -> DataFrame:
    """Edges ``a``, ``b`` that connect what is linked inside each group, of any size.

    ``rows`` has a ``group``, its size ``n``, an ``id`` and what ``linker``
    compares; ``compared`` has the latter once more for each ``id``.

    Up to ``BLOCK`` members are compared in one task. A larger group is dealt
    into blocks, and some ``PIVOTS`` of its members visit every block, so that
    all others are compared with them. In a group of near copies that connects
    nearly all. Only members outside the largest part then meet all others,
    block by block: the work grows with the group rather than with its square,
    and no link between two parts is lost.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    visits = (F.col("n") > BLOCK) & (dealt(1, F.ceil(F.col("n") / PIVOTS)) == 0)
    cell = F.explode(F.when(visits, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(dealt(2, blocks))))
    first = rows.withColumns({"large": F.col("n") > BLOCK, "pivot": visits}).withColumn("cell", cell).drop("n")
    first = materialize(compared_by_cell(first, linker), "links")
    edges = first.select("a", "b").where("a <> b")
    placed = first.where("part is not null")
    if placed.isEmpty():
        return edges

    placed = placed.groupBy("group", F.col("a").alias("id")).agg(F.min("part").alias("part"))
    parts = placed.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("group").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), F.max("size").alias("inside"), F.sum("size").alias("n"))
    open_groups = largest.where("n > inside")
    # blocks of members outside the largest part come first; each of them meets every block
    outer, inner = F.ceil((F.col("n") - F.col("inside")) / BLOCK).cast("int"), F.ceil(F.col("inside") / BLOCK).cast("int")
    own = F.when(F.col("together"), outer + dealt(2, inner)).otherwise(dealt(2, outer))
    met = F.sequence(F.lit(0), F.when(F.col("together"), outer).otherwise(outer + inner) - 1)
    cells = F.transform(met, lambda other: F.least(F.col("own"), other).cast("bigint") * (outer + inner) + F.greatest(F.col("own"), other))
    members = placed.join(open_groups, "group").withColumn("together", F.col("part") == F.col("largest")).withColumn("own", own)
    members = members.select("group", "id", "together", F.explode(cells).alias("cell"))
    rest = compared_by_cell(compared.join(members.hint("shuffle_merge"), "id"), linker)
    return edges.unionByName(rest.select("a", "b"))


def dealt(seed: int, parts: Column) -> Column:
    """One of ``parts`` numbers from 0 for every ``id``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.greatest(parts, F.lit(1))).cast("int")


def compared_by_cell(rows: DataFrame, linker: Linker) -> DataFrame:
    """``group``, ``a``, ``b`` and ``part`` for the links found in each ``cell`` of a group.

    In cells of ``large`` groups every member is compared with those marked as
    ``pivot``, and gets a ``part``: the least pivot it is connected with, or
    itself. In other cells all are compared, except members that are
    ``together`` already; ``part`` is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, ["group", "cell"]):
            marked = lambda name: cell[name].to_numpy()[order].astype(bool) if name in cell.column_names else np.zeros(len(order), dtype=bool)
            order, linked = linker(cell)
            ids = cell["id"].to_numpy()[order]
            if marked("large").any():
                a, b, part = by_pivots(ids, np.flatnonzero(marked("pivot")), linked)
            else:
                found = spanning(ids.tolist(), linked, marked("together"))
                a, b = zip(*found) if found else ((), ())
                part = [None] * len(a)
            yield pa.RecordBatch.from_pydict({
                "group": pa.array(np.full(len(a), cell["group"][0].as_py()), pa.int64()), "a": pa.array(a, pa.int64()),
                "b": pa.array(b, pa.int64()), "part": pa.array(part, pa.int64())})

    keys = ["group", "cell"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "group bigint, a bigint, b bigint, part bigint")


def by_pivots(ids: np.ndarray, pivots: np.ndarray, linked: Linked) -> tuple[list[int], list[int], list[int]]:
    """Edges between all members and the pivots they are linked with, and each one's part."""
    everyone = np.arange(len(ids))
    met = np.zeros((len(pivots), len(ids)), dtype=bool)
    for k, p in enumerate(pivots):
        others = everyone[everyone != p]
        met[k, others] = linked(p, others)
        met[k, p] = True
    least = ids[pivots]
    for _ in pivots:  # pivots linked with each other share the least of their ids
        least = np.array([least[met[k, pivots]].min() for k in range(len(pivots))], dtype=np.int64)
    a, b, part = [], [], []
    for i in everyone:
        near = np.flatnonzero(met[:, i])
        own = int(least[near].min()) if len(near) else int(ids[i])
        # one pivot of each part is enough, but pivots tell all their links with each other
        some = near if i in pivots else near[np.unique(least[near], return_index=True)[1]]
        for other in (ids[pivots[some]].tolist() or [int(ids[i])]):
            a.append(int(ids[i]))
            b.append(other)
            part.append(own)
    return a, b, part


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys in sorted batches."""
    open_: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if key != last and open_:
                yield pa.Table.from_batches(open_)
                open_ = []
            open_.append(batch.slice(start, end - start))
            last = key
    if open_:
        yield pa.Table.from_batches(open_)


def spanning(ids: list[int], linked: Linked, together: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what links connect, without listing all links.

    Positions marked as ``together`` are connected from the start. Links are
    only looked up between positions that aren't connected yet.
    """
    label, edges = np.arange(len(ids)), []
    label[together] = np.flatnonzero(together)[:1]
    asked = np.zeros(len(ids), dtype=bool)
    for i in np.flatnonzero(~together):
        others = np.flatnonzero((label != label[i]) & ~asked)
        asked[i] = True
        if len(others):
            found = others[linked(i, others)]
            edges += [(ids[i], ids[k]) for k in found[np.unique(label[found], return_index=True)[1]]]
            label[np.isin(label, label[found])] = label[i]
    return edges
