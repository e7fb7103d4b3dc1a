"""Ranked lexical search of a set of queries over all documents.

Documents are scored term at a time with a limited number of accumulators:

1. One pass over the texts keeps, for each document, its number of terms and
   how often each query term occurs. The numbers of documents and terms, and
   the number of documents for each query term, come from that table.
2. A second pass scores batches of documents. For each query the terms are
   taken from the rarest on. A document gets an accumulator when a term first
   finds it, until the terms still to come could not lift a new document to
   the k-th best partial score. From then on only documents that have an
   accumulator are updated, to their exact scores.
3. Each task hands over its best documents for each query; the best of those
   are the result.

The best scores of earlier batches raise the bar for later ones, so that
frequent terms soon create no accumulators. Queries are taken in blocks of
bounded size, each against all documents.

Results for odd rows: a text without terms, null included, is no document and
never a result; a query without terms has no results; queries with the same
id are one query of all their terms; equal documents are results of their
own, and equal scores go by the smaller id; documents without an id count in
the statistics but can't be results. Texts are read whole, however long.
Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .common import documents

#: Letters and digits stay, A-Z lower-cased, and so do all bytes of characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries that share a pass over the documents.
QUERIES = 1000
RESULTS = "item_id bigint, doc_id bigint, score bigint"


def terms(text: str | None, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded length."""
    whole = (text or "").encode().translate(TERM_BYTES)
    start = 0
    while start < len(whole):
        end = whole.find(b" ", start + size)
        end = len(whole) if end < 0 else end
        yield whole[start:end].split()
        start = end


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of its terms ``n``, and its query ``terms`` with their ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, found, times = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, counts = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    counts.update(filter(None.__ne__, map(vocabulary.get, part)))
                if n:
                    ids.append(doc_id)
                    lengths.append(n)
                    found.append(list(counts))
                    times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


class Scorer:
    """Scores of documents for a block of queries, with the best ``k`` found so far for each."""

    def __init__(self, queries: list[list[int]], found_in: dict[int, int], n_docs: int, n_terms: int, k: int):
        self.k, self.n_docs, self.n_terms = k, n_docs, n_terms
        self.weights = np.zeros(max(found_in, default=0) + 1, dtype=np.int64)
        for term, df in found_in.items():
            self.weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        self.queries = [sorted((t for t in q if t in found_in), key=lambda t: (found_in[t], t)) for q in queries]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, batch: pa.RecordBatch) -> None:
        """Score one batch of postings for every query."""
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        # as Python numbers, since the product can exceed 64 bits
        damping = np.array([10 + 90 * n * self.n_docs // self.n_terms for n in batch["n"].to_pylist()], dtype=np.int64)
        owner = np.repeat(np.arange(len(ids)), np.diff(batch["terms"].offsets.to_numpy()))
        term, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        term, times, owner = term[order], times[order], owner[order]
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[owner]))
        names, starts = np.unique(term, return_index=True)
        lists = {t: (owner[a:b], gain[a:b], int(gain[a:b].max())) for t, a, b in zip(names.tolist(), starts, [*starts[1:], len(term)])}
        for q, query in enumerate(self.queries):
            self.merge(q, ids, self.accumulate([lists[t] for t in query if t in lists], len(ids), self.bar(q)))

    def bar(self, q: int) -> int:
        """The k-th best score so far, which a new result has to reach."""
        scores = self.best[q][0]
        return int(scores[-1]) if len(scores) == self.k else 0

    def accumulate(self, lists: list[tuple], size: int, bar: int) -> np.ndarray:
        """Exact scores of all documents that can reach ``bar`` and the k-th best; others may stay at 0."""
        scores = np.zeros(size, dtype=np.int64)
        to_come, creating = sum(most for *_, most in lists), True
        for owner, gain, most in lists:
            if creating:
                if to_come <= scores.max(initial=0) and size >= self.k:
                    bar = max(bar, int(np.partition(scores, -self.k)[-self.k]))
                creating = to_come >= bar  # with an equal score, the smaller id wins
            scores[owner] += gain if creating else np.where(scores[owner] > 0, gain, 0)
            to_come -= most
        return scores

    def merge(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        able = np.flatnonzero(scores >= max(1, self.bar(q)))
        if len(able):
            scores, ids = np.r_[self.best[q][0], scores[able]], np.r_[self.best[q][1], ids[able]]
            first = np.lexsort((ids, -scores))[:self.k]
            self.best[q] = scores[first], ids[first]


def best(found: DataFrame, k: int, *within: str) -> DataFrame:
    order = Window.partitionBy("item_id", *within).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, queries: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents for each of a bounded number of queries."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    posted = materialize(postings(docs, vocabulary), "postings")
    n_docs, n_terms = posted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # one row for each query term at most
    found_in = dict(posted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    items, wanted = list(queries), [[vocabulary[t] for t in q] for q in queries.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(wanted, found_in, n_docs, n_terms, k)
        for batch in batches:
            if batch.num_rows:
                scorer.add(batch)
        for item, (scores, ids) in zip(items, scorer.best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = posted.where("doc_id is not null and size(terms) > 0").mapInArrow(run, RESULTS)
    # the best of the tasks in two steps, so that no task gets the results of all others
    return best(best(found.withColumn("part", F.spark_partition_id() % 64), k, "part"), k).select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best ``k`` documents for the text of each item.

    ``items`` (``item_id``, ``text``) are a stated set of queries; they pass
    through the driver in blocks of ``QUERIES``.
    """
    texts = items.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.collect_set("text").alias("texts")).toLocalIterator()
    blocks, spark = [], docs.sparkSession
    while block := list(islice(texts, QUERIES)):
        queries = {item["item_id"]: set().union(*(part for text in item["texts"] for part in terms(text))) for item in block}
        blocks.append(search_block(docs, queries, k))
    nothing = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, blocks) if blocks else nothing


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
