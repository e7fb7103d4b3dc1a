"""Quality scores from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics: log shares of
character kinds, word lengths, repeated words and lines. For either quality
class a mean and a covariance are learned, the covariance shrunk towards its
own diagonal and the classes' common one. A text's score is the probability
of class 1 that follows from the two Mahalanobis log densities; their
Cholesky factors are computed once, when the model is made.

Results for odd rows: a null text scores like an empty one; texts are scored
whole, however long; equal texts get equal scores; with no labelled rows of
one of the classes every score is 0.5. Columns named like a new one are
replaced, all others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import code_points, documents, in_fold, slices, with_fields

KINDS = ("other", "lower", "upper", "digit", "space", "newline", "stop", "shout", "bar", "symbol", "bracket", "quote")
#: Shares of the kinds in ordinary prose. Every text counts as if so many characters, words and lines
#: of such prose were added to it, so that a short clean text isn't taken for an odd one.
USUAL_SHARES = (0, 0.80, 0.02, 0, 0.15, 0.005, 0.02, 0.002, 0, 0.001, 0.001, 0.001)
USUAL_CHARS, USUAL_WORDS, USUAL_LINES = 200, 30, 5
FEATURES = (*KINDS, "word_length", "new_words", "new_lines", "capitalised")


@cache
def kind_table() -> np.ndarray:
    """For every code point, the position of its kind in ``KINDS``."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = 2 if c.isupper() else 1
        elif c.isdigit():
            table[i] = 3
        elif c.isspace():
            table[i] = 4
    for kind, chars in ((5, "\n"), (6, ".,;:"), (7, "!?"), (8, "|"), (9, "#*$%&<>=+~^_\\/@"), (10, "()[]{}"), (11, "'\"`-")):
        table[[ord(c) for c in chars]] = kind
    return table


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a whole text, in the order of ``FEATURES``."""
    text = text or ""
    counts = np.zeros(len(KINDS))
    for part in slices(text):
        counts += np.bincount(kind_table()[code_points(part)], minlength=len(KINDS))
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, in_words = len(words) + USUAL_WORDS, counts.sum() - counts[4] - counts[5]
    shares = (counts + USUAL_CHARS * np.array(USUAL_SHARES)) / (counts.sum() + USUAL_CHARS)
    capitalised = sum(map(str.isupper, [w[0] for w in words]))
    return np.concatenate([
        np.log(shares + 0.003),
        [np.log((in_words + 5.5 * USUAL_WORDS) / n),
         np.log(len(set(words)) + USUAL_WORDS) - 0.9 * np.log(n),
         np.log((len(set(lines)) + USUAL_LINES) / (len(lines) + USUAL_LINES)),
         np.log((capitalised + 0.12 * USUAL_WORDS) / n + 0.01)],
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class: log prior, mean, inverse Cholesky factor and half the log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(rows), 0.5)
        logs = [p - half_det - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(1) for p, mean, inverse, half_det in self.classes]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def statistics_of(text: F.Column) -> F.Column:
    @F.arrow_udf("array<double>")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([statistics(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return compute(text)


def fit_quality(labelled: DataFrame, features: str = "features", label: str = "quality",
                shrink: float = 0.05, pool: float = 0.1) -> QualityModel:
    """Learn from all rows of ``labelled``: statistics of a text and a label of 0 or 1.

    Every task adds up its rows, and Spark the sums of the tasks, so the driver
    gets one number for each sum.
    """
    size = len(FEATURES)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            rows, of = np.array(batch["x"].to_pylist()).reshape(-1, size), batch["y"].to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = rows[of == k]
                sums[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_pydict({"y": pa.array([0, 1]), "sums": pa.array(sums.tolist())})

    rows = labelled.select(F.col(features).alias("x"), F.col(label).cast("int").alias("y")).where("x is not null and y in (0, 1)")
    total = np.zeros((2, 1 + size + size * size))
    sums = rows.mapInArrow(add_up, "y bigint, sums array<double>").select("y", F.posexplode("sums").alias("at", "value"))
    for r in sums.groupBy("y", "at").agg(F.sum("value").alias("value")).collect():
        total[r["y"], r["at"]] = r["value"]
    n = total[:, 0]
    if n.min() == 0:
        return QualityModel(())
    means = total[:, 1:size + 1] / n[:, None]
    own = [t[size + 1:].reshape(size, size) / t[0] - np.outer(m, m) for t, m in zip(total, means)]
    common = (own[0] * n[0] + own[1] * n[1]) / n.sum()
    classes = []
    for k in (0, 1):
        cov = (1 - pool) * own[k] + pool * common
        cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + 1e-4 * np.eye(size)
        factor = np.linalg.cholesky(cov)
        classes.append((float(np.log(n[k] / n.sum())), means[k], np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return QualityModel(tuple(classes))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row's whole text."""
    kind = pa.struct([("score", pa.float64()), ("predicted", pa.int32())])

    @F.arrow_udf("score double, predicted int")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = model.scores(np.array([statistics(t.as_py()) for t in batch]).reshape(-1, len(FEATURES)))
            yield pa.array([{"score": s, "predicted": int(s >= threshold)} for s in found.tolist()], kind)

    return with_fields(df, score(F.col(text)), ["score", "predicted"])


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``features`` and ``quality`` of the documents that have a label; only statistics are shuffled."""
    rows = docs.select("doc_id", statistics_of(F.col("text")).alias("features"))
    return rows.join(labels.select("doc_id", "quality").hint("shuffle_merge"), "doc_id").select("features", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_quality(labelled_statistics(docs.where(~F.col("held_out")), read_table(spark, data_dir, "labels")))
    return score_quality(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "score", "predicted")
