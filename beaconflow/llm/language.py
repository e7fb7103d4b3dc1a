"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each position of the
codewords one binary classifier over hashed character n-grams learns to tell
the languages with +1 from those with -1. A text goes to the language whose
codeword fits the classifiers' outputs with the least loss; a second codeword
that fits almost as well marks the answer as ambiguous.

Results for odd rows: a null text, or one without any letter, is ``und`` with
score 0 and isn't ambiguous; a text is scored whole, however long; equal texts
get equal answers; with no labelled rows every text is ``und``. Columns named
like a new one are replaced, all others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import code_points, documents, in_fold, slices, with_fields

BUCKETS = 1 << 14
UNDETERMINED = "und"


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of hashed pairs and triples of the lower-cased letters, words apart; None without a letter."""
    counts, letters = np.zeros(BUCKETS), 0
    for part in slices(" " + text, overlap=2):  # the first letter follows a gap too
        codes = code_points(part.lower())
        is_letter = letter_table()[codes]
        letters += int(is_letter.sum())
        codes = np.where(is_letter, codes, 32).astype(np.uint32)
        codes = codes[is_letter | np.r_[True, is_letter[:-1]]]  # one space for each gap
        for n in (2, 3):
            h = np.full(max(len(codes) - n + 1, 0), n, dtype=np.uint32)
            for k in range(n):
                h = (h ^ codes[k:len(codes) - n + 1 + k]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            counts += np.bincount(h % BUCKETS, minlength=BUCKETS)
    return counts if letters else None


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` classes, with a large distance between any two.

    Up to six classes get every way to split them in two; more get the best
    of many random codes of about ten bits for each doubling.
    """
    if n <= 6:
        splits = range(1, 1 << max(n - 1, 1), 1)
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(n)])
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice((-1, 1), size=(n, int(np.ceil(10 * np.log2(n)))))
        agree = code @ code.T - 2 * code.shape[1] * np.eye(n)
        nearest = int((code.shape[1] - agree.max()) // 2)
        usable = (np.abs(code.sum(0)) < n).all()
        if usable and nearest > apart:
            best, apart = code, nearest
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits
    ambiguous_below: float = 0.1

    def score(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether another language fits almost as well."""
        counts = ngram_counts(text) if text and self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0, False
        margins = np.clip(counts @ self.weights / counts.sum() * 12, -8, 8)
        loss = np.logaddexp(0, -self.codes * margins).mean(1) * 6
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        second = np.partition(share, -2)[-2] if len(share) > 1 else 0.0
        return self.languages[best], float(share[best]), bool(share[best] - second < self.ambiguous_below)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  max_docs_per_language: int = 2000) -> LanguageModel:
    """Learn a model from the rows of ``labelled`` that have a text and a language.

    At most about ``max_docs_per_language`` distinct texts of each language are
    used, picked by their hashes, so fitting takes the same time for any size
    and a text with many copies neither crowds out others nor is lost.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    keep = F.lit(False)
    for name, n in totals.items():
        among = 1 << 20
        part = int(np.ceil(among * min(1.0, max_docs_per_language / n))) if n > max_docs_per_language // 2 else among
        keep = keep | ((F.col("lang") == name) & (F.pmod("h", F.lit(among)) < part))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if (c := ngram_counts(value)) is not None:
                    sums[name] = sums.get(name, 0) + c / c.sum()
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums.keys(), pa.string()),
             "counts": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float32()))})

    # four tasks send a vector of fixed length for each language
    found = rows.where(keep).dropDuplicates(["lang", "h"]).select("lang", "text").repartition(4).mapInArrow(count, "lang string, counts array<float>")
    sums: dict[str, np.ndarray] = {}
    for r in found.collect():
        sums[r["lang"]] = sums.get(r["lang"], 0) + np.array(r["counts"])
    languages = tuple(sorted(sums))
    if not languages:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((BUCKETS, 1)))
    shares = np.array([sums[name] / sums[name].sum() for name in languages])
    codes = codewords(len(languages))
    side = lambda sign: (codes == sign).T.astype(float) @ shares / np.maximum((codes == sign).sum(0), 1)[:, None]
    weights = np.log(side(1) + 1e-6) - np.log(side(-1) + 1e-6)
    return LanguageModel(languages, codes, weights.T)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` for every row's whole text."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([dict(zip(("lang_pred", "score", "ambiguous"), model.score(t.as_py()))) for t in batch], kind)

    return with_fields(df, predict(F.col(text)), ["lang_pred", "score", "ambiguous"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_languages(docs.where(~F.col("held_out")).select("text", "lang"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
