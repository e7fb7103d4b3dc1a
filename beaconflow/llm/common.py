"""Small helpers shared by the text jobs of this package."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: What separates words in the text jobs: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: Rows, at most, that a join may broadcast. The driver builds every broadcast, so larger ones would fill its memory.
FEW = 50_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents of one of ``folds`` parts, dealt by the CRC-32 of the id's text."""
    part = F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
    return F.coalesce(part == fold, F.lit(False))


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` with fields of ``struct`` as columns; they replace columns of the same names."""
    held = free_name(df, "fields")
    new = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.withColumn(held, struct).select(*kept, *[F.col(held)[n].alias(n) for n in names])


def word_list(text: Column) -> Column:
    """The words of a text, null for none: runs without any of ``SPACES``."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def for_join(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has so many ``rows``, marked to be joined by a shuffle if they are more than ``FEW``."""
    return df if rows <= FEW else df.hint("shuffle_merge")


def join_small(df: DataFrame, small: DataFrame, keys: list[str], most: int = FEW) -> DataFrame:
    """Left join on keys that may be null, each at most once in ``small``.

    ``small`` is counted first. Up to ``most`` rows are broadcast; more are
    joined by a shuffle, whose hot keys adaptive execution splits.
    """
    right = small.select([F.col(c).alias(f"right_{c}") if c in keys else F.col(c) for c in small.columns])
    right = F.broadcast(right) if small.count() <= most else right.hint("shuffle_merge")
    match = [df[k].eqNullSafe(right[f"right_{k}"]) for k in keys]
    return df.join(right, match, "left").drop(*[f"right_{k}" for k in keys])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def slices(text: str, size: int = 1 << 20, overlap: int = 0):
    """``text`` in pieces of bounded length, each repeating the last ``overlap`` characters before it."""
    for start in range(0, max(len(text), 1), size):
        yield text[max(0, start - overlap):start + size]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
