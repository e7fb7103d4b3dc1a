"""From raw documents to a tokenized training mix.

The stages run in the order of ``STAGES``. Each takes what the one before it
kept, and its result is written and read again before the next one starts.
Tables written on the way are removed at the end.

Results for odd rows: null and empty texts, and those without a letter, have no
language and go in the first stage; of rows that repeat an id one stays, and
of rows without an id one for each text; null sources are a source of their
own; without labels no document is dropped for its quality. An empty table
gives an empty result. Other columns pass through, but for those named like
the last stage's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm import bpe, language, mixing, near_duplicates, quality_classifier
from beaconflow.llm.common import documents, for_join, free_name, tokenizer_file
from beaconflow.session import materialize, temporary_tables
from beaconflow.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, or that fit two languages equally well."""
    model = language.fit_languages(docs.select("text", "lang"))
    found = language.identify_language(docs, model).where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous"))
    return found.select(docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality_classifier.fit_quality(quality_classifier.labelled_statistics(docs, labels))
    if not model.classes:
        return docs
    return quality_classifier.score_quality(docs, model).where("predicted = 1").select(docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id, and one for each text among rows without an id.

    Only ids and hashes are shuffled to find repeated rows; those alone are
    then compared.
    """
    key, digest = free_name(docs, "key"), free_name(docs, "digest")
    keyed = docs.withColumns({key: F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.col("text"), 256))),
                              digest: F.xxhash64("text")})
    repeated = materialize(keyed.groupBy(key).agg(F.min(digest).alias(digest), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    if not (n := repeated.count()):
        return docs
    repeated = for_join(repeated, n)
    once = keyed.join(repeated, key, "left_anti")
    return once.unionByName(keyed.join(repeated, [key, digest], "left_semi").dropDuplicates([key])).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity from 0.8)."""
    found = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(found.hint("shuffle_merge"), docs["doc_id"].cast("bigint").eqNullSafe(found["kept_id"]), "left_semi")
    return one_row_each(kept)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes to its target share."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document, and whether they decode to its text."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks_file = f.read()
    return bpe.encode_and_check(docs, ranks_file).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", classify_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name, keep=name == STAGES[-1][0])
    return docs
