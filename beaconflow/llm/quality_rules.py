"""Quality rules whose limits follow each language and source.

Every text is measured: words, symbols, repeated lines, repeated word
windows. Mergeable quantile sketches of these measures are built for each
language and source and rolled up to languages and to all rows, so that a
small group takes the limits of the larger one around it. A document stays if
it passes two fixed base rules and lies within its group's limits.

All of it is built-in column functions. Results for odd rows: a null text has
no words and fails; null languages and sources are groups of their own; texts
are measured whole, however long; equal rows get equal results. Columns named
like a new one are replaced, all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .common import documents, join_small, with_fields, word_list

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rates limited by their quartiles, with the least room above the usual values. Junk can be several hundredths of
#: a group and has far higher rates than the rest, so a quantile near the top would let it pass.
USUAL = {"symbol_rate": 0.05, "word_length": 3.0}
#: Rates that most documents have at 0, limited by a quantile near the top, with the lowest limit of a clean group.
TAILS = {"line_rate": 0.1, "repeat_rate": 0.1}
RATES = [*USUAL, *TAILS]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts in which some window
    repeats go through the sort that finds the places.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(windows: Column) -> Column:
        sorted_ = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        places = bind(sorted_, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        return F.aggregate(
            F.array_sort(F.transform(places, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n")),
            lambda a: a["n"])

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        bind(hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``MEASURES`` of every row's whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))

    return with_fields(df, bind(word_list(F.col(text)), of), MEASURES)


def rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "line_rate": F.col("n_dup_lines") / words * 10,
        "repeat_rate": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_limits(measured: DataFrame, lang: str = "lang", source: str = "source", least_docs: int = 200, spread: float = 3.0,
               top: float = 0.99) -> DataFrame:
    """Upper limits of every rate for each language and source, from documents that pass the base rules.

    For ``USUAL`` rates a limit is the third quartile plus ``spread`` times
    the distance between the quartiles, plus the room given there. For
    ``TAILS`` it is the quantile ``top``, or the limit given there if that is
    higher; as it comes from documents that pass the base rules, it is never
    above those. Groups of fewer than
    ``least_docs`` documents take their language's limits, and small
    languages those of all documents, all from merged sketches.
    """
    worded = measured.where(~base_failed()).withColumns(rates())
    own = worded.groupBy(lang, source, F.lit("all").alias("every")).agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES])

    def merged(keys: list[str], name: str) -> DataFrame:
        sums = [F.sum("docs").alias(f"{name}_docs"), *[F.kll_merge_agg_double(r).alias(f"{name}_{r}") for r in RATES]]
        return own.groupBy(*keys).agg(*sums)

    wide = join_small(join_small(own, merged([lang], "lang"), [lang]), merged(["every"], "all"), ["every"])

    def limit(rate: str) -> Column:
        sketch = (F.when(F.col("docs") >= least_docs, F.col(rate))
                  .when(F.col("lang_docs") >= least_docs, F.col(f"lang_{rate}")).otherwise(F.col(f"all_{rate}")))
        quantile = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        if rate in TAILS:
            return F.greatest(quantile(top), F.lit(TAILS[rate]))
        return quantile(0.75) + spread * (quantile(0.75) - quantile(0.25)) + USUAL[rate]

    return wide.select(lang, source, *[limit(r).alias(f"most_{r}") for r in RATES])


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` by the fixed rules and the group's limits."""
    within = F.lit(True)
    for name, rate in rates().items():
        within = within & F.coalesce(rate <= F.col(f"most_{name}"), F.lit(True))
    joined = join_small(measured, limits, [lang, source])
    return joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & within}).drop(*[f"most_{r}" for r in RATES])


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured = materialize(measure(documents(spark, data_dir)).select("doc_id", "lang", "source", *MEASURES), "measured")
    return judge(measured, fit_limits(measured)).select("doc_id", *MEASURES, "base_failed", "kept")
