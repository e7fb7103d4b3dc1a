"""Mixing sources to target weights with pivotal dependent rounding.

Every source has a target in words, and so an expected number of copies of
each of its documents. The whole part is given to all; the rest is a
probability, and those are rounded against each other, so that what one
document gains others lose and a source's words stay at their target.

Rounding runs in groups of bounded size. Two sides are paired: words move at
random from one to the other, in the proportion that keeps both expectations,
until one side has none or all of its words. At first all documents of a source
have the same chance, and each is paired with the smaller ones left in its
group. That leaves one small fractional document of each group at most. Those
form the next levels of a tree, where two documents at a time are paired, until
one is left, whose chance is drawn.

All of it is built-in column functions. Results for odd rows: a null text has
no words, and texts without words are never copied; the null source is one of
its own and comes last; rows equal in id, source and size are rounded as one
and get the same copies; sources without words have target 0. Draws come from
hashes of the rows, so reruns agree. Columns named like a new one are
replaced, all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import documents, free_name, join_small

WEIGHTS = (5, 2, 1)
#: Documents that are rounded in one group, about.
GROUP = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source_size`` and ``target`` of every source, one row each.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them. No target exceeds ``most`` times its
    source; what is over goes to the others by weight. Sources that fill up
    do so in the order of room for each weight, so running sums over that
    order tell which are full and what a unit of weight gets in the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    room = totals.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(most)))
    everything, so_far = Window.partitionBy(), Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    full = F.sum("room").over(so_far) + F.col("room") / F.col("weight") * open_weight <= F.col("words")
    filled = room.withColumn("words", words).withColumn("full", full)
    left = F.col("words") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything)
    unit = left / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", unit * F.col("weight")))
    return filled.select("source", "source_size", target.alias("target"))


def draw(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def round_alike(docs: Column) -> Column:
    """An array of documents of the same chance with new ones, of which one at most is fractional.

    From the largest on, each is paired with all smaller ones together, which
    keep a common chance; so the one left over is small. Carries the words and
    the expected words of the documents still to come.
    """
    total = F.aggregate(docs, F.lit(0.0), lambda n, d: n + d["size"])
    expected = F.aggregate(docs, F.lit(0.0), lambda n, d: n + d["size"] * d["chance"])
    start = F.struct(total.alias("words"), expected.alias("expected"), F.lit(0.0).alias("own"),
                     F.array().cast("array<double>").alias("chances"))

    def pair(left: Column, doc: Column) -> Column:
        size, rest = doc["size"], left["words"] - doc["size"]
        chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), left["expected"] / left["words"]))
        gain = F.least(size * (1 - chance), rest * chance)
        loss = F.least(size * chance, rest * (1 - chance))
        own = (size * chance + F.when(doc["draw"] * (gain + loss) < loss, gain).otherwise(-loss)) / size
        settled = F.when(own < 1e-9, 0.0).when(own > 1 - 1e-9, 1.0).otherwise(own)
        return F.transform(F.array(settled), lambda x: F.struct(
            rest.alias("words"), (left["expected"] - x * size).alias("expected"), x.alias("own"),
            F.array_append(left["chances"], x).alias("chances")))[0]

    chances = F.aggregate(docs, start, pair, lambda left: left["chances"])
    return F.transform(F.arrays_zip(docs.alias("doc"), chances.alias("chance")), lambda x: x["doc"].withField("chance", x["chance"]))


def round_pairs(docs: Column) -> Column:
    """An array of documents (``size``, ``chance``, ``draw``) with new chances, of which one at most is fractional.

    Carries the document that is still fractional to the next one.
    """
    with_chance = lambda doc, chance: doc.withField("chance", F.when(chance < 1e-9, 0.0).when(chance > 1 - 1e-9, 1.0).otherwise(chance))

    def pair(left: Column, doc: Column) -> Column:
        open_ = left["open"]
        gain = F.least(open_["size"] * (1 - open_["chance"]), doc["size"] * doc["chance"])
        loss = F.least(open_["size"] * open_["chance"], doc["size"] * (1 - doc["chance"]))
        moved = F.when(doc["draw"] * (gain + loss) < loss, gain).otherwise(-loss)
        both = F.struct(with_chance(open_, open_["chance"] + moved / open_["size"]).alias("a"),
                        with_chance(doc, doc["chance"] - moved / doc["size"]).alias("b"))
        return F.transform(F.array(both), lambda x: F.when(x["a"]["chance"].isin(0.0, 1.0), F.struct(
            x["b"].alias("open"), F.array_append(left["done"], x["a"]).alias("done"))).otherwise(F.struct(
                x["a"].alias("open"), F.array_append(left["done"], x["b"]).alias("done"))))[0]

    start = F.struct(docs[0].alias("open"), F.slice(docs, 1, 0).alias("done"))
    return F.aggregate(F.slice(docs, 2, F.size(docs)), start, pair, lambda left: F.array_append(left["done"], left["open"]))


def round_level(docs: DataFrame, level: int) -> DataFrame:
    """Round ``docs`` in groups of about ``GROUP`` of one source; adds the new ``chance``.

    On level 0 all documents of a source have the same chance.
    """
    counts = docs.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    row = F.struct(F.col("size").cast("double").alias("size"), "chance", draw(F.lit(level), "doc_id", "source", "size").alias("draw"), "doc_id", "rows")
    dealt = join_small(docs, counts, ["source"]).withColumn(
        "group", F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), F.col("groups")))
    grouped = dealt.groupBy("source", "group").agg(F.sort_array(F.collect_list(row), asc=False).alias("docs"))
    each = grouped.select("source", F.explode((round_pairs if level else round_alike)(F.col("docs"))).alias("d"))
    return each.select("d.doc_id", "source", F.col("d.size").cast("bigint").alias("size"), "d.rows", "d.chance")


def choose_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole numbers of ``copies`` for rows of ``doc_id``, ``source`` and ``size``.

    One row for each distinct row of ``sizes``; ``rows`` says how many there were.
    """
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    share = join_small(units, targets, ["source"]).withColumn("expected", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    units = materialize(share.select("doc_id", "source", "size", "rows", "expected"), "mix-units")
    whole = F.floor(F.col("expected") + 1e-9)
    chance = F.greatest(F.col("expected") - whole, F.lit(0.0))
    # a unit of several equal rows weighs as much as all of them
    open_ = units.where(chance > 1e-9).select("doc_id", "source", (F.col("size") * F.col("rows")).alias("size"), "rows", chance.alias("chance"))
    most = open_.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = None, 0
    while most:
        rounded = materialize(round_level(open_, level), "mix-level")
        last = most <= GROUP
        if last:
            rounded = rounded.withColumn("chance", (draw(F.lit(-1), "doc_id", "source", "size") < F.col("chance")).cast("double"))
        done = rounded.where("chance in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        open_, level, most = rounded.where("chance > 0 and chance < 1"), level + 1, 0 if last else -(-most // GROUP)
    fixed = units.where(chance <= 1e-9).select("doc_id", "source", "size", "rows", whole.alias("copies"))
    if settled is None:
        return fixed
    base = units.groupBy("source").agg(F.max(whole).alias("whole"))
    drawn = join_small(settled, base, ["source"]).select(
        "doc_id", "source", (F.col("size") / F.col("rows")).cast("bigint").alias("size"), "rows",
        (F.col("whole") + F.col("chance")).cast("bigint").alias("copies"))
    return fixed.unionByName(drawn)


def mix_sources(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, or left out."""
    size, key = free_name(docs, "size"), ["doc_id", "source", "size"]
    taken = [free_name(docs, f"mix_{k}") for k in (*key, "copies", "copy")]
    sized = docs.withColumn(size, word_count(F.col("text")))
    sizes = materialize(sized.select("doc_id", "source", F.col(size).alias("size")), "mix-sizes")
    copies = choose_copies(sizes, source_targets(sizes, share)).where("copies > 0").select(
        *[F.col(k).alias(t) for k, t in zip((*key, "copies"), taken)])
    match = [sized[a].eqNullSafe(copies[b]) for a, b in zip(["doc_id", "source", size], taken)]
    repeated = sized.join(copies.hint("shuffle_merge"), match).withColumn(taken[4], F.explode(F.sequence(F.lit(1), F.col(taken[3]).cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sizes = materialize(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = materialize(source_targets(sizes), "mix-targets")
    chosen = choose_copies(sizes, targets).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return join_small(chosen, targets, ["source"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
