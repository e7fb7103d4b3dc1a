"""Types for custom properties, which trackers send as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import EVENT_BASE_COLUMNS, PARTITION_COLUMNS

#: Types from the narrowest on, with the types whose values they also take.
TYPES = {"boolean": ("boolean",), "bigint": ("bigint",), "double": ("bigint", "double")}
WHOLE = "-?(0|[1-9][0-9]*)"
#: Map column with the text of values that don't fit their column's type; underscores follow if a property has its name.
MISFITS = "misfits"


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def custom_columns(events: DataFrame) -> list[str]:
    """Columns that hold custom properties, each as text."""
    fixed = (*EVENT_BASE_COLUMNS, *PARTITION_COLUMNS)
    return [f.name for f in events.schema.fields if f.name not in fixed and f.dataType == T.StringType()]


def trimmed(value: Column) -> Column:
    """Without white space at both ends, Unicode's included; null if nothing is left."""
    return F.nullif(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def value_type(value: Column) -> Column:
    """The narrowest type that a trimmed text fits: whole numbers without leading zeros, finite decimals, or text."""
    number = value.rlike(rf"\A{WHOLE}(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    finite = F.abs(F.when(number, value).try_cast("double")) < float("inf")
    return (F.when(F.lower(value).isin("true", "false"), "boolean")
            .when(value.rlike(rf"\A{WHOLE}\z") & F.when(number, value).try_cast("bigint").isNotNull(), "bigint")
            .when(number & finite, "double").otherwise("string"))


def property_types(events: DataFrame, percent: int = 90) -> DataFrame:
    """``property, data_type, filled, misfits`` of every custom property.

    A property gets the first of ``TYPES`` that at least ``percent`` hundredths
    of its filled values fit, else text. All columns are judged in one pass:
    each row gives its filled values with their own narrowest types, and
    those are counted before the shuffle.
    """
    names = custom_columns(events)
    spark = events.sparkSession
    every = spark.createDataFrame([(n,) for n in names], "property string")
    values = F.array(*[F.struct(F.lit(n).alias("property"), quoted(n).alias("value")) for n in names]) if names else F.array().cast(
        "array<struct<property: string, value: string>>")
    filled = events.select(F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("v")).select(
        "v.property", trimmed(F.col("v.value")).alias("value")).where("value is not null")
    kinds = filled.select("property", value_type(F.col("value")).alias("kind")).groupBy("property").agg(
        F.count(F.lit(1)).alias("filled"), *[F.count_if(F.col("kind").isin(*kinds)).alias(t) for t, kinds in TYPES.items()])
    joined = every.join(kinds, "property", "left").na.fill(0)
    data_type, misfits = F.lit("string"), F.lit(0).cast("bigint")
    for t in reversed(TYPES):
        fits = (F.col("filled") > 0) & (F.col(t) * 100 >= F.col("filled") * percent)
        data_type, misfits = F.when(fits, t).otherwise(data_type), F.when(fits, F.col("filled") - F.col(t)).otherwise(misfits)
    return joined.select("property", data_type.alias("data_type"), "filled", misfits.alias("misfits"))


def typed_events(events: DataFrame, types: dict[str, str]) -> DataFrame:
    """``events`` with custom properties in the given types, and the text of values that don't fit in ``misfits``."""
    columns, odd = [], []
    for name in events.columns:
        if types.get(name, "string") == "string":
            columns.append(quoted(name))
            continue
        value = trimmed(quoted(name))
        fits = value_type(value).isin(*TYPES[types[name]])
        columns.append(F.when(fits, value).try_cast(types[name]).alias(name))
        odd.append(F.struct(F.lit(name).alias("key"), F.when(value.isNotNull() & ~fits, quoted(name)).alias("value")))
    left_over = MISFITS
    while left_over in events.columns:
        left_over += "_"
    kept = F.filter(F.array(*odd), lambda e: e["value"].isNotNull()) if odd else F.array().cast("array<struct<key: string, value: string>>")
    return events.select(*columns, F.map_from_entries(kept).alias(left_over))
