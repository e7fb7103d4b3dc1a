"""Exact JSON-object handling for call bodies, stream envelopes and properties.

Spark's JSON readers (``from_json``, ``parse_json``) accept text after the
first value, re-render numbers (``1e3`` becomes ``1000.0``) and either keep
or reject repeated keys. Tracking payloads need the opposite on all three
counts. Trackers mostly send flat objects of plain texts, for which the
readers agree with that: a pattern recognises those among call bodies, and they
are read by built-in functions alone. The rest goes through the small helpers
below, run as Arrow-batched pandas UDFs.

Rules shared by every helper:

* a body is accepted only if it is one JSON object with nothing but JSON
  white space around it; ``NaN``/``Infinity`` and single quotes are invalid;
* a repeated key keeps its last value;
* string values are kept exactly (escapes decoded); other values become
  compact JSON text with numbers exactly as written and object keys in their
  given order; a JSON null becomes a null entry.
"""

from __future__ import annotations

import base64
import binascii
import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The UDFs below are shipped to Python workers together with this module's
# code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Pairs(list):
    """A JSON object kept as its ordered (key, value) pairs."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A decoder keeping objects as ordered pairs and numbers as written.

    Decoders hold a C scanner that cannot be pickled, so one is made per
    Arrow batch on the worker rather than at import time.
    """
    return json.JSONDecoder(
        object_pairs_hook=_Pairs,
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_reject_constant,
    )


_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def whole_characters(text: str) -> str:
    """``text`` with U+FFFD for halves of characters, which JSON escapes can hold but UTF-8 can't."""
    return _HALF_CHARACTER.sub("\ufffd", text)


class _Raw(str):
    """Finished JSON text among values still to be written."""


def compact(value) -> str:
    """Compact JSON text of a decoded value; numbers as originally written.

    Works through a list of what is left to write, so nesting may be deep.
    """
    out, left = [], [value]
    while left:
        item = left.pop()
        if isinstance(item, (_Raw, _Number)):
            out.append(str(item))
        elif item is None or item is True or item is False or isinstance(item, str):
            out.append(json.dumps(item, ensure_ascii=False))
        elif isinstance(item, _Pairs):
            parts = [p for k, v in item for p in (_Raw(","), _Raw(json.dumps(k, ensure_ascii=False) + ":"), v)]
            left += [_Raw("}"), *reversed(parts[1:]), _Raw("{")]
        else:
            parts = [p for v in item for p in (_Raw(","), v)]
            left += [_Raw("]"), *reversed(parts[1:]), _Raw("[")]
    return "".join(out)


def _flatten_pairs(pairs: _Pairs) -> tuple[dict, list]:
    payload: dict = {}
    kinds: dict = {}
    for key, value in pairs:
        key = whole_characters(key)
        if value is None:
            payload[key] = None
            kinds[key] = False
        elif type(value) is str:
            payload[key] = whole_characters(value)
            kinds[key] = False
        else:
            payload[key] = whole_characters(compact(value))
            kinds[key] = True
    return payload, [k for k, non_string in kinds.items() if non_string]


def flatten_object(text, decoder: json.JSONDecoder | None = None):
    """``(is_object, payload, non_string_keys)`` for one JSON text."""
    if text is None:
        return False, None, None
    try:
        value = (decoder or make_decoder()).decode(text)
    except (ValueError, RecursionError):
        return False, None, None
    if not isinstance(value, _Pairs):
        return False, None, None
    payload, non_string = _flatten_pairs(value)
    return True, payload, non_string


def decode_envelope(data, decoder: json.JSONDecoder | None = None):
    """``(error, type, payload, non_string_keys)`` for one base64 stream record.

    Characters outside the standard base64 alphabet are ignored; the rest
    must be correctly padded base64 of UTF-8 text holding a JSON object with
    a ``type`` key and an object ``data``.
    """
    if data is None:
        return "bad_base64", None, None, None
    try:
        raw = base64.b64decode(data.encode("ascii", "ignore"))
    except (binascii.Error, ValueError):
        return "bad_base64", None, None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None, None
    try:
        envelope = (decoder or make_decoder()).decode(text)
    except (ValueError, RecursionError):
        return "bad_json", None, None, None
    if not isinstance(envelope, _Pairs):
        return "bad_json", None, None, None
    fields = dict(envelope)
    kind = fields.get("type")
    kind_text = whole_characters(kind) if type(kind) is str else None
    if "type" not in fields:
        return "no_type", kind_text, None, None
    body = fields.get("data")
    if not isinstance(body, _Pairs):
        return "no_data", kind_text, None, None
    payload, non_string = _flatten_pairs(body)
    return None, kind_text, payload, non_string


class ScriptError(Exception):
    """Raised where the tracker script would throw instead of posting."""


def js_number_text(raw: str) -> str:
    """JavaScript ``Number.prototype.toString()`` of a JSON number literal."""
    x = float(raw)
    if x == 0:
        return "0"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    if frac_part == "0":
        frac_part = ""
    digits = (int_part + frac_part).lstrip("0")
    # position of the decimal point relative to the first significant digit
    point = len(int_part) + (int(exp) if exp else 0)
    leading_zeros = len(int_part + frac_part) - len((int_part + frac_part).lstrip("0"))
    point -= leading_zeros
    digits = digits.rstrip("0") or "0"
    k = len(digits)
    n = point
    if k <= n <= 21:
        return sign + digits + "0" * (n - k)
    if 0 < n <= 21:
        return sign + digits[:n] + "." + digits[n:]
    if -6 < n <= 0:
        return sign + "0." + "0" * (-n) + digits
    e = n - 1
    exp_text = ("+" if e >= 0 else "-") + str(abs(e))
    if k == 1:
        return sign + digits + "e" + exp_text
    return sign + digits[0] + "." + digits[1:] + "e" + exp_text


def js_to_string(value, top_level: bool = True) -> str:
    """The text ``String(value)`` gives in a browser for a decoded JSON value.

    An array's text is that of its items with commas between, so the items of
    nested arrays are written one after another, however deep they lie.
    """
    if value is None:
        if top_level:
            raise ScriptError("null property")
        return ""
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Number):
        return js_number_text(value)
    if isinstance(value, str):
        return value
    if isinstance(value, _Pairs):
        return "[object Object]"
    out, left = [], [value]
    while left:
        item = left.pop()
        if isinstance(item, list) and not isinstance(item, _Pairs):
            parts = [p for v in item for p in (_Raw(","), v)]
            left += reversed(parts[1:])
        else:
            out.append(str(item) if isinstance(item, _Raw) else js_to_string(item, top_level=False))
    return "".join(out)


def stringify_object(text, decoder: json.JSONDecoder | None = None):
    """``(rejected, properties)``: a JSON object's values as the script sends them."""
    if text is None:
        return False, None
    try:
        value = (decoder or make_decoder()).decode(text)
    except (ValueError, RecursionError):
        return True, None
    if not isinstance(value, _Pairs):
        return True, None
    merged = {}
    for key, item in value:
        merged[whole_characters(key)] = item
    try:
        return False, {k: whole_characters(js_to_string(v)) for k, v in merged.items()}
    except ScriptError:
        return True, None


FLATTENED_TYPE = T.StructType([
    T.StructField("is_object", T.BooleanType(), False),
    T.StructField("payload", T.MapType(T.StringType(), T.StringType(), True)),
    T.StructField("non_string_keys", T.ArrayType(T.StringType(), False)),
])

ENVELOPE_TYPE = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType(), True)),
    T.StructField("non_string_keys", T.ArrayType(T.StringType(), False)),
])

STRINGIFIED_TYPE = T.StructType([
    T.StructField("rejected", T.BooleanType(), False),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType(), True)),
])


def _frame(rows, names) -> pd.DataFrame:
    return pd.DataFrame.from_records(rows, columns=names) if rows else pd.DataFrame({n: [] for n in names})


@F.pandas_udf(FLATTENED_TYPE)
def _flatten_udf(texts: pd.Series) -> pd.DataFrame:
    rows = []
    decoder = make_decoder()
    for text in texts:
        ok, payload, non_string = flatten_object(text, decoder)
        rows.append((ok, payload, non_string))
    return _frame(rows, ["is_object", "payload", "non_string_keys"])


@F.pandas_udf(ENVELOPE_TYPE)
def _envelope_udf(records: pd.Series) -> pd.DataFrame:
    rows = []
    decoder = make_decoder()
    for data in records:
        error, kind, payload, non_string = decode_envelope(data, decoder)
        rows.append((error, kind, payload, non_string))
    return _frame(rows, ["error", "type", "data", "non_string_keys"])


@F.pandas_udf(STRINGIFIED_TYPE)
def _stringify_udf(texts: pd.Series) -> pd.DataFrame:
    rows = []
    decoder = make_decoder()
    for text in texts:
        rejected, props = stringify_object(text, decoder)
        rows.append((rejected, props))
    return _frame(rows, ["rejected", "properties"])


# Filters on what was parsed then stay above the parsing. Below it they would repeat the parsing at every place that reads a value.
_flatten_udf = _flatten_udf.asNondeterministic()
_envelope_udf = _envelope_udf.asNondeterministic()

SPACE, TEXT = r"[ \t\n\r]*+", r'"[^"\\\x00-\x1F]*+"'
PAIR = f"{TEXT}{SPACE}:{SPACE}(?:{TEXT}|null){SPACE}"
#: An object of texts and nulls, without escapes.
PLAIN = rf"\{{{SPACE}(?:{PAIR}(?:,{SPACE}{PAIR})*+)?+\}}"
#: Longer texts are left to the helpers, since matching takes stack for each pair.
PLAIN_LENGTH = 20_000
NO_KEYS = "array<string>"


def is_plain(text: Column, pattern: str) -> Column:
    return F.coalesce((F.length(text) <= PLAIN_LENGTH) & text.rlike(rf"\A{SPACE}{pattern}{SPACE}\z"), F.lit(False))


def without_repeats(df: DataFrame, column: str) -> DataFrame:
    """``df`` with maps that repeat a key set to null."""
    keys = F.map_keys(column)
    return df.withColumn(column, F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.col(column)))


def with_json_object(df: DataFrame, text: str) -> DataFrame:
    """Add ``is_object``, ``payload`` (map<string,string>) and ``non_string_keys`` of a JSON text column."""
    read = df.withColumn("_plain", F.when(is_plain(F.col(text), PLAIN), F.from_json(text, "map<string,string>")))
    rest = without_repeats(read, "_plain").withColumn("_rest", _flatten_udf(F.when(F.col("_plain").isNull(), F.col(text))))
    plain = F.col("_plain").isNotNull()
    return rest.select(
        *df.columns,
        (plain | F.col("_rest.is_object")).alias("is_object"),
        F.coalesce("_plain", "_rest.payload").alias("payload"),
        F.when(plain, F.array().cast(NO_KEYS)).otherwise(F.col("_rest.non_string_keys")).alias("non_string_keys"),
    )


def with_envelope(df: DataFrame, record: str) -> DataFrame:
    """Add ``error``, ``type``, ``data`` (map<string,string>) and ``non_string_keys`` of base64 stream records.

    All records go through the helper: checking the decoded text by a pattern
    first takes longer than the helper does for the whole record.
    """
    read = df.withColumn("_read", _envelope_udf(F.col(record)))
    return read.select(*df.columns, "_read.error", "_read.type", "_read.data", "_read.non_string_keys")


def stringify_properties_json(text: Column) -> Column:
    """Struct ``(rejected, properties map<string,string>)`` using browser string rules."""
    return _stringify_udf(text)
