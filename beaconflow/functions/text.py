"""Unicode text normalisation for free-text properties such as search terms.

Spark has no Unicode normal-form function, so this one step runs as an
Arrow-batched pandas UDF; the module is shipped to Python workers by value.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_term(text: str | None) -> str | None:
    """NFC, Unicode default lower-casing, ends trimmed, inner spaces/tabs collapsed."""
    if text is None:
        return None
    import re
    import unicodedata

    folded = unicodedata.normalize("NFC", text).lower().strip()
    return re.sub(r"[ \t]+", " ", folded)


@F.pandas_udf(T.StringType())
def _normalize_terms(terms: pd.Series) -> pd.Series:
    return terms.map(normalize_term)


def normalized_term(text: Column) -> Column:
    return _normalize_terms(text)
