"""Values that an expression needs more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` refers to it.

    A column from an earlier projection doesn't promise that: a filter on what
    was made from it moves below the projection and repeats it at every place.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
