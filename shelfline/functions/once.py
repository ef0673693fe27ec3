"""A value that a column rule names many times, computed once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once per row however often ``use`` names it.

    Otherwise each mention is a copy of the whole expression, and one in a rule over the elements of an
    array is computed anew for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
