"""Display formatting of KPI tiles and reorder messages.

Numbers use ',' between thousands and '.' for decimals, rounded half to even
on the stored double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksight.functions.rounding import round_half_even


def thousands(c: Column, places: int = 0) -> Column:
    """``1234567.0`` -> ``'1,234,567'`` (or with ``places`` decimals)."""
    return F.format_number(c.cast("double"), places)


def percent(c: Column, places: int = 1) -> Column:
    """A ratio as a percentage: ``0.9876`` -> ``'98.8%'``."""
    return F.concat(F.format_number(c.cast("double") * F.lit(100.0), places), F.lit("%"))


def signed_percent(c: Column, places: int = 1) -> Column:
    """A signed percentage, ``'+2.5%'`` or ``'-1.0%'``; NULL is shown as 0."""
    text = F.format_number(F.coalesce(c.cast("double"), F.lit(0.0)) * F.lit(100.0), places)
    return F.concat(F.when(F.startswith(text, F.lit("-")), F.lit("")).otherwise(F.lit("+")), text, F.lit("%"))


def whole_number(c: Column) -> Column:
    """Rounded half to even to an integer, without separators; NULL as 'nan'."""
    return F.coalesce(round_half_even(c, 0).cast("long").cast("string"), F.lit("nan"))


def text_or_none(c: Column) -> Column:
    """Text as stored; NULL written as 'None'."""
    return F.coalesce(c, F.lit("None"))


def number_or_nan(c: Column) -> Column:
    """Thousands-separated integer; NULL written as 'nan'."""
    return F.coalesce(thousands(c, 0), F.lit("nan"))
