"""Rounding rules.

Two rules are in use. The pipeline stages round like NumPy: scale, round half
to even, unscale. The SQL reports round half away from zero. Both scale the
double by a power of ten first, so the tie decision is made on the scaled
double, as NumPy and DuckDB do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """NumPy-style rounding: ``rint(x * 10**places) / 10**places``."""
    scale = float(10**places)
    x = _col(c).cast("double")
    if places == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """SQL ``ROUND``: the scaled double rounded half away from zero."""
    scale = float(10**places)
    x = _col(c).cast("double")
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
