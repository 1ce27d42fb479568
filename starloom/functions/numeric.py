"""Money arithmetic and statistics that must not fail on edge values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(total: Column, quantity: Column) -> Column:
    """total / quantity rounded half-up to cents; NULL for a zero or missing quantity."""
    return F.round(F.try_divide(total, quantity), 2).try_cast("decimal(10,2)")


def safe_corr(y: str, x: str) -> Column:
    """Pearson correlation that is NULL, not an error, for constant or tiny inputs."""
    yd, xd = F.col(y).cast("double"), F.col(x).cast("double")
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def mean_double(c: str) -> Column:
    """Mean of a numeric column in double precision (decimal means would round to 6 places)."""
    return F.avg(F.col(c).cast("double"))


def to_decimal_half_up(c: Column, scale: int, target: str) -> Column:
    """Round a double or decimal half-up to ``scale`` places and cast to ``target``."""
    return F.round(c.cast("decimal(38,12)"), scale).try_cast(target)
