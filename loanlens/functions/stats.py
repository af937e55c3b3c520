"""Statistical expressions that behave like their textbook definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column, den: Column, zero=None) -> Column:
    """``num / den``, or ``zero`` (default null) when ``den`` is 0 or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(float(zero)))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; null (never an
    error) when either column is constant there."""
    a, b = _col(a), _col(b)
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), r)


def exact_quantiles(c: Column | str, probs) -> Column:
    """Interpolated (linear) quantiles as an array; exact, with state that
    grows with the column's distinct values."""
    return F.percentile(_col(c), F.array(*[F.lit(float(p)) for p in probs]))


def approx_quantiles(c: Column | str, probs, accuracy: int = 10000) -> Column:
    """Quantiles within rank error 1/accuracy, from a fixed-size sketch."""
    return F.percentile_approx(_col(c), F.array(*[F.lit(float(p)) for p in probs]), accuracy)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0..bins-1 of ``x`` in [lo, hi]; the maximum falls in the last bin."""
    return F.least(F.floor((x - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)).cast("int")
