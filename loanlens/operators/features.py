"""Feature preparation: IQR outlier removal and capping, derived features and
standardization (fit on one set, apply to any)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .profile import quartiles

# Names of the three derived features, in output order.
DERIVED = ("amount_per_month", "age_at_end", "debt_burden")


@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None
    k: float

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self):
        return None if self.q1 is None else self.q3 + self.k * self.iqr


def fit_fences(df: DataFrame, columns, k: float = 1.5, exact: bool = True) -> list[Fence]:
    """IQR fences of every column, all from one aggregate over the same rows."""
    q = quartiles(df, columns, exact=exact)
    return [Fence(c, q[c][0], q[c][2], k) for c in columns]


def outside(f: Fence) -> Column:
    """Strictly outside the fences; a null value is never outside."""
    x = F.col(f.column)
    if f.q1 is None:
        return F.lit(False)
    return F.coalesce((x < F.lit(f.lower)) | (x > F.lit(f.upper)), F.lit(False))


def remove_outliers_iqr(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Drop a row if any column is strictly outside its fences."""
    cond = F.lit(False)
    for f in fences:
        cond = cond | outside(f)
    return df.filter(~cond)


def winsorize_iqr(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Cap each column at its fences; nulls stay null, every row is kept."""
    out = {}
    for f in fences:
        if f.q1 is None:
            continue
        x = F.col(f.column)
        out[f.column] = (F.when(x < F.lit(f.lower), F.lit(f.lower))
                         .when(x > F.lit(f.upper), F.lit(f.upper)).otherwise(x))
    return df.withColumns(out)


def derive_features(df: DataFrame) -> DataFrame:
    """amount per month (null when duration is 0), age at the end of the loan
    and debt burden (installment rate times duration)."""
    return df.withColumns({
        "amount_per_month": F.try_divide(F.col("amount"), F.col("duration")),
        "age_at_end": F.col("age") + F.col("duration") / F.lit(12.0),
        "debt_burden": F.col("installment_rate") * F.col("duration"),
    })


@dataclass(frozen=True)
class Standardizer:
    means: dict
    scales: dict  # population sd, with 0 (or undefined) replaced by 1


def fit_standardizer(df: DataFrame, columns) -> Standardizer:
    """Mean and population standard deviation of each column, one aggregate."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    means = {c: row[f"m_{c}"] for c in columns}
    scales = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in columns}
    return Standardizer(means, scales)


def apply_standardizer(df: DataFrame, s: Standardizer, suffix: str = "") -> DataFrame:
    """(x - mean) / sd for each fitted column, into ``column + suffix``."""
    return df.withColumns({
        c + suffix: (F.col(c) - F.lit(s.means[c])) / F.lit(s.scales[c]) for c in s.means
    })
