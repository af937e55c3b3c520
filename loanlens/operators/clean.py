"""Cleaning operators: rename, drop, trim, parse, target checks, imputation,
domain filter and content deduplication.

Each operator is a lazy ``DataFrame -> DataFrame`` step.  Anything learned from
the data (fill values) has a fit step returning a small statistics record and an
apply step, so the same values can be reused elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import NUMBER_PATTERN, WHITE_SPACE, parse_cell, strip_unicode
from ..spec import ColumnSpec
from .colstats import column_stats

ID = "application_id"


def rename_columns(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Raw names to clean names; absent columns are skipped, others pass."""
    mapping = {r: c for r, c in spec.clean_names.items() if r in df.columns}
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, columns) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip leading and trailing Unicode white space from string columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: strip_unicode(c) for c in columns})


def parse_columns(df: DataFrame, columns) -> DataFrame:
    """Trim and parse each column to double by the number rule (null if not a
    number)."""
    return df.withColumns({c: parse_cell(c) for c in columns})


def parse_applications(raw: DataFrame, spec: ColumnSpec, keep=(ID,)) -> DataFrame:
    """Rename, drop junk, trim and parse the features and target of raw lines.

    Output: ``keep`` columns, then the 20 features (double) and the target
    (double, not yet checked), in spec order.

    Cells repeat a lot, so each different text of a batch is trimmed and parsed
    once.  The parser is marked non-deterministic, so the optimizer keeps later
    filters on parsed values above this projection instead of parsing again in them.
    """
    present = [r for r in spec.kept_raw if r in raw.columns]
    parse = _cell_parser()
    return raw.select(*[F.col(k) for k in keep],
                      *[parse(F.make_valid_utf8(F.col(r).cast("string"))).alias(spec.clean_names[r]) for r in present])


def _cell_parser():
    """``parse_cell`` for columns of repeated texts."""
    @F.arrow_udf("double")
    def parse(texts: pa.Array) -> pa.Array:
        found = texts.dictionary_encode()
        words = pc.utf8_trim(found.dictionary, characters=WHITE_SPACE)
        words = pc.if_else(pc.match_substring_regex(words, NUMBER_PATTERN), words, None)
        values = pa.array([None if w is None else float(w) for w in words.to_pylist()], pa.float64())
        return pc.if_else(pc.is_finite(values), values, None).take(found.indices)

    return parse.asNondeterministic()


def is_binary(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(0.0, 1.0), F.lit(False))


def filter_binary_target(df: DataFrame, target: str) -> DataFrame:
    """Keep rows whose parsed target is 0 or 1 (drops missing); cast to int."""
    return df.filter(is_binary(target)).withColumn(target, F.col(target).cast("int"))


# Target spellings accepted by the whitelist recipe: exactly these trimmed texts.
TARGET_TOKENS = ("1", "0", "1.0", "0.0")


def filter_target_tokens(df: DataFrame, target: str, tokens=TARGET_TOKENS) -> DataFrame:
    """Whitelist variant: keep rows whose trimmed target text is one of
    ``tokens`` (so ``1.00`` fails), then turn it into an int."""
    t = strip_unicode(target)
    return df.filter(F.coalesce(t.isin(*tokens), F.lit(False))).withColumn(
        target, t.cast("double").cast("int")
    )


@dataclass(frozen=True)
class FillStat:
    column: str
    strategy: str  # "median" or "mode"
    value: float | None
    nulls: int


def fit_fill_values(df: DataFrame, continuous, codes, where: Column | None = None,
                    counts: dict | None = None) -> list[FillStat]:
    """Interpolated median of each continuous column, mode (ties to the
    smallest value) of each code column, and null counts, from one pass of
    per-value counts (see ``colstats``).

    An all-null code column gets 0; an all-null continuous column gets None.
    With ``where``, only rows where it holds are fitted; ``counts``, if given,
    is filled with the number of ``rows`` and of rows where ``where`` holds.
    """
    continuous, codes = list(continuous), list(codes)
    cols = continuous + codes
    per, rows = column_stats(df, cols, probs=(0.5,), mode=True, where=where)
    if counts is not None:
        kept = per[cols[0]].rows if cols else rows
        counts.update(rows=rows, kept=kept if where is not None else rows)
    stats = [FillStat(c, "median", per[c].quantiles[0] if per[c].quantiles else None, per[c].nulls)
             for c in continuous]
    stats += [FillStat(c, "mode", 0.0 if per[c].mode is None else per[c].mode, per[c].nulls)
              for c in codes]
    return stats


def apply_fill_values(df: DataFrame, stats: list[FillStat]) -> DataFrame:
    """Fill nulls with the fitted values.  A continuous column without any value
    has no median; then every row is removed, as a missing value remains."""
    out = df.withColumns(
        {s.column: F.coalesce(F.col(s.column), F.lit(s.value)) for s in stats if s.value is not None}
    )
    if any(s.value is None for s in stats):
        out = out.filter(F.lit(False))
    return out


def domain_ok(legal: dict) -> Column:
    """True when every coded column holds one of its legal values (null is
    illegal)."""
    cond = F.lit(True)
    for c, values in legal.items():
        cond = cond & F.coalesce(F.col(c).isin(*values), F.lit(False))
    return cond


def filter_domains(df: DataFrame, legal: dict) -> DataFrame:
    return df.filter(domain_ok(legal))


def drop_duplicate_rows(df: DataFrame, columns, id_col: str = ID, keep=()) -> DataFrame:
    """Rows equal in all ``columns`` become one row carrying the smallest
    ``id_col`` (and the ``keep`` columns of that same row).

    A hash aggregate with map-side partial aggregation, so a value combination
    repeated very many times is combined before the shuffle.
    """
    columns = list(columns)
    # Fixed-width buffers (a min and min_by per carried column) keep this a
    # hash aggregate with map-side partial aggregation.
    aggs = [F.min(id_col).alias(id_col)] + [F.min_by(k, id_col).alias(k) for k in keep]
    return df.groupBy(*columns).agg(*aggs).select(id_col, *keep, *columns)
