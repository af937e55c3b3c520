"""Reading the raw application intake.

Every data column is read as text through a declared schema (no inference), and
cells that are exactly a missing-value token become null.  Padding is kept:
trimming is a cleaning step, not a read step.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Missing-value tokens recognised on read; a cell must equal one of them
# exactly (case and spaces included).  These are the tokens a pandas CSV read
# treats as missing by default, plus the empty string.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Raw data columns of the intake, in file order: 20 features, the target and a
# junk column.
RAW_DATA_COLUMNS = (
    "laufkont", "laufzeit", "moral", "verw", "hoehe", "sparkont", "beszeit",
    "rate", "famges", "buerge", "wohnzeit", "verm", "alter", "weitkred", "wohn",
    "bishkred", "beruf", "pers", "telef", "gastarb", "kredit", "mixed_type_col",
)

META_FIELDS = (
    T.StructField("application_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
)

RAW_SCHEMA = T.StructType(
    list(META_FIELDS) + [T.StructField(c, T.StringType()) for c in RAW_DATA_COLUMNS]
)


def null_na_tokens(c: Column | str, tokens=NA_TOKENS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def _failure(exc: AnalysisException, path: str) -> Exception:
    if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
        return FileNotFoundError(f"input not found: {path}")
    return ValueError(f"cannot read {path}: {exc}")


def read_csv(spark: SparkSession, path: str, columns=()) -> DataFrame:
    """A CSV file, or a folder of files with equal headers, as text columns named by the header.

    Cells keep their padding; quoted ones may hold commas, doubled quotes and line
    breaks, so a file is read by one task: deliver large tables as many files.  A header
    without one of ``columns``, or files whose headers differ, raise an error.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="\u0000", emptyValue="",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    try:
        header = reader.csv(path).columns
    except AnalysisException as exc:
        raise _failure(exc, path) from exc
    missing = sorted(set(columns) - set(header))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema.names).select(*(F.col(f.name).cast(f.dataType) for f in schema))
    if fmt != "parquet":
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise _failure(exc, path) from exc


def read_raw_applications(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    data_columns=RAW_DATA_COLUMNS,
    tokens=NA_TOKENS,
) -> DataFrame:
    """Raw intake lines, repeats kept, data cells as text with NA tokens nulled.

    Raises ``FileNotFoundError`` when ``path`` does not exist.
    """
    schema = T.StructType(
        list(META_FIELDS) + [T.StructField(c, T.StringType()) for c in data_columns]
    )
    df = _read(spark, path, fmt, schema)
    if not tokens:
        return df
    return df.withColumns({c: null_na_tokens(c, tokens) for c in data_columns})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a missing path raises ``FileNotFoundError``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise
