"""Why applications are missing from the cleaned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..operators.reshape import look_up
from ..session import scratch_path, stage
from ..sources.raw import read_table
from ..sources.tables import write_table
from ..spec import ColumnSpec
from .cleaning import clean_pipeline
from .tables import load_raw, load_spec

ID = C.ID
CELLS = "_cells"  # a line's cells as delivered


def _reason(step: str, column: str | None, spec: ColumnSpec) -> Column:
    raw = next((r for r, c in spec.clean_names.items() if c == column), None)
    cell = F.col(CELLS)[raw] if raw else F.lit(None).cast("string")
    return F.struct(F.lit(step).alias("step"), F.lit(column).cast("string").alias("column"), cell.alias("raw_value"))


def rejected(spark: SparkSession, raw: DataFrame, spec: ColumnSpec) -> DataFrame:
    """One row for each application that cleaning removes: the ``step`` that does it, the
    ``column`` at fault with its ``raw_value`` as delivered, or for a duplicate the
    ``kept_application_id`` of the equal row that stays."""
    present = [r for r in spec.kept_raw if r in raw.columns]
    run = clean_pipeline(raw.withColumn(CELLS, F.struct(*present)), spec, keep=(CELLS,))
    empty = [s.column for s in run.fills if s.value is None]
    columns = [ID, CELLS, *spec.clean_columns]
    filled = C.apply_fill_values(run.parsed, [s for s in run.fills if s.value is not None]).select(*columns)

    reason = F.when(~C.is_binary(spec.target), _reason("target", spec.target, spec))
    if empty:
        reason = reason.otherwise(_reason("imputation", empty[0], spec))
    for column in spec.codes:
        if column in spec.code_legal and not empty:
            reason = reason.when(~C.domain_ok({column: spec.code_legal[column]}), _reason("domain", column, spec))
    judged = stage(filled.withColumn("reason", reason).drop(CELLS), spark, "judged-lines")

    legal = judged.filter("reason is null")
    groups = stage(legal.groupBy(*spec.clean_columns).agg(F.min(ID).alias("kept_application_id"), F.count(F.lit(1)).alias("n")), spark, "equal-lines")
    twice = look_up(legal.select(ID, *spec.clean_columns), groups.filter("n > 1"), spec.clean_columns, "n")
    duplicates = twice.filter(F.col(ID) != F.col("kept_application_id")).select(
        ID, F.lit("duplicate").alias("step"), F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("string").alias("raw_value"), "kept_application_id")
    others = judged.filter("reason is not null").select(ID, "reason.*")
    return others.unionByName(duplicates, allowMissingColumns=True).dropDuplicates([ID])


def rejected_applications(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The quarantine table of the cleaning job, written and read back."""
    output_path = output_path or scratch_path(spark, "rejected")
    write_table(rejected(spark, load_raw(spark, tables_dir, null_tokens=False), load_spec(spark, tables_dir)), output_path)
    return read_table(spark, output_path)
