"""The cleaning job: raw intake lines to a typed, imputed, validated and
deduplicated table of 20 features and the binary target.

Order of steps (imputation comes before the domain filter and deduplication,
so illegal codes and repeated lines count towards the fill values):

1. read raw lines (every data column as text, NA tokens nulled)
2. rename, drop junk, trim, parse; keep lines whose target is 0 or 1
3. fill nulls: median for continuous features, mode for codes
4. keep lines whose codes are all legal
5. lines equal in all clean columns become one row with the smallest id
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..session import scratch_path
from ..sources.raw import read_csv, read_table
from ..sources.tables import write_table
from ..spec import ColumnSpec
from .tables import load_raw, load_spec

ID = C.ID


@dataclass
class Cleaning:
    """The intermediate frames of one cleaning run (all lazy)."""

    spec: ColumnSpec
    parsed: DataFrame  # every line, parsed, target not yet checked
    checked: DataFrame  # lines whose target is 0 or 1, target as int
    fills: list  # FillStat per feature, fitted on ``checked``
    filled: DataFrame
    legal: DataFrame  # after the domain filter
    clean: DataFrame  # deduplicated output
    keep: tuple = field(default=())
    line_counts: tuple = (0, 0)  # lines read, lines with a valid target

    def release(self) -> None:
        """Drop the persisted parsed lines, if any."""
        if self.parsed.storageLevel.useMemory or self.parsed.storageLevel.useDisk:
            self.parsed.unpersist()


def clean_pipeline(raw: DataFrame, spec: ColumnSpec, keep=(), persist: bool = False) -> Cleaning:
    """Build the cleaning plan.  Runs one aggregate job to fit the fill values.

    ``keep`` names extra raw columns carried through to the output, taken from
    the line whose id survives deduplication.  ``persist`` keeps the parsed
    lines with a valid target (memory, spilling to disk) between the fitting
    pass and the output pass, so each raw cell is parsed once; call
    ``Cleaning.release`` when the output has been written.
    """
    keep = tuple(keep)
    parsed = C.parse_applications(raw, spec, keep=(ID,) + keep)
    if persist:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    counts: dict = {}
    fills = C.fit_fill_values(parsed, spec.continuous, spec.codes,
                              where=C.is_binary(spec.target), counts=counts)
    checked = C.filter_binary_target(parsed, spec.target)
    filled = C.apply_fill_values(checked, fills)
    legal = C.filter_domains(filled, spec.code_legal)
    deduped = C.drop_duplicate_rows(legal, spec.clean_columns, id_col=ID, keep=keep)
    clean = deduped.select(ID, *keep, *spec.features, spec.target)
    return Cleaning(spec, parsed, checked, fills, filled, legal, clean, keep,
                    (counts["rows"], counts["kept"]))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned rows of the intake in ``tables_dir``, written once under
    the shared root by the cleaning job and read back."""
    raw = load_raw(spark, tables_dir, null_tokens=False)
    return run_cleaning(spark, raw, load_spec(spark, tables_dir), scratch_path(spark, "clean"))[0]


cleaned_table = cleaned


STEP_NAMES = ("read", "target check", "imputation", "domain filter", "deduplication")


def step_counts(run: Cleaning) -> list[tuple[str, int, int]]:
    """Rows entering and leaving each cleaning step.  Lines read and lines
    with a valid target come from the fitting pass; one aggregate over the
    (persisted) checked lines counts those with legal codes after filling,
    and the written output gives the final count."""
    spec = run.spec
    lines, checked = run.line_counts
    fills_ok = all(s.value is not None for s in run.fills)
    after_fill = checked if fills_ok else 0
    after_domain = run.legal.count() if fills_ok else 0
    final = run.clean.count() if after_domain else 0
    counts = [lines, checked, after_fill, after_domain, final]
    steps = [(STEP_NAMES[0], lines, lines)]
    for i in range(1, 5):
        steps.append((STEP_NAMES[i], counts[i - 1], counts[i]))
    return steps


def run_cleaning(
    spark: SparkSession, raw: DataFrame, spec: ColumnSpec, output_path: str,
    record_steps: bool = False,
) -> tuple[DataFrame, list[tuple[str, int, int]] | None]:
    """Clean ``raw`` and write the result to ``output_path`` as Parquet,
    replacing an earlier table there.  Returns the written table and, when
    ``record_steps`` is set, ``(step, rows_before, rows_after)`` per step
    (one extra aggregate pass over the raw lines), which it also writes to
    ``<output_path>_steps``."""
    run = clean_pipeline(raw, spec, persist=True)
    try:
        run.clean.write.mode("overwrite").parquet(output_path)
        written = read_table(spark, output_path)
        steps = None
        if record_steps:
            run.clean = written
            steps = step_counts(run)
            losses = spark.createDataFrame(steps, "step string, rows_before bigint, rows_after bigint")
            write_table(losses, f"{output_path}_steps")
    finally:
        run.release()
    return written, steps


def clean_applications_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> tuple[DataFrame, list]:
    """Run the cleaning job on a tables folder; write under ``output_path``
    (default: a fresh folder under the shared root) and count each step."""
    output_path = output_path or scratch_path(spark, "clean")
    raw = load_raw(spark, tables_dir, null_tokens=False)
    return run_cleaning(spark, raw, load_spec(spark, tables_dir), output_path, record_steps=True)


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned application table: one row per surviving application_id."""
    return clean_applications_job(spark, tables_dir)[0]


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering and leaving each cleaning step, and the total change."""
    _, steps = clean_applications_job(spark, tables_dir)
    rows = [(i + 1, s, b, a) for i, (s, b, a) in enumerate(steps)]
    rows.append((6, "total", steps[0][1], steps[-1][2]))
    df = spark.createDataFrame(rows, "step_no int, step string, rows_before bigint, rows_after bigint")
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
        removed * 100.0 / F.col("rows_before")
    )
    return df.select("step_no", "step", "rows_before", "rows_after",
                     removed.alias("removed"), pct.alias("removed_pct"))


def read_raw_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw intake lines, every data column as text, missing-value tokens
    turned into nulls; repeats and padding kept."""
    return load_raw(spark, tables_dir, null_tokens=True)


def clean_csv(spark: SparkSession, csv_path: str, spec: ColumnSpec, output_path: str) -> DataFrame:
    """Clean applications that come as a CSV with a header and no key, in any column order.

    One row for each distinct combination of the clean columns; also written to
    ``output_path`` as CSV with a header, replacing an earlier table there.
    """
    raw = read_csv(spark, csv_path, spec.kept_raw).withColumn(ID, F.lit(0))
    run = clean_pipeline(raw, spec, persist=True)
    try:
        write_table(run.clean.drop(ID), output_path, "csv")
    finally:
        run.release()
    return spark.read.schema(run.clean.drop(ID).schema).csv(output_path, header=True)


# ------------------------------------------------------------------ SQL statements
# The cleaning rules restated as one DuckDB statement over ``loan_applications``,
# used to test the Spark job on the credit column set.

# Raw name, clean name and legal codes (None for continuous) of the credit intake.
CREDIT_COLUMNS = (
    ("laufkont", "checking_account", (1, 2, 3, 4)),
    ("laufzeit", "duration", None),
    ("moral", "credit_history", (0, 1, 2, 3, 4)),
    ("verw", "purpose", (0, 1, 2, 3, 4, 5, 6, 8, 9, 10)),
    ("hoehe", "amount", None),
    ("sparkont", "savings_account", (1, 2, 3, 4, 5)),
    ("beszeit", "employment_duration", (1, 2, 3, 4, 5)),
    ("rate", "installment_rate", None),
    ("famges", "personal_status", (1, 2, 3, 4)),
    ("buerge", "other_debtors", (1, 2, 3)),
    ("wohnzeit", "residence_duration", None),
    ("verm", "property", (1, 2, 3, 4)),
    ("alter", "age", None),
    ("weitkred", "other_installment_plans", (1, 2, 3)),
    ("wohn", "housing", (1, 2, 3)),
    ("bishkred", "existing_credits", None),
    ("beruf", "job", (1, 2, 3, 4)),
    ("pers", "dependents", (1, 2)),
    ("telef", "telephone", (1, 2)),
    ("gastarb", "foreign_worker", (1, 2)),
)
_WS = r"[\s\x{0B}\x{85}\pZ]"
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def sql_parse(col: str) -> str:
    """DuckDB text of the number rule applied to one raw column."""
    v = f"TRY_CAST(NULLIF(regexp_extract(\"{col}\", '^{_WS}*({_NUM}){_WS}*$', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isinf({v}) THEN NULL ELSE {v} END)"


def _clean_ctes() -> str:
    feats = [c for _, c, _ in CREDIT_COLUMNS]
    parsed = ",\n    ".join(f"{sql_parse(r)} AS {c}" for r, c, _ in CREDIT_COLUMNS)
    cont = [c for _, c, v in CREDIT_COLUMNS if v is None]
    codes = [(c, v) for _, c, v in CREDIT_COLUMNS if v is not None]
    fill_exprs = [f"(SELECT quantile_cont({c}, 0.5) FROM checked) AS {c}" for c in cont]
    fill_exprs += [
        f"(SELECT {c} FROM checked WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}" for c, _ in codes
    ]
    filled = ",\n    ".join(
        f"coalesce(k.{c}, f.{c}{', 0' if c not in cont else ''}) AS {c}" for c in feats)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cont)
    legal = " AND ".join(f"coalesce({c} IN ({', '.join(str(x) for x in v)}), false)" for c, v in codes)
    cols = ", ".join(feats + ["credit_risk"])
    return f"""parsed AS (
  SELECT application_id, branch_id, received_at,
    {parsed},
    {sql_parse('kredit')} AS credit_risk
  FROM loan_applications
),
checked AS (SELECT * FROM parsed WHERE credit_risk IN (0, 1)),
fills AS (SELECT {', '.join(fill_exprs)}),
filled AS (
  SELECT k.application_id, k.branch_id,
    {filled},
    CAST(k.credit_risk AS INTEGER) AS credit_risk
  FROM checked k, fills f
),
imputed AS (SELECT * FROM filled WHERE {not_null}),
legal AS (SELECT * FROM imputed WHERE {legal}),
clean AS (
  SELECT min(application_id) AS application_id, {cols}
  FROM legal GROUP BY {cols}
)"""


CLEAN_CTES = _clean_ctes()

CLEAN_APPLICATIONS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean"

CLEANING_SUMMARY_SQL = f"""WITH {CLEAN_CTES},
n AS (SELECT (SELECT count(*) FROM parsed) AS r, (SELECT count(*) FROM checked) AS c,
             (SELECT count(*) FROM imputed) AS i, (SELECT count(*) FROM legal) AS l,
             (SELECT count(*) FROM clean) AS d),
s AS (
  SELECT 1 AS step_no, 'read' AS step, r AS rows_before, r AS rows_after FROM n
  UNION ALL SELECT 2, 'target check', r, c FROM n
  UNION ALL SELECT 3, 'imputation', c, i FROM n
  UNION ALL SELECT 4, 'domain filter', i, l FROM n
  UNION ALL SELECT 5, 'deduplication', l, d FROM n
  UNION ALL SELECT 6, 'total', r, d FROM n
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_before AS BIGINT) AS rows_before,
  CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_before - rows_after AS BIGINT) AS removed,
  CASE WHEN rows_before = 0 THEN 0.0 ELSE 100.0 * (rows_before - rows_after) / rows_before END
    AS removed_pct
FROM s"""
