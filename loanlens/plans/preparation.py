"""Feature preparation jobs: outlier removal, exact stratified split and
standardization fitted on train (the default recipe), and the second recipe
with a target whitelist, IQR capping, derived features and scaling on all
rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..operators import clean as C
from ..operators import features as FE
from ..operators import labels as L
from ..operators import sampling as S
from ..session import scratch_path, stage
from ..sources.raw import null_na_tokens, read_table
from ..sources.tables import fingerprint, read_version, save_version, write_table
from ..spec import ColumnSpec
from .cleaning import clean_pipeline, cleaned_table, run_cleaning
from .tables import load_raw, load_spec

ID = C.ID
SEED = 42
TEST_SIZE = 0.2


@dataclass
class Prepared:
    """Outputs of a preparation run."""

    path: str
    spec: ColumnSpec
    features: tuple
    outlier_rows: dict  # column -> rows beyond its fences (before removal)

    def scaled(self, spark: SparkSession) -> DataFrame:
        """application_id, split, standardized features, target."""
        return read_table(spark, f"{self.path}/scaled")

    def unscaled(self, spark: SparkSession, split: str | None = None) -> DataFrame:
        """The same rows with their cleaned, unscaled features."""
        df = read_table(spark, f"{self.path}/unscaled")
        return df if split is None else df.filter(F.col("split") == split)

    def scaler(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, f"{self.path}/scaler")


def _scaler_table(spark: SparkSession, s: FE.Standardizer) -> DataFrame:
    rows = [(c, s.means[c], s.scales[c]) for c in s.means]
    return spark.createDataFrame(rows, "column string, mean double, sd double")


def prepare(spark: SparkSession, clean: DataFrame, spec: ColumnSpec, output_path: str,
            test_size: float = TEST_SIZE, seed: int = SEED, k: float = 1.5) -> Prepared:
    """Remove IQR outlier rows, split, fit the scaler on train, write
    ``scaled``, ``unscaled`` (both partitioned by split), ``scaler`` and
    ``outliers``, the rows beyond each column's fences."""
    fences = FE.fit_fences(clean, spec.continuous, k=k)
    outliers = clean.agg(*[F.count_if(FE.outside(f)).alias(f.column) for f in fences]).first().asDict()
    losses = clean.sparkSession.createDataFrame(list(outliers.items()), "column string, rows bigint")
    write_table(losses, f"{output_path}/outliers")
    kept = FE.remove_outliers_iqr(clean, fences)
    split = S.holdout_split(kept, spec.target, test_size, seed, id_col=ID)
    split = split.select(ID, "split", *spec.features, spec.target)
    write_table(split, f"{output_path}/unscaled", partition_by=("split",))
    unscaled = read_table(spark, f"{output_path}/unscaled")
    scaler = FE.fit_standardizer(unscaled.filter(F.col("split") == "train"), spec.features)
    write_table(_scaler_table(spark, scaler), f"{output_path}/scaler")
    scaled = FE.apply_standardizer(unscaled, scaler).select(ID, "split", *spec.features, spec.target)
    write_table(scaled, f"{output_path}/scaled", partition_by=("split",))
    return Prepared(output_path, spec, spec.features, outliers)


def prepare_features_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         clean_path: str | None = None) -> Prepared:
    """Clean the intake (or read a saved cleaned table) and prepare it."""
    output_path = output_path or scratch_path(spark, "prepared")
    spec = load_spec(spark, tables_dir)
    if clean_path is None:
        clean, _ = run_cleaning(spark, load_raw(spark, tables_dir, null_tokens=False), spec,
                                f"{output_path}/clean")
    else:
        clean = read_table(spark, clean_path)
    return prepare(spark, clean, spec, output_path)


def _ordered(df: DataFrame, spec: ColumnSpec, features=None) -> DataFrame:
    features = features or spec.features
    return df.select(ID, "split", *features, spec.target)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier rows removed, seeded stratified 80/20 split, features
    standardized with statistics fitted on train."""
    p = prepare_features_job(spark, tables_dir)
    return _ordered(p.scaled(spark), p.spec)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare_features_job(spark, tables_dir)
    return S.split_summary(p.scaled(spark), p.spec.target, len(p.spec.features))


def random_split(spark: SparkSession, tables_dir: str, test_size: float = TEST_SIZE,
                 seed: int = SEED) -> DataFrame:
    """Unstratified holdout of exactly ceil(test_size * n) cleaned rows."""
    spec = load_spec(spark, tables_dir)
    clean = cleaned_table(spark, tables_dir)
    return S.holdout_split(clean, None, test_size, seed, id_col=ID).select(ID, "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    p = prepare_features_job(spark, tables_dir)
    train = p.unscaled(spark, "train")
    return S.stratified_folds(train, p.spec.target, k, seed, id_col=ID).select(ID, p.spec.target, "fold")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    clean = cleaned_table(spark, tables_dir)
    return S.balanced_weights(clean, spec.target).select(ID, spec.target, "weight")


def encode_labels(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The raw target's text of every application as a code in sorted order.  The
    mapping is saved, so that codes can be turned back into labels."""
    raw_target = load_spec(spark, tables_dir).raw_target
    label = strip_unicode(raw_target)
    cells = load_raw(spark, tables_dir).select(ID, F.when(label != "", label).alias("label"))
    labelled = cells.filter("label is not null").groupBy(ID).agg(F.min("label").alias("label"))
    output_path = output_path or scratch_path(spark, "label-codes")
    write_table(L.fit_labels(labelled, "label"), output_path)
    return L.encode_labels(labelled, "label", read_table(spark, output_path)).select(ID, "label", "code")


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and order-independent content fingerprint of the cleaned rows."""
    spec = load_spec(spark, tables_dir)
    clean = clean_pipeline(load_raw(spark, tables_dir, null_tokens=False), spec).clean
    return fingerprint(clean)


def snapshot_dataset(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save the cleaned rows as version v1 and the prepared rows as v2, once
    each, read both back and report their sizes."""
    root = root or scratch_path(spark, "snapshots")
    p = prepare_features_job(spark, tables_dir)
    clean = read_table(spark, f"{p.path}/clean")
    save_version(clean, root, "v1")
    save_version(_ordered(p.scaled(spark), p.spec), root, "v2")
    out = None
    for v in ("v1", "v2"):
        back = read_version(spark, root, v)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(v).alias("version"), "rows", F.lit(len(back.columns)).alias("columns"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- second recipe

def prepare_winsorized_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                           test_size: float = TEST_SIZE, seed: int = SEED, k: float = 3.0):
    """Whitelist recipe.  Lines with a missing raw target are dropped; the rest
    (invalid targets included) supply the fill values; then the domain filter,
    the target whitelist (1, 0, 1.0, 0.0), deduplication, capping at k IQR,
    three derived features, standardization over all rows, and the split.
    Writes the cleaned table as snapshot v1 and the prepared one as v2."""
    output_path = output_path or scratch_path(spark, "winsorized")
    spec = load_spec(spark, tables_dir)
    raw = load_raw(spark, tables_dir, null_tokens=False)
    raw_t = spec.raw_target
    raw = raw.withColumn(raw_t, null_na_tokens(raw_t)).filter(F.col(raw_t).isNotNull())
    # Parsed once: kept (memory, spilling to disk) between the fitting pass
    # and the staging pass, and released once the stage is written.
    parsed = C.parse_applications(raw.withColumnRenamed(raw_t, "_target_text"),
                                  spec, keep=(ID, "_target_text")).persist(StorageLevel.MEMORY_AND_DISK)
    fills = C.fit_fill_values(parsed, spec.continuous, spec.codes)
    filled = C.apply_fill_values(parsed, fills)
    legal = C.filter_domains(filled, spec.code_legal)
    tgt = spec.target
    checked = C.filter_target_tokens(legal.withColumnRenamed("_target_text", tgt), tgt)
    deduped = C.drop_duplicate_rows(checked, spec.clean_columns, id_col=ID).select(
        ID, *spec.features, tgt)
    deduped = stage(deduped, spark, "winsorized-dedup")
    parsed.unpersist()
    fences = FE.fit_fences(deduped, spec.continuous, k=k)
    capped = FE.winsorize_iqr(deduped, fences)
    v1 = capped.select(ID, *spec.features, tgt)
    root = f"{output_path}/snapshots"
    save_version(v1, root, "v1")
    v1 = read_version(spark, root, "v1")
    features = spec.features + FE.DERIVED
    derived = FE.derive_features(v1)
    scaler = FE.fit_standardizer(derived, features)
    scaled = FE.apply_standardizer(derived, scaler)
    split = S.holdout_split(scaled, tgt, test_size, seed, id_col=ID)
    prepared = split.select(ID, "split", *features, tgt)
    save_version(prepared, root, "v2")
    v2 = read_version(spark, root, "v2")
    write_table(v2, f"{output_path}/splits", partition_by=("split",))
    return read_table(spark, f"{output_path}/splits").select(ID, "split", *features, tgt)


def prepare_winsorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_winsorized_job(spark, tables_dir)
