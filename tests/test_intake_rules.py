"""Headered CSV, rejected applications and label codes, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import labels
from loanlens.operators.reshape import look_up
from loanlens.plans import cleaning, rejections
from loanlens.sources.raw import read_csv
from loanlens.spec import ColumnSpec

SPEC = ColumnSpec(("a", "k", "y"), {"a": "amount", "k": "kind", "y": "good"},
                  {"a": "continuous", "k": "code", "y": "target"}, {"kind": (1.0, 2.0), "good": (0.0, 1.0)})
LINES = [  # id, amount, kind, target
    (1, "10", "1", "1"), (2, " 10.0 ", "1", "1"), (2, " 10.0 ", "1", "1"), (3, "20", "7", "0"), (4, "20", "2", "yes"),
    (5, None, "2", "0"), (6, "30", "\t2", None), (7, "1e1", "01", "1."),
]


def table(spark, lines=LINES):
    return spark.createDataFrame(lines, "application_id long, a string, k string, y string")


def test_every_missing_application_has_a_reason(spark):
    found = {r["application_id"]: tuple(r)[1:] for r in rejections.rejected(spark, table(spark), SPEC).collect()}
    assert found == {2: ("duplicate", None, None, 1), 3: ("domain", "kind", "7", None), 4: ("target", "good", "yes", None),
                     6: ("target", "good", None, None), 7: ("duplicate", None, None, 1)}


def test_a_column_without_values_rejects_all(spark):
    lines = table(spark).withColumn("a", F.lit("?"))
    found = {r["application_id"]: r["step"] for r in rejections.rejected(spark, lines, SPEC).collect()}
    assert found == {i: "target" if i in (4, 6) else "imputation" for i in range(1, 8)}


@pytest.mark.parametrize("order", [("a", "k", "y"), ("y", "note", "k", "a")])
def test_csv_columns_are_found_by_name(spark, tmp_path, order):
    note = 'line one\nsays "two", three'
    text = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    rows = [dict(zip(("a", "k", "y"), line[1:]), note=note) for line in LINES]
    (tmp_path / "in.csv").write_text("\n".join([",".join(order), *(",".join(text(r[c]) for c in order) for r in rows)]) + "\n")
    got = cleaning.clean_csv(spark, str(tmp_path / "in.csv"), SPEC, str(tmp_path / "out"))
    want = cleaning.clean_pipeline(table(spark), SPEC).clean.drop("application_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_csv_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none.csv"))
    (tmp_path / "short.csv").write_text("a,k\n1,2\n")
    with pytest.raises(ValueError, match="no column y"):
        read_csv(spark, str(tmp_path / "short.csv"), SPEC.kept_raw)


def test_label_codes_follow_code_points_and_turn_back(spark):
    texts = ["b", "a", "B", "é", "😀", "ﬁ", "10", "1.0", "1", None, "b", "b"] + [f"x{i:03}" for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, label string")
    mapping = labels.fit_labels(rows, "label").cache()
    codes = {r["label"]: r["code"] for r in mapping.collect()}
    assert codes == {t: i for i, t in enumerate(sorted(set(filter(None, texts))))}
    back = labels.decode_labels(labels.encode_labels(rows, "label", mapping).drop("label"), mapping)
    assert {(r["id"], r["label"]) for r in back.collect()} == {(i, t) for i, t in enumerate(texts) if t}


def test_common_and_rare_keys_are_looked_up_alike(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
    counts = rows.groupBy("k").agg(F.count("id").alias("n"), F.max("id").alias("top"))
    assert look_up(rows, counts, ["k"], "n").agg(F.count("id"), F.countDistinct("id")).first() == (5000, 5000)
