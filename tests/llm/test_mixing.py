"""Raked weights and the samples drawn with them."""

import pytest
from pyspark.sql import functions as F

from loanlens.llm.mixing import marginals, rake, sample_mixture


def test_raking_meets_all_marginals():
    cells = {("web", "en"): 900.0, ("web", "de"): 300.0, ("books", "en"): 200.0, ("books", "de"): 400.0}
    targets = [{"web": 0.5, "books": 0.5}, {"en": 0.6, "de": 0.4}]
    fitted = rake(cells, targets, total=400)
    for i, target in enumerate(targets):
        assert marginals(fitted, i) == pytest.approx({k: v * 400 for k, v in target.items()}, rel=1e-3)
    assert all(fitted[c] <= cells[c] for c in cells)


def test_sample_follows_targets(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("four words in it").alias("text"),
        F.when(F.col("id") % 3 == 0, "books").when(F.col("id") % 3 == 1, "web").alias("source"), F.lit("x").alias("probability"))
    mixed = sample_mixture(docs, ["source"], share=0.3, targets={"source": {"books": 0.5, "web": 0.25, "(other)": 0.25}})
    assert mixed.count() == 12_000
    got = {r["source"]: r["n"] for r in mixed.filter("sampled").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert got["books"] == pytest.approx(1800, rel=0.1)
    assert got["web"] == pytest.approx(900, rel=0.15) and got[None] == pytest.approx(900, rel=0.15)


def test_odd_rows_have_a_chance(docs):
    rows = sample_mixture(docs([None, "", "a b", "a b"]), ["source", "lang"], share=0.5).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 0, 2, 2]
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert sample_mixture(docs([]), ["source"], share=0.5).count() == 0


@pytest.fixture
def many_sources(spark):
    """100 sources of 30 documents each."""
    return spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("four words in it").alias("text"),
                                     F.format_string("site%02d", F.col("id") % 100).alias("source"), (F.col("id") % 7 % 2).alias("lang"))


def test_every_value_has_its_own_share(many_sources):
    rows = sample_mixture(many_sources, ["source"], share=0.5).select("probability").distinct().collect()
    assert [r["probability"] for r in rows] == pytest.approx([0.5] * len(rows))
    targets = {"source": {f"site{i:02d}": 0.02 if i >= 90 else 0.8 / 90 for i in range(100)}}
    mixed = sample_mixture(many_sources, ["source"], share=0.3, targets=targets)
    chances = {r["source"]: r["probability"] for r in mixed.select("source", "probability").distinct().collect()}
    assert chances == pytest.approx({s: 30 * t for s, t in targets["source"].items()})


def test_many_cells_are_raked_alike(many_sources):
    targets = {"source": {"site00": 0.02, "site01": 0.015, "(other)": 0.965}}
    chances = []
    for cells in (0, 1000):
        mixed = sample_mixture(many_sources, ["source", "lang"], share=0.4, targets=targets, local_cells=cells)
        chances.append({r["doc_id"]: r["probability"] for r in mixed.collect()})
    assert len(chances[0]) == 3_000 and chances[0] == pytest.approx(chances[1])
