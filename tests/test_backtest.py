"""Monthly retraining: no month sees its own or later rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loanlens.operators import models as M
from loanlens.operators.backtest import monthly_backtest

MONTHS = [dt.date(2025, m, 1) for m in (1, 2, 4, 5)]


def history(spark, seed=1, last_shift=0.0):
    rng, rows = random.Random(seed), []
    for month in MONTHS:
        for _ in range(150):
            a, b = rng.gauss(0, 1), rng.gauss(5, 3)
            good = int(rng.random() < 1 / (1 + 2.7 ** -(a + 0.2 * (b - 5))))
            rows.append((month, a + (last_shift if month == MONTHS[-1] else 0), b, good))
    return spark.createDataFrame(rows, "month date, a double, b double, credit_risk int")


def by_month(df):
    return {r["month"]: tuple(r)[1:] for r in df.collect()}


def test_each_month_is_scored_by_the_months_before_it(spark):
    rows = history(spark)
    found = by_month(monthly_backtest(rows, ["a", "b"], "credit_risk"))
    assert list(sorted(found)) == MONTHS[1:]
    # The last month against one model that is fitted in the ordinary way.
    last = rows.filter(F.col("month") == MONTHS[-1])
    model = M.fit_pipeline(rows.filter(F.col("month") < MONTHS[-1]), "logistic_regression", ["a", "b"], "credit_risk", {"C": 0.1})
    scored = M.score(model, last, ("credit_risk",)).collect()
    goods, bads = ([r["probability"] for r in scored if r["credit_risk"] == y] for y in (1, 0))
    area = sum((g > b) + (g == b) / 2 for g in goods for b in bads) / len(goods) / len(bads)
    mean = sum(r["probability"] for r in scored) / len(scored)
    assert found[MONTHS[-1]] == pytest.approx((450, 150, len(goods) / 150, mean, area), rel=1e-5)


def test_later_months_leave_earlier_rows_unchanged(spark):
    before, after = (by_month(monthly_backtest(history(spark, last_shift=s), ["a", "b"], "credit_risk")) for s in (0.0, 9.0))
    for month in MONTHS[1:-1]:
        assert before[month] == pytest.approx(after[month], rel=1e-9)
    assert before[MONTHS[-1]][3] != pytest.approx(after[MONTHS[-1]][3], rel=1e-3)


def test_months_without_both_classes(spark):
    rows = [(MONTHS[0], 1.0, 1), (MONTHS[1], 2.0, 0), (MONTHS[2], 3.0, 1), (MONTHS[2], 1.0, 1)]
    table = spark.createDataFrame(rows, "month date, a double, credit_risk int")
    found = by_month(monthly_backtest(table, ["a"], "credit_risk"))
    assert found[MONTHS[1]] == (1, 1, 0.0, None, None)
    assert found[MONTHS[2]][:3] == (2, 2, 1.0) and found[MONTHS[2]][3] is not None and found[MONTHS[2]][4] is None
    assert monthly_backtest(table.limit(1), ["a"], "credit_risk").count() == 0
    assert monthly_backtest(table.limit(0), ["a"], "credit_risk").count() == 0


def test_more_months_need_no_more_passes(spark):
    def jobs(months):
        group = f"backtest of {months}"
        spark.sparkContext.setJobGroup(group, group)
        rows = history(spark).withColumn("month", F.expr(f"add_months(DATE'2024-01-01', CAST(floor(abs(a) * 1000) % {months} AS INT))"))
        assert monthly_backtest(rows, ["a", "b"], "credit_risk").count() == months - 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(12) < 1.5 * jobs(4)
