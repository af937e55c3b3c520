"""Would monthly retraining have held up: models of all earlier months, judged on the next."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from . import linear
from .evaluate import roc_auc


def monthly_backtest(rows: DataFrame, features, label: str, c: float = 0.1) -> DataFrame:
    """For every ``month`` of ``rows`` but the first: how a logistic regression fitted on
    all earlier months scores it.

    Means, deviations and coefficients come from the fitted rows only.  The models of all
    months are fitted together, in a few passes over ``rows``.  Probability and AUC
    are null where the fitted rows lack a class, the AUC also where the month does.
    """
    spark, features = rows.sparkSession, list(features)
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("good"))
    months = sorted(tuple(r) for r in months.collect())
    history, n, good = [], 0, 0
    for month, size, goods in months:
        history.append((month, n, size, goods / size, 0 < good < n))  # calendar months, so few
        n, good = n + size, good + goods

    board = spark.createDataFrame([h[:4] for h in history[1:]], "month date, n_train bigint, n_test bigint, good_rate double")
    judged = [i for i, h in enumerate(history) if h[4]]
    if not judged:
        return board.select("*", *(F.lit(None).cast("double").alias(m) for m in ("mean_probability", "auc")))
    calendar = F.array(*(F.lit(h[0]) for h in history))
    placed = rows.withColumn("_part", (F.array_position(calendar, F.col("month")) - 1).cast("int"))
    earlier = np.tri(len(history), k=-1, dtype=bool)
    scalings = linear.fit_scalings(placed, features, "_part", earlier)
    fitted = linear.fit_groups(placed, features, label, "_part", earlier, scalings, [(c, False)])
    scored = linear.judged(placed.filter(F.col("_part").isin(judged)), features, label, "_part", scalings, fitted)
    scored = stage(scored.select(F.get(calendar, F.col("part")).alias("month"), "true_label", "probability"), spark, "backtest-scores")
    means = scored.groupBy("month").agg(F.avg("probability").alias("mean_probability"))
    areas = roc_auc(scored, ("month",)).select("month", "auc")
    return board.join(means, "month", "left").join(areas, "month", "left")
