"""Evaluation of scored rows: confusion counts, metrics, ROC curve and AUC,
threshold choice, costs, leaderboards and model selection.

Every operator takes a predictions DataFrame with ``true_label`` (1 is the
positive class, good credit), ``predicted_label`` and ``probability`` (of class
1), plus group columns (by default ``model``, ``split`` and ``fold``).  A null
group key (the fold of a holdout row) is a group of its own.

The ROC curve and AUC never sort a whole group in one task: distinct scores
are first aggregated, then cut into score ranges whose running totals come
from a small per-range table, so the running sums are computed range by range
in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


GROUP = ("model", "split", "fold")
# Internal stand-in for a null group key, so keys can be joined and windowed.
_NULL_KEY = "\u0000null"


def _keyed(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    """Copy group keys into non-null internal columns ``_k0, _k1, ...``."""
    cols = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(k).cast("string"), F.lit(_NULL_KEY)))
        cols.append(f"_k{i}")
    return df, cols


def confusion_counts(preds: DataFrame, keys=GROUP) -> DataFrame:
    """tn, fp, fn, tp per group; a cell with no rows is 0."""
    t, p = F.col("true_label"), F.col("predicted_label")
    return preds.groupBy(*keys).agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
    )


def _div(a: Column, b: Column, zero=None) -> Column:
    q = F.try_divide(a.cast("double"), b.cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(float(zero)))


def confusion_shares(conf: DataFrame, keys=GROUP) -> DataFrame:
    """All four cells per group with shares of the true class and of all rows."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    cells = F.array(
        F.struct(F.lit(0).alias("true_label"), F.lit(0).alias("predicted_label"), tn.alias("n"), (tn + fp).alias("t")),
        F.struct(F.lit(0).alias("true_label"), F.lit(1).alias("predicted_label"), fp.alias("n"), (tn + fp).alias("t")),
        F.struct(F.lit(1).alias("true_label"), F.lit(0).alias("predicted_label"), fn.alias("n"), (fn + tp).alias("t")),
        F.struct(F.lit(1).alias("true_label"), F.lit(1).alias("predicted_label"), tp.alias("n"), (fn + tp).alias("t")),
    )
    out = conf.select(*keys, n.alias("_all"), F.explode(cells).alias("c")).select(*keys, "_all", "c.*")
    return out.select(
        *keys, "true_label", "predicted_label", "n",
        _div(F.col("n") * 100, F.col("t")).alias("pct_of_true_class"),
        _div(F.col("n") * 100, F.col("_all")).alias("pct_of_all"),
    )


def binary_metrics(conf: DataFrame, keys=GROUP) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1; 0 for a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return conf.select(
        *keys,
        n.alias("n"),
        _div(tp + tn, n, 0).alias("accuracy"),
        _div(tp, tp + fp, 0).alias("precision"),
        _div(tp, tp + fn, 0).alias("recall"),
        _div(2 * tp, 2 * tp + fp + fn, 0).alias("f1"),
    )


def classification_report(conf: DataFrame, keys=GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    support-weighted averages: five rows per group."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1, f1 = _div(tp, tp + fp, 0), _div(tp, tp + fn, 0), _div(2 * tp, 2 * tp + fp + fn, 0)
    p0, r0, f0 = _div(tn, tn + fn, 0), _div(tn, tn + fp, 0), _div(2 * tn, 2 * tn + fn + fp, 0)
    s0, s1 = (tn + fp), (fn + tp)
    acc = _div(tp + tn, n, 0)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _div(p0 * s0 + p1 * s1, n, 0), _div(r0 * s0 + r1 * s1, n, 0),
            _div(f0 * s0 + f1 * s1, n, 0), n),
    )
    return conf.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


def error_rates(conf: DataFrame, keys=GROUP) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return conf.select(
        *keys,
        _div(tn, tn + fp).alias("bad_detection"),
        _div(tp, tp + fn).alias("good_approval"),
        _div(fp, tn + fp).alias("fpr"),
        _div(fn, tp + fn).alias("fnr"),
    )


def misclassification_cost(conf: DataFrame, keys=GROUP, loan: float = 2320.0,
                           loss_share: float = 0.80, profit_share: float = 0.05) -> DataFrame:
    """Money cost: approved bad loans lose ``loss_share`` of the loan, rejected
    good ones lose ``profit_share`` of it as profit."""
    fp, fn = F.col("fp"), F.col("fn")
    cost_fp = fp * F.lit(loan) * F.lit(loss_share)
    cost_fn = fn * F.lit(loan) * F.lit(profit_share)
    return conf.select(*keys, "fp", "fn", cost_fp.alias("cost_fp"), cost_fn.alias("cost_fn"),
                       (cost_fp + cost_fn).alias("total_cost"))


def _score_points(preds: DataFrame, keys, score: str = "probability", ranges: int = 1024):
    """One row per group and distinct score, in descending score order, with
    the positives and negatives at that score and the running totals at or
    above it (``tp``, ``fp``) and the point number.

    Distinct scores are cut into ``ranges`` equal-width score ranges per
    group; running totals of whole ranges come from a small table (groups x
    ranges rows, which adaptive execution broadcasts once its measured size is
    under the broadcast threshold and joins by shuffle otherwise) and the
    running sums inside a
    range are computed in parallel over ranges.
    """
    keyed, kcols = _keyed(preds, keys)
    y = F.col("true_label")
    scores = keyed.groupBy(*kcols, F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    bounds = scores.groupBy(*kcols).agg(F.min("s").alias("_lo"), F.max("s").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    rng = F.when(width > 0, F.least(
        F.floor((F.col("_hi") - F.col("s")) / width * F.lit(ranges)), F.lit(ranges - 1)
    )).otherwise(F.lit(0)).cast("int")
    scores = scores.join(bounds, kcols).select(*kcols, "s", "pos", "neg", rng.alias("_r"))
    per_range = scores.groupBy(*kcols, "_r").agg(
        F.sum("pos").alias("rp"), F.sum("neg").alias("rn"), F.count(F.lit(1)).alias("rd")
    )
    before = Window.partitionBy(*kcols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *kcols, "_r",
        F.coalesce(F.sum("rp").over(before), F.lit(0)).alias("op"),
        F.coalesce(F.sum("rn").over(before), F.lit(0)).alias("on"),
        F.coalesce(F.sum("rd").over(before), F.lit(0)).alias("od"),
    )
    inside = Window.partitionBy(*kcols, "_r").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pts = scores.join(offsets, [*kcols, "_r"]).select(
        *kcols, "s", "pos", "neg",
        (F.col("op") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("on") + F.sum("neg").over(inside)).alias("fp"),
        (F.col("od") + F.row_number().over(inside)).cast("int").alias("point"),
    )
    return pts, kcols


def _restore_keys(df: DataFrame, keys, kcols, source: DataFrame) -> list[Column]:
    types = {f.name: f.dataType for f in source.schema.fields}
    return [F.when(F.col(kc) == F.lit(_NULL_KEY), F.lit(None)).otherwise(F.col(kc))
            .cast(types[k]).alias(k) for k, kc in zip(keys, kcols)]


def _class_totals(pts: DataFrame, kcols) -> DataFrame:
    return pts.groupBy(*kcols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(preds: DataFrame, keys=GROUP) -> DataFrame:
    """Every ROC point per group: point 0 at threshold +Infinity, then one per
    distinct probability in descending order.  tp and fp count rows at or above
    the threshold; tpr and fpr are null when a class is absent."""
    pts, kcols = _score_points(preds, keys)
    totals = _class_totals(pts, kcols)
    zero = totals.select(*kcols, "P", "N", F.lit(0).alias("point"),
                         F.lit(float("inf")).alias("threshold"),
                         F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    body = pts.join(totals, kcols).select(*kcols, "P", "N", "point", F.col("s").alias("threshold"),
                                          "fp", "tp")
    allp = zero.unionByName(body)
    return allp.select(
        *_restore_keys(allp, keys, kcols, preds), "point", "threshold", "fp", "tp",
        _div(F.col("fp"), F.col("N")).alias("fpr"), _div(F.col("tp"), F.col("P")).alias("tpr"),
    )


def roc_auc(preds: DataFrame, keys=GROUP, ranges: int = 1 << 16) -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ordered
    correctly, ties counting one half.  Null without both classes.

    Pairs inside a range of scores are counted range by range, pairs of different
    ranges from the ranges' class counts, so no task holds a group's scores.
    """
    keyed, kcols = _keyed(preds, keys)
    y, pos, neg = F.col("true_label"), F.col("pos"), F.col("neg").cast("double")
    scores = keyed.groupBy(*kcols, F.col("probability").alias("s")).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    scores = scores.withColumn("_r", F.floor(F.col("s") * ranges))
    above = lambda order, *by: F.coalesce(
        F.sum("pos").over(Window.partitionBy(*by).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = scores.select(*kcols, "_r", "pos", "neg", (neg * (above("s", *kcols, "_r") + pos / 2.0)).alias("_u"))
    per_range = inside.groupBy(*kcols, "_r").agg(*(F.sum(c).alias(c) for c in ("pos", "neg", "_u")))
    pairs = per_range.select(*kcols, "pos", "neg", (F.col("_u") + neg * above("_r", *kcols)).alias("_u"))
    agg = pairs.groupBy(*kcols).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("_u").alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*_restore_keys(agg, keys, kcols, preds), "n_pos", "n_neg", auc.alias("auc"))


def youden_threshold(preds: DataFrame, keys=GROUP) -> DataFrame:
    """Point with the largest tpr - fpr per group (exact integer comparison of
    tp*N - fp*P); ties go to the highest threshold.  Groups with both classes.

    The candidates are the ROC points (point 0 at +Infinity included), built
    from the score points and the per-group class totals directly, so the
    curve is computed once and never re-keyed.
    """
    pts, kcols = _score_points(preds, keys)
    totals = _class_totals(pts, kcols).filter((F.col("P") > 0) & (F.col("N") > 0))
    zero = totals.select(*kcols, "P", "N", F.lit(float("inf")).alias("threshold"),
                         F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    body = pts.join(totals, kcols).select(*kcols, "P", "N", F.col("s").alias("threshold"), "fp", "tp")
    cand = zero.unionByName(body)
    big = "decimal(38,0)"
    jnum = F.col("tp").cast(big) * F.col("N").cast(big) - F.col("fp").cast(big) * F.col("P").cast(big)
    best = cand.groupBy(*kcols).agg(
        F.max_by(F.struct("threshold", "tp", "fp", "P", "N"), F.struct(jnum, F.col("threshold"))).alias("b")
    )
    tpr, fpr = _div(F.col("b.tp"), F.col("b.P")), _div(F.col("b.fp"), F.col("b.N"))
    return best.select(*_restore_keys(best, keys, kcols, preds), "b.threshold", tpr.alias("tpr"),
                       fpr.alias("fpr"), (tpr - fpr).alias("j"))


def approx_roc_auc(preds: DataFrame, keys=GROUP, bins: int = 4096,
                   tolerance: float = 0.001) -> DataFrame:
    """AUC from a compact per-group summary, within ``tolerance`` of exact.

    Scores are summarised into ``bins`` equal-width bins per group holding the
    positive and negative counts and the bin's lowest and highest score.  Pairs
    in different bins are ordered exactly; pairs inside a bin are counted as
    ties, which is exact when the bin holds one distinct score.  The largest
    possible error, half the mixed pairs in bins with several distinct scores,
    is computed from the summary; groups whose bound exceeds ``tolerance`` get
    those bins resolved exactly from their rows.
    """
    keyed, kcols = _keyed(preds, keys)
    y, s = F.col("true_label"), F.col("probability")
    bounds = keyed.groupBy(*kcols).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((s - F.col("_lo")) / width * F.lit(bins)),
                                  F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    rows = keyed.join(bounds, kcols).select(*kcols, s.alias("s"), y.alias("y"), b.alias("_b"))
    summary = rows.groupBy(*kcols, "_b").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"),
        F.min("s").alias("smin"), F.max("s").alias("smax"),
    )
    above = Window.partitionBy(*kcols).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    mixed = (F.col("smin") < F.col("smax")) & (F.col("pos") > 0) & (F.col("neg") > 0)
    summ = summary.select(
        *kcols, "_b", "pos", "neg", mixed.alias("mixed"),
        F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above"),
    )
    per = summ.groupBy(*kcols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("_u"),
        F.sum(F.when(F.col("mixed"), F.col("pos").cast("double") * F.col("neg") / 2.0)
              .otherwise(0.0)).alias("_err"),
    )
    per = per.withColumn("_pn", F.col("n_pos").cast("double") * F.col("n_neg"))
    need = per.filter((F.col("_pn") > 0) & (F.col("_err") / F.col("_pn") > tolerance)).select(*kcols)
    refine = summ.filter("mixed").join(need, kcols).select(*kcols, "_b")
    # Exact within-bin correction: pairs inside a mixed bin, (pos > neg) counted
    # 1 and ties 1/2, minus the 1/2 the summary gave every such pair.
    inbin = rows.join(refine, [*kcols, "_b"])
    within = inbin.groupBy(*kcols, "_b", "s").agg(
        F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") == 0).alias("n"))
    w = Window.partitionBy(*kcols, "_b").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    within = within.select(*kcols, "p", "n",
                           F.coalesce(F.sum("p").over(w), F.lit(0)).alias("p_above"))
    corr = within.groupBy(*kcols).agg(
        F.sum(F.col("n").cast("double") * (F.col("p_above") + F.col("p") / 2.0)).alias("_exact"),
        F.sum(F.col("p").cast("double")).alias("_p"),
    )
    # The summary counted each in-bin pair as 1/2: subtract that per bin.
    half = summ.filter("mixed").join(refine, [*kcols, "_b"]).groupBy(*kcols).agg(
        F.sum(F.col("pos").cast("double") * F.col("neg") / 2.0).alias("_half"))
    out = per.join(corr, kcols, "left").join(half, kcols, "left")
    u = F.col("_u") + F.coalesce(F.col("_exact"), F.lit(0.0)) - F.coalesce(F.col("_half"), F.lit(0.0))
    auc = F.when(F.col("_pn") > 0, u / F.col("_pn"))
    return out.select(*_restore_keys(out, keys, kcols, preds), "n_pos", "n_neg", auc.alias("auc"))
