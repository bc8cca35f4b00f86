"""Evaluation of scoring runs and training histories.

Scores are rows ``(score_id, run_id, sha256, scored_at, probability)``.  Metrics
are aggregations by run; partial aggregation keeps a run holding most rows from
overloading one reducer.  ROC areas need running sums in score order, which are
computed per (run, score bucket) and offset by cumulated bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.tables import exact_rank

THRESHOLD = 0.5
CLIP = 1e-15
BUCKET_BITS = 8
PARTIAL_FPR = 0.005


def prediction(prob: str = "probability", threshold: float = THRESHOLD) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return (F.col(prob) > F.lit(threshold)).cast("int")


def predict_labels(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every non-null probability with its class prediction."""
    return (scores.where(F.col("probability").isNotNull())
            .select("score_id", "run_id", "sha256", "probability",
                    prediction(threshold=threshold).alias("prediction")))


def latest_scores(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Latest probability per (run, lower-cased sha256), its verdict and the number of scorings."""
    keyed = scores.withColumn("_key", F.lower("sha256"))
    latest = F.max_by(F.struct("scored_at", "probability"), F.struct("scored_at", "score_id"))
    agg = keyed.groupBy("run_id", "_key").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_scores"))
    return agg.select(
        "run_id", F.col("_key").alias("sha256"), F.col("_l.scored_at").alias("scored_at"),
        F.col("_l.probability").alias("probability"),
        F.when(F.col("_l.probability").isNotNull(), prediction("_l.probability", threshold))
        .alias("verdict"),
        F.col("n_scores").cast("long"))


def scored_set(scores: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(run_id, sha256, probability, label, prediction)``: the latest scoring per (run, sha256).

    Rows with a NULL probability and records without label 0 or 1 are dropped;
    ``labels`` is ``(sha256, label)`` with one row per record.
    """
    latest = F.max_by(F.struct("probability"), F.struct("scored_at", "score_id"))
    last = scores.groupBy("run_id", "sha256").agg(latest.alias("_l")).select(
        "run_id", "sha256", F.col("_l.probability").alias("probability"))
    known = labels.where(F.col("label").isin(0, 1)).select("sha256", "label")
    return (last.where(F.col("probability").isNotNull()).join(known, "sha256")
            .withColumn("prediction", prediction(threshold=threshold)))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(scored: DataFrame, by: str = "run_id") -> DataFrame:
    """Counts and accuracy, precision, recall, F1 of class 1 per group; zero denominators give 0."""
    y, p = F.col("label"), F.col("prediction")
    counts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.select(
        by, *(F.col(c).cast("long") for c in ("n", "tp", "fp", "tn", "fn")),
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def confusion_matrix(scored: DataFrame, by: str = "run_id") -> DataFrame:
    """Four cells per group, present even when empty, with their share of the group's rows."""
    counts = scored.groupBy(by, F.col("label").alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*(F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)))
    grid = scored.select(by).distinct().select(by, F.explode(cells).alias("c")).select(by, "c.*")
    full = grid.join(counts, [by, "actual", "predicted"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy(by))
    return full.select(by, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                       F.col("n").cast("long"), (F.lit(100.0) * F.col("n") / total).alias("pct"))


def log_loss(scored: DataFrame, by: str = "run_id") -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col("label")
    term = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return scored.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss")) \
        .select(by, F.col("n").cast("long"), "loss")


def with_quantile_bucket(df: DataFrame, by: str, value: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``_b``, which grows with ``value`` and cuts the rows of each ``by`` into ``2 ** bits`` parts of near equal size.

    A quantile sketch per group gives the borders, so crowded values get more of them.  Each
    row finds its part by binary search.
    """
    count = 2 ** bits
    shares = [k / count for k in range(1, count)]
    borders = df.groupBy(by).agg(F.percentile_approx(value, shares, 20 * count).alias("_borders"))
    place = F.aggregate(F.array(*(F.lit(2 ** k) for k in reversed(range(bits)))), F.lit(0), lambda at, step: F.when(
        F.get("_borders", at + step - 1) < F.col(value), at + step).otherwise(at))
    return df.join(borders, by).withColumn("_b", place).drop("_borders")


def roc_points(scored: DataFrame, by: str = "run_id") -> DataFrame:
    """ROC vertices per group: one per distinct probability, from high to low.

    Running positive and negative counts are exact: counts per (group, quantile
    bucket) are cumulated in a small table and added to running sums within each
    bucket, so a run holding most rows is spread over many tasks.
    """
    per_score = scored.groupBy(by, "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    with_b = with_quantile_bucket(per_score, by, "probability")
    totals = with_b.groupBy(by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    w_b = Window.partitionBy(by).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(by, "_b", F.coalesce(F.sum("_bp").over(w_b), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(w_b), F.lit(0)).alias("_on"))
    run_tot = totals.groupBy(by).agg(F.sum("_bp").alias("P"), F.sum("_bn").alias("N"))
    w_in = Window.partitionBy(by, "_b").orderBy(F.desc("probability")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    running = with_b.select(by, "_b", "probability",
                            F.sum("pos").over(w_in).alias("_cp"), F.sum("neg").over(w_in).alias("_cn"),
                            "pos", "neg")
    pts = (running.join(offsets, [by, "_b"]).join(run_tot, by)
           .select(by, "probability", "P", "N",
                   (F.col("_op") + F.col("_cp")).alias("tp"), (F.col("_on") + F.col("_cn")).alias("fp"),
                   "pos", "neg"))
    return pts.select(
        by, "probability", "P", "N",
        F.try_divide(F.col("fp") - F.col("neg"), F.col("N")).alias("x0"),
        F.try_divide(F.col("tp") - F.col("pos"), F.col("P")).alias("y0"),
        F.try_divide(F.col("fp"), F.col("N")).alias("x1"),
        F.try_divide(F.col("tp"), F.col("P")).alias("y1"))


def roc_auc(scored: DataFrame, by: str = "run_id", max_fpr: float = PARTIAL_FPR) -> DataFrame:
    """Full ROC area and the standardised partial area up to ``max_fpr``; NULL without both classes.

    Each vertex contributes the trapezoid from the previous vertex, so tied
    scores form one diagonal step.  The partial area interpolates at ``max_fpr``.
    """
    f = float(max_fpr)
    pts = roc_points(scored, by)
    full = (F.col("x1") - F.col("x0")) * (F.col("y0") + F.col("y1")) / 2
    y_at_f = F.col("y0") + (F.col("y1") - F.col("y0")) * (F.lit(f) - F.col("x0")) / (F.col("x1") - F.col("x0"))
    part = (F.when(F.col("x1") <= f, full)
            .when(F.col("x0") < f, (F.lit(f) - F.col("x0")) * (F.col("y0") + y_at_f) / 2)
            .otherwise(F.lit(0.0)))
    agg = pts.groupBy(by).agg(F.sum(full).alias("auc"), F.sum(part).alias("_a"),
                              F.first("P").alias("P"), F.first("N").alias("N"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    pauc = F.lit(0.5) * (1 + (F.col("_a") - f * f / 2) / (f - f * f / 2))
    return agg.select(by, F.when(both, F.col("auc")).alias("auc"), F.when(both, pauc).alias("pauc"))


def compare_runs(metrics: DataFrame, models: DataFrame, by: str = "run_id") -> DataFrame:
    """Leaderboard: recall, then F1, precision and accuracy descending, then run id; rank 1 is best."""
    joined = metrics.join(models, by, "left")
    w = Window.orderBy(F.desc("recall"), F.desc("f1"), F.desc("precision"), F.desc("accuracy"), F.asc(by))
    return joined.select(by, "model", "accuracy", "precision", "recall", "f1",
                         F.row_number().over(w).cast("int").alias("rank"))


def best_epoch(history: DataFrame, metric: str = "test_accuracy", delta: float = 1e-4,
               patience: int = 10, run: str = "run_id") -> DataFrame:
    """Replay early stopping per run: best epoch and accuracy, stop epoch and logged epoch count.

    An epoch becomes best only if its metric beats the last accepted value
    (initially 0) by more than ``delta``; any other epoch, NULL included, is a
    miss, and the run stops when misses reach ``patience``.  A run's epochs are
    bounded by its training schedule, so they are folded in one ordered array.
    """
    rows = history.dropDuplicates([run, "epoch"])
    agg = rows.groupBy(run).agg(
        F.first("model").alias("model"),
        F.array_sort(F.collect_list(F.struct(F.col("epoch").cast("int").alias("e"),
                                             F.col(metric).cast("double").alias("a")))).alias("_h"),
        F.count(F.lit(1)).alias("n_epochs"))
    init = F.struct(F.lit(0.0).alias("acc"), F.lit(0).alias("miss"), F.lit(None).cast("int").alias("best"),
                    F.lit(None).cast("double").alias("best_acc"), F.lit(None).cast("int").alias("stop"))

    def step(s, x):
        done = s["stop"].isNotNull()
        better = F.coalesce(x["a"] > s["acc"] + F.lit(delta), F.lit(False))
        miss = F.when(better, F.lit(0)).otherwise(s["miss"] + 1)
        return F.when(done, s).otherwise(F.struct(
            F.when(better, x["a"]).otherwise(s["acc"]).alias("acc"),
            miss.alias("miss"),
            F.when(better, x["e"]).otherwise(s["best"]).alias("best"),
            F.when(better, x["a"]).otherwise(s["best_acc"]).alias("best_acc"),
            F.when(miss >= patience, x["e"]).otherwise(s["stop"]).alias("stop")))

    folded = agg.withColumn("_s", F.aggregate("_h", init, step))
    return folded.select(
        run, "model", F.col("_s.best").alias("best_epoch"), F.col("_s.best_acc").alias("best_accuracy"),
        F.coalesce(F.col("_s.stop"), F.element_at("_h", -1)["e"]).alias("stop_epoch"),
        F.col("n_epochs").cast("int"))


def operating_thresholds(scored: DataFrame, benign_per_alarm: int = 200) -> DataFrame:
    """Per run the lowest threshold at which at most one in ``benign_per_alarm`` benign records raises an alarm.

    A record raises an alarm above the threshold.  With k alarms allowed, the threshold is
    the benign probability of rank k from the top.  Runs without one of the classes have none.
    """
    sizes = scored.groupBy("run_id").agg(F.count_if(F.col("label") == 0).alias("n_benign"),
                                         F.count_if(F.col("label") == 1).alias("n_malicious"))
    # Buckets follow the probability, so a run of any size is ranked by many tasks.
    ranked = exact_rank(scored.where("label = 0").select("run_id", "sha256", "probability"), ["run_id"],
                        [F.desc("probability"), F.col("sha256")], F.floor((1 - F.col("probability")) * 4096))
    cuts = (ranked.join(sizes.where("n_malicious > 0"), "run_id")
            .where(F.col("rank0") == F.floor(F.col("n_benign") / benign_per_alarm))
            .select("run_id", F.col("probability").alias("threshold")))
    alarms = (scored.join(cuts, "run_id").where(F.col("probability") > F.col("threshold")).groupBy("run_id")
              .agg(F.count_if(F.col("label") == 0).alias("fp"), F.count_if(F.col("label") == 1).alias("tp")))
    fp, tp = (F.when(F.col("threshold").isNotNull(), F.coalesce(c, F.lit(0))) for c in ("fp", "tp"))
    return (sizes.join(cuts, "run_id", "left").join(alarms, "run_id", "left")
            .select("run_id", "n_benign", "n_malicious", "threshold", fp.alias("fp"), tp.alias("tp"),
                    F.try_divide(fp.cast("double"), F.col("n_benign")).alias("fpr"),
                    F.try_divide(tp.cast("double"), F.col("n_malicious")).alias("recall")))


def family_recall(scored: DataFrame, families: DataFrame) -> DataFrame:
    """Detected share of every malware family per run, the worst ranked 1; names that differ by case are one family."""
    found = (scored.where("label = 1").join(families, "sha256")
             .groupBy("run_id", F.lower("avclass").alias("family"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("detected"))
             .withColumn("recall", F.col("detected") / F.col("n")))
    worst = Window.partitionBy("run_id").orderBy("recall", F.desc("n"), "family")
    return found.withColumn("rank", F.row_number().over(worst))
