"""Jobs over scoring runs (``scan_scores``), training histories (``epoch_log``) and process telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.operators import detection, metrics, tables
from featurelake.plans.vectors import records
from featurelake.session import read_table

# Reference SQL (DuckDB): class predictions at threshold 0.5.
PREDICT_LABELS_SQL = """
SELECT score_id, run_id, sha256, probability, (probability > 0.5)::INT AS prediction
FROM scan_scores WHERE probability IS NOT NULL
"""

# Reference SQL (DuckDB): latest scoring per run and lower-cased record key.
LATEST_SCORES_SQL = """
SELECT run_id, lower(sha256) AS sha256,
       arg_max_null(scored_at, (scored_at, score_id)) AS scored_at,
       arg_max_null(probability, (scored_at, score_id)) AS probability,
       CASE WHEN arg_max_null(probability, (scored_at, score_id)) IS NULL THEN NULL
            ELSE (arg_max_null(probability, (scored_at, score_id)) > 0.5)::INT END AS verdict,
       count(*)::BIGINT AS n_scores
FROM scan_scores GROUP BY run_id, lower(sha256)
"""

_SCORED = """
WITH last AS (
  SELECT run_id, sha256, arg_max_null(probability, (scored_at, score_id)) AS probability
  FROM scan_scores GROUP BY run_id, sha256),
lab AS (SELECT sha256, any_value(label) AS label FROM pe_records GROUP BY sha256 HAVING label IN (0, 1)),
scored AS (SELECT l.run_id, l.sha256, l.probability, lab.label, (l.probability > 0.5)::INT AS prediction
           FROM last l JOIN lab USING (sha256) WHERE l.probability IS NOT NULL)
"""

# Reference SQL (DuckDB): counts and class-1 metrics per run.
BINARY_METRICS_SQL = _SCORED + """,
c AS (SELECT run_id, count(*) AS n,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM scored GROUP BY run_id),
m AS (SELECT *, coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT run_id, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM m
"""

# Reference SQL (DuckDB): the four confusion cells per run.
CONFUSION_MATRIX_SQL = _SCORED + """,
runs AS (SELECT DISTINCT run_id FROM scored),
grid AS (SELECT run_id, a.actual, p.predicted FROM runs,
         (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
c AS (SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n FROM scored GROUP BY ALL)
SELECT g.run_id, g.actual::INT AS actual, g.predicted::INT AS predicted, coalesce(c.n, 0)::BIGINT AS n,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.run_id) AS pct
FROM grid g LEFT JOIN c USING (run_id, actual, predicted)
"""

# Reference SQL (DuckDB): mean clipped cross-entropy per run.
LOG_LOSS_SQL = _SCORED + """
SELECT run_id, count(*)::BIGINT AS n,
       avg(-(label * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS loss
FROM scored GROUP BY run_id
"""

# Reference SQL (DuckDB): full and partial ROC area per run, by trapezoids over distinct scores.
ROC_AUC_SQL = _SCORED + """,
per AS (SELECT run_id, probability, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY run_id, probability),
cum AS (SELECT run_id, probability, pos, neg,
               sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
        FROM per WINDOW w AS (PARTITION BY run_id ORDER BY probability DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
seg AS (SELECT run_id, P, N, (fp - neg) / N AS x0, (tp - pos) / P AS y0, fp / N AS x1, tp / P AS y1
        FROM cum WHERE P > 0 AND N > 0),
area AS (SELECT run_id,
                sum((x1 - x0) * (y0 + y1) / 2) AS auc,
                sum(CASE WHEN x1 <= 0.005 THEN (x1 - x0) * (y0 + y1) / 2
                         WHEN x0 < 0.005 THEN (0.005 - x0) * (y0 + (y0 + (y1 - y0) * (0.005 - x0) / (x1 - x0))) / 2
                         ELSE 0 END) AS a
         FROM seg GROUP BY run_id)
SELECT r.run_id, area.auc,
       0.5 * (1 + (area.a - 0.005 * 0.005 / 2) / (0.005 - 0.005 * 0.005 / 2)) AS pauc
FROM (SELECT DISTINCT run_id FROM scored) r LEFT JOIN area USING (run_id)
"""

# Reference SQL (DuckDB): the detection rules, one row per distinct event.
EXCLUDE_SYSTEM_PROCESSES_SQL = """
SELECT event_id,
       exe IS NULL OR exe = '' OR coalesce(starts_with(lower(exe), 'c:\\windows'), false)
       OR coalesce(lower(username) IN ('nt authority\\system', 'system', 'local system',
                                       'nt authority\\localsystem'), false)
       OR coalesce(lower(name) IN ('svchost.exe', 'lsass.exe', 'wininit.exe', 'services.exe', 'csrss.exe'),
                   false) AS is_system
FROM (SELECT DISTINCT ON (event_id) * FROM proc_snapshots)
"""

KEYWORD_RULE_HITS_SQL = """
SELECT event_id,
       coalesce(regexp_matches(lower(name), 'dll32|hook|keylog|logger|kbd|spy'), false)
       OR coalesce(regexp_matches(lower(cmdline), 'dll32|hook|keylog|logger|kbd|spy'), false) AS hit
FROM (SELECT DISTINCT ON (event_id) * FROM proc_snapshots)
"""

BEHAVIOR_RULE_HITS_SQL = """
SELECT event_id, coalesce(cpu_percent < 1.0 AND write_bytes > 2000000, false) AS hit
FROM (SELECT DISTINCT ON (event_id) * FROM proc_snapshots)
"""


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_scores")


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("sha256", tables.label_or_unknown().alias("label"))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_set(scores(spark, data_dir), record_labels(spark, data_dir))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class prediction of every logged probability."""
    return metrics.predict_labels(scores(spark, data_dir))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest probability and verdict per run and record after rescoring."""
    return metrics.latest_scores(scores(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the malicious class per run."""
    return metrics.binary_metrics(scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-cell confusion matrix per run."""
    return metrics.confusion_matrix(scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full and standardised partial ROC area per run."""
    return metrics.roc_auc(scored(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy per run."""
    return metrics.log_loss(scored(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of runs, recall first."""
    models = read_table(spark, data_dir, "epoch_log").groupBy("run_id").agg(F.first("model").alias("model"))
    return metrics.compare_runs(binary_metrics(spark, data_dir), models)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stopping replay of every logged training run."""
    return metrics.best_epoch(read_table(spark, data_dir, "epoch_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.distinct_events(read_table(spark, data_dir, "proc_snapshots"))


def verdicts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Verdicts ``(sha256, verdict)`` of one run: by default the run with the most scorings."""
    s = scores(spark, data_dir)
    chosen = run if run is not None else detection.default_run(s)
    return metrics.latest_scores(s.where(F.col("run_id") == F.lit(chosen))).select("sha256", "verdict")


def exclude_system_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each observation belongs to the operating system or lacks a path."""
    return events(spark, data_dir).select("event_id", detection.is_system().alias("is_system"))


def keyword_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each observation's name or command line holds a suspicious keyword."""
    return events(spark, data_dir).select("event_id", detection.keyword_hit().alias("hit"))


def behavior_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each observation has low CPU but many bytes written."""
    return events(spark, data_dir).select("event_id", detection.behavior_hit().alias("hit"))


def model_rule_hits(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Whether each observation's executable was classed malicious by the chosen run."""
    out = detection.model_hit(events(spark, data_dir).select("event_id", "sha256"),
                              verdicts(spark, data_dir, run))
    return out.select("event_id", F.col("model_hit").alias("hit"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-system observations that pass the 600 s cooldown per host and executable."""
    cand = (user_events(spark, data_dir).withColumn("exe_key", detection.exe_key())
            .select("event_id", "host", "exe_key", "ts"))
    return detection.alert_cooldown(cand)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations outside the operating system.  Copies are equal, so system rows go before copies are dropped."""
    return detection.distinct_events(read_table(spark, data_dir, "proc_snapshots").where(~detection.is_system()))


def detect_alerts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Rule alerts on non-system processes sharing one cooldown per host and executable."""
    cand = detection.rule_candidates(user_events(spark, data_dir), verdicts(spark, data_dir, run))
    return detection.alert_cooldown(cand).select(*detection.alert_columns())


def executable_inventory(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """How far every executable has spread over the fleet, since when, and the model's verdict if there is one."""
    seen = (user_events(spark, data_dir).where("sha256 <> ''").groupBy(F.lower("sha256").alias("sha256"), "host")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
            .groupBy("sha256").agg(F.sum("n").alias("n_observations"), F.count(F.lit(1)).alias("n_hosts"),
                                   F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    return seen.join(verdicts(spark, data_dir, run), "sha256", "left")


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm threshold per run that detects most while at most 0.5 percent of benign records raise an alarm."""
    return metrics.operating_thresholds(scored(spark, data_dir))


def family_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which malware families each run misses, worst first."""
    return metrics.family_recall(scored(spark, data_dir), records(spark, data_dir).select("sha256", "avclass"))


def trace_malware_spread(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """On which hosts each condemned executable ran, in what order, and how often before the verdict existed."""
    s = scores(spark, data_dir)
    chosen = run if run is not None else detection.default_run(s)
    since = (s.where((F.col("run_id") == F.lit(chosen)) & (F.col("probability") > metrics.THRESHOLD))
             .groupBy(F.lower("sha256").alias("sha256")).agg(F.min("scored_at").alias("condemned_at")))
    condemned = verdicts(spark, data_dir, chosen).where("verdict = 1").select("sha256").join(since, "sha256")
    seen = user_events(spark, data_dir).where("sha256 <> ''").select(F.lower("sha256").alias("sha256"), "host", "ts")
    on_host = seen.join(condemned, "sha256").groupBy("sha256", "host", "condemned_at").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n_observations"),
        F.count_if(F.col("ts") < F.col("condemned_at")).alias("n_before"))
    order = Window.partitionBy("sha256").orderBy("first_seen", "host")
    return on_host.select("sha256", "host", F.row_number().over(order).alias("arrival"), "first_seen", "last_seen",
                          "n_observations", "condemned_at", "n_before")


def evaluate_detection_rules(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """What the model, keyword and behaviour rules catch, miss and accuse wrongly among executables of known label."""
    labels = (tables.labelled_only(records(spark, data_dir)).groupBy(F.lower("sha256").alias("sha256"))
              .agg(F.max("label").alias("label")))
    seen = (user_events(spark, data_dir).groupBy(F.lower("sha256").alias("sha256"))
            .agg(F.max(detection.keyword_hit()).alias("keyword"), F.max(detection.behavior_hit()).alias("behavior")))
    judged = (seen.join(labels, "sha256").join(verdicts(spark, data_dir, run), "sha256", "left")
              .withColumn("model", F.coalesce(F.col("verdict") == 1, F.lit(False)))
              .withColumn("any", F.col("model") | F.col("keyword") | F.col("behavior")))
    rules = ("model", "keyword", "behavior", "any")
    counts = judged.agg(*(F.count_if((F.col("label") == label) & (F.col(rule) == hit)).alias(f"{cell}_{rule}")
                          for rule in rules for cell, label, hit in (("tp", 1, True), ("fp", 0, True), ("fn", 1, False), ("tn", 0, False))))
    rows = counts.select(F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), *(F.col(f"{cell}_{rule}").alias(cell)
                                                                                  for cell in ("tp", "fp", "fn", "tn"))) for rule in rules))))
    return rows.withColumns({name: F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col(other)), F.lit(0.0))
                             for name, other in (("precision", "fp"), ("recall", "fn"))})
