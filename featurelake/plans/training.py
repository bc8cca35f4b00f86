"""Training jobs: boosted trees, forests and networks with early stopping, their comparison, and scoring files.

Input is the stored cleaned matrix of the labelled corpus, split 80/20 per class.  Every job
saves its best model with the steps that prepare raw vectors for it.  The reloaded model
then scores the test records, and must agree with the training history.  History, confusion
matrix and column importance are written next to it.

The defaults are schedules for a small corpus.  ``FULL_SCHEDULES`` holds those for one of
hundreds of thousands of records: ``grow_boosted_model(spark, folder, **FULL_SCHEDULES["deep"])``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import cleaning, content, detection, metrics, tables, training, trees, vectors
from featurelake.plans.corpus import labelled_vectors, time_folds, write_clean_groups
from featurelake.plans.scoring import user_events
from featurelake.plans.vectors import record_vectors
from featurelake.session import new_work_dir, read_table
from featurelake.sources import stores

FULL_SCHEDULES = {
    "deep": {"preset": "deep", "trees_per_epoch": 500, "max_epochs": 50, "patience": 10},
    "medium": {"preset": "medium", "trees_per_epoch": 100, "max_epochs": 60, "patience": 10},
    "shallow": {"max_trees": 5000, "patience": 150},
    "forest": {"first": 100, "step": 50, "last": 1000, "patience": 10},
    "network": {"hidden": (1024, 512, 256), "max_epochs": 100, "patience": 10},
}
MEASURES = ("accuracy", "precision", "recall", "f1")


@dataclass(frozen=True)
class Prepared:
    """Cleaned labelled rows with their split, and what turned raw vectors into them."""
    store: stores.TableStore
    clean: stores.TableStore
    rows: DataFrame
    selector: cleaning.FeatureSelector


def _as_vector(col: str) -> Column:
    return array_to_vector(F.transform(col, lambda v: F.coalesce(v.cast("double"), F.lit(0.0))))


def prepared_rows(spark: SparkSession, data_dir: str, job: str) -> Prepared:
    """The stored matrix of the corpus with an exact 80/20 split per class: ``sha256, label, split, features, x``."""
    clean = stores.table_store(write_clean_groups(spark, data_dir))
    matrix = stores.group_store(clean.root).read(spark)
    split = tables.stratified_split(matrix.select("sha256", "label")).select("sha256", "split")
    store = stores.table_store(new_work_dir(spark, job))
    store.write("rows", matrix.join(split, "sha256").withColumn("label", F.col("label").cast("double")))
    selector = cleaning.selector_from_plan(clean.read(spark, "plan"), output_col="x", as_vector=True)
    return Prepared(store, clean, store.read(spark, "rows").withColumn("x", _as_vector("features")), selector)


def _kept(prepared: Prepared, name: str, stages: list, history: list[dict]) -> DataFrame:
    """Save a model with its preparation, reload it, let it score the test records, and write its tables."""
    spark, store = prepared.rows.sparkSession, stores.table_store(f"{prepared.store.root}/{name}")
    models = stores.model_store(store.root)
    models.save(PipelineModel(stages=stages), layout.total_width())
    test = tables.restrict_to(prepared.clean.read(spark, "vectors"), prepared.rows.where("split = 'test'"))
    store.write("scores", training.scored(models.load(spark)[0], test, keep=("sha256",)).withColumn("model", F.lit(name)))
    scores = store.read(spark, "scores")
    store.write("confusion", metrics.confusion_matrix(scores, by="model"))
    reloaded, best = metrics.binary_metrics(scores, by="model").first(), next((r for r in history if r["is_best"]), None)
    # Trees may be added up in another order, which can round a record at the threshold to its other side.
    tied = scores.agg(F.avg((F.abs(F.col("probability") - metrics.THRESHOLD) < 1e-9).cast("int"))).first()[0]
    if best and reloaded and abs(reloaded["accuracy"] - best["test_accuracy"]) > 1e-9 + tied:
        raise RuntimeError(f"the reloaded model's accuracy is {reloaded['accuracy']}, not {best['test_accuracy']}")
    kinds = {int: "int", bool: "boolean", float: "double"}
    store.write("history", spark.createDataFrame(
        [tuple(r[c] for c in history[0]) for r in history], ", ".join(f"{c} {kinds[type(v)]}" for c, v in history[0].items())))
    return store.read(spark, "history")


def _ranked_columns(prepared: Prepared, name: str, model) -> DataFrame:
    """Every cleaned column by what the splits of a tree model gain from it; columns without a split have 0."""
    spark, store = prepared.rows.sparkSession, stores.table_store(f"{prepared.store.root}/{name}")
    model.write().save(f"{store.root}/trees")
    gains = trees.column_gains(trees.tree_nodes(spark, f"{store.root}/trees")).withColumnRenamed("feature", "position")
    importance = F.coalesce("importance", F.lit(0.0))
    best_first = Window.orderBy(F.desc("importance"), "global_idx")  # one row per column of the vector
    store.write("importance", prepared.clean.read(spark, "plan").join(gains, "position", "left")
                .withColumn("importance", importance).select(
                    F.row_number().over(best_first).alias("rank"), F.col("group").alias("grp"), "local_idx", "global_idx", "importance"))
    return store.read(spark, "importance")


def feature_importance(spark: SparkSession, data_dir: str, n_trees: int = 20, depth: int = 5) -> DataFrame:
    """Rank every cleaned feature by how much a boosted classifier gains from it; the model is saved."""
    prepared = prepared_rows(spark, data_dir, "feature_importance")
    model = training.boosted("medium", n_trees, maxDepth=depth).fit(prepared.rows.where("split = 'train'"))
    stores.model_store(prepared.store.root).save(PipelineModel(stages=[prepared.selector, model]), layout.total_width())
    return _ranked_columns(prepared, "boosted", model)


def _boosted(prepared: Prepared, name: str, preset: str = "deep", trees_per_epoch: int = 2, max_epochs: int = 8,
             patience: int = 3) -> DataFrame:
    model, history = training.grow_boosted(lambda n: training.boosted(preset, n), prepared.rows, trees_per_epoch, max_epochs,
                                           lambda fit: prepared.store.path(f"{name}_{fit}"), patience)
    _ranked_columns(prepared, name, model)
    history = [{c: row[c] for c in ("epoch", "n_trees", *(f"{s}_{m}" for s in ("train", "test") for m in MEASURES), "is_best")}
               for row in history]
    return _kept(prepared, name, [prepared.selector, model], history)


def _staged(prepared: Prepared, name: str, max_trees: int = 40, patience: int = 10) -> DataFrame:
    model, history = training.stage_boosted(lambda n: training.boosted("shallow", n), prepared.rows, max_trees,
                                            lambda fit: prepared.store.path(f"{name}_{fit}"), patience)
    _ranked_columns(prepared, name, model)
    return _kept(prepared, name, [prepared.selector, model], history)


def _forest(prepared: Prepared, name: str, first: int = 10, step: int = 5, last: int = 50, patience: int = 3) -> DataFrame:
    spark = prepared.rows.sparkSession
    train = prepared.rows.where("split = 'train'")
    weights = tables.balanced_weights(train.select("sha256", "label")).select("sha256", "weight")
    prepared.store.write(f"{name}_weights", weights)
    weighted = prepared.rows.join(prepared.store.read(spark, f"{name}_weights"), "sha256", "left").fillna(1.0, ["weight"])

    def stored(table: str, df: DataFrame) -> DataFrame:
        prepared.store.write(f"{name}_{table}", df)
        return prepared.store.read(spark, f"{name}_{table}")

    model, history = training.grow_forest(lambda n, seed: training.forest(n, seed), weighted,
                                          list(range(first, last + 1, step)), stored, patience)
    _ranked_columns(prepared, name, model)
    return _kept(prepared, name, [prepared.selector, model], history)


def _network(prepared: Prepared, name: str, hidden: tuple[int, ...] = (64, 32), max_epochs: int = 12,
             iterations_per_epoch: int = 5, patience: int = 4) -> DataFrame:
    scaler = cleaning.fit_standardizer(prepared.rows.where("split = 'train'"), "features", "x", as_vector=True)
    width = len(prepared.selector.getOrDefault("indices"))
    model, history = training.train_network(
        lambda weights: training.network(width, hidden, iterations_per_epoch, initial=weights),
        scaler.transform(prepared.rows.drop("x")), max_epochs, patience)
    select = prepared.selector.copy({prepared.selector.asVector: False, prepared.selector.outputCol: "clean"})
    return _kept(prepared, name, [select, scaler.copy({scaler.inputCol: "clean"}), model], history)


def grow_boosted_model(spark: SparkSession, data_dir: str, **schedule) -> DataFrame:
    """Boosted trees, a few more each epoch, until the test accuracy stops rising: metrics of every epoch."""
    return _boosted(prepared_rows(spark, data_dir, "grow_boosted_model"), "boosted", **schedule)


def stage_boosted_model(spark: SparkSession, data_dir: str, **schedule) -> DataFrame:
    """One long boosted model judged after every tree; its best first trees are kept: metrics of every size."""
    return _staged(prepared_rows(spark, data_dir, "stage_boosted_model"), "staged", **schedule).withColumnsRenamed(
        {"n_trees": "iteration", **{f"train_{m}": f"learn_{m}" for m in ("logloss", *MEASURES)}})


def grow_forest_model(spark: SparkSession, data_dir: str, **schedule) -> DataFrame:
    """A class-balanced random forest that grows until the test accuracy stops rising: metrics of every size."""
    return _forest(prepared_rows(spark, data_dir, "grow_forest_model"), "forest", **schedule)


def train_network_model(spark: SparkSession, data_dir: str, **schedule) -> DataFrame:
    """A network on standardised features, trained until the test accuracy stops rising: metrics of every epoch."""
    return _network(prepared_rows(spark, data_dir, "train_network_model"), "network", **schedule)


def select_classifier(spark: SparkSession, data_dir: str, schedules: dict[str, dict] | None = None) -> DataFrame:
    """Train five kinds of classifier on one split and rank them on the same test records, recall first.

    ``schedules`` may hold arguments for ``gbt_deep``, ``gbt_medium``, ``gbt_shallow``, ``forest``
    and ``mlp``.  Every model stays saved under its name; ``selected`` names the best one.
    """
    prepared, chosen = prepared_rows(spark, data_dir, "select_classifier"), schedules or {}
    kinds = {"gbt_deep": _boosted, "gbt_medium": _boosted, "gbt_shallow": _staged, "forest": _forest, "mlp": _network}
    preset = {"gbt_deep": {"preset": "deep"}, "gbt_medium": {"preset": "medium"}}
    for name, train in kinds.items():
        train(prepared, name, **(preset.get(name, {}) | chosen.get(name, {})))
    scores = spark.read.parquet(*(f"{prepared.store.root}/{name}/scores" for name in kinds))
    names = spark.createDataFrame([(name, name) for name in kinds], "run_id string, model string")
    judged = metrics.binary_metrics(scores.withColumnRenamed("model", "run_id"))
    prepared.store.write("comparison", metrics.compare_runs(judged, names).drop("run_id"))
    comparison = prepared.store.read(spark, "comparison")
    prepared.store.write("selected", comparison.where("rank = 1").select("model"))
    return comparison


def whole_vector() -> cleaning.FeatureSelector:
    """Passes all features on as an ML vector ``x``, with null elements as 0."""
    width = layout.total_width()
    return cleaning.FeatureSelector(inputCol="features", outputCol="x", indices=list(range(width)), width=width, asVector=True)


def corpus_classifier(spark: SparkSession, data_dir: str, n_trees: int, depth: int) -> stores.TableStore:
    """Fit a boosted model on the labelled training subset, save and reload it, and score every record with it.

    The folder returned holds ``vectors``, the ``model``, its ``trees``, ``scores`` and ``test_metrics``.
    """
    out_dir = new_work_dir(spark, "corpus_classifier")
    store, models = stores.table_store(out_dir), stores.model_store(out_dir)
    store.write("vectors", record_vectors(spark, data_dir))
    vecs, selector = store.read(spark, "vectors"), whole_vector()
    fitted = selector.transform(vecs.where("subset = 'train' and label in (0, 1)")).select(
        F.col("label").cast("double").alias("label"), "x")
    model = training.boosted("shallow", n_trees, maxDepth=depth, maxBins=32).fit(fitted)
    models.save(PipelineModel(stages=[selector, model]), layout.total_width())
    model.write().save(store.path("trees"))
    store.write("scores", training.scored(models.load(spark)[0], vecs, keep=("sha256", "subset")))
    scores = store.read(spark, "scores")
    store.write("test_metrics", metrics.binary_metrics(scores.where("subset = 'test' and label in (0, 1)"), by="subset"))
    return store


def train_corpus_classifier(spark: SparkSession, data_dir: str, n_trees: int = 20, depth: int = 5) -> DataFrame:
    """Malware probability of every record, by a boosted model fitted on the labelled training subset.

    Accuracy, precision, recall and F1 on the labelled test subset are written next to the saved model.
    """
    return corpus_classifier(spark, data_dir, n_trees, depth).read(spark, "scores").select(
        "sha256", "subset", "label", "probability", "prediction")


def explain_verdicts(spark: SparkSession, data_dir: str, n_trees: int = 20, depth: int = 5) -> DataFrame:
    """How far each feature of a condemned record moved the model's score, and in which direction."""
    store = corpus_classifier(spark, data_dir, n_trees, depth)
    model = trees.tree_arrays(trees.tree_nodes(spark, store.path("trees")))
    condemned = store.read(spark, "scores").where("prediction = 1").select("sha256", "probability")
    rows = store.read(spark, "vectors").join(condemned, "sha256")
    store.write("condemned", rows.select("sha256", "probability", "features"))
    rows = store.read(spark, "condemned")
    strongest = Window.partitionBy("sha256").orderBy(F.desc(F.abs("contribution")), "global_idx")
    names = F.broadcast(layout.catalog(spark).select("global_idx", "grp", "local_idx"))  # one row per column
    return (trees.explained(rows, model).join(rows, "sha256").join(names, "global_idx").select(
        "sha256", "probability", F.lit(2 * float(model.value[model.first].sum())).alias("base"),
        F.row_number().over(strongest).alias("rank"), "grp", "local_idx", "global_idx",
        F.get("features", F.col("global_idx")).alias("value"), "contribution"))


def guard_fleet(spark: SparkSession, data_dir: str, n_trees: int = 20, depth: int = 5) -> DataFrame:
    """Train a classifier on the corpus, judge every executable of the fleet with it, and raise alerts.

    Its scores are written as a new run in the form of ``scan_scores``, and the alerts as a table.
    """
    store = corpus_classifier(spark, data_dir, n_trees, depth)
    judged = store.read(spark, "scores").groupBy(F.lower("sha256").alias("sha256")).agg(F.max("probability").alias("probability"))
    events = user_events(spark, data_dir)
    seen = tables.restrict_to(judged, events.select(F.lower("sha256").alias("sha256")))
    store.write("run", seen.select(F.xxhash64("sha256").alias("score_id"), F.lit(store.root.rsplit("/", 1)[-1]).alias("run_id"), "sha256",
                                   F.current_timestamp().alias("scored_at"), "probability"))
    run = store.read(spark, "run")
    verdicts = run.select("sha256", metrics.prediction().alias("verdict"))
    alerts = detection.alert_cooldown(detection.rule_candidates(events, verdicts)).select(*detection.alert_columns())
    known = events.select("event_id", F.lower("sha256").alias("sha256")).join(run.select("sha256", "probability"), "sha256")
    store.write("alerts", alerts.join(known.drop("sha256"), "event_id", "left"))
    return store.read(spark, "alerts")


def find_suspect_labels(spark: SparkSession, data_dir: str, folds: int = 5, n_trees: int = 5, depth: int = 5) -> DataFrame:
    """Labelled records by how much a model that never saw them doubts their label, most doubtful first."""
    store = stores.table_store(new_work_dir(spark, "suspect_labels"))
    ranked = tables.exact_rank(labelled_vectors(spark, data_dir).withColumn("_h", tables.seeded_hash(42, "sha256")), ["label"],
                               [F.col("_h"), F.col("sha256")], tables.hash_bucket(F.col("_h")))
    store.write("rows", ranked.select("sha256", F.col("label").cast("double"), (F.col("rank0") % folds).cast("int").alias("fold"), "features"))
    rows = store.read(spark, "rows").withColumn("x", _as_vector("features"))
    for fold in range(folds):
        model = training.boosted("medium", n_trees, maxDepth=depth).fit(rows.where(F.col("fold") != fold))
        store.write(f"fold_{fold}", training.scored(model, rows.where(F.col("fold") == fold), keep=("sha256", "fold")))
    doubt = F.when(F.col("label") == 0, F.col("probability")).otherwise(1 - F.col("probability"))
    judged = spark.read.parquet(*(store.path(f"fold_{fold}") for fold in range(folds))).withColumn("doubt", doubt)
    store.write("judged", judged)
    order = tables.exact_rank(store.read(spark, "judged"), [], [F.desc("doubt"), F.col("sha256")], F.floor((1 - F.col("doubt")) * 4096))
    return order.select("sha256", "label", "fold", "probability", "doubt", (F.col("prediction") != F.col("label")).alias("suspect"),
                        (F.col("rank0") + 1).cast("int").alias("rank"))


def model_ageing(spark: SparkSession, data_dir: str, n_trees: int = 5, depth: int = 5) -> DataFrame:
    """How well a classifier trained on everything known up to a month does in each later month.

    Measures are null where the records up to a month lack a class, as nothing can be learned then.
    """
    store = stores.table_store(new_work_dir(spark, "model_ageing"))
    dated = vectors.distinct_records(read_table(spark, data_dir, "pe_records").where("label in (0, 1) and appeared <> ''"))
    store.write("rows", vectors.vectorize(dated, keep=("label", "appeared")).select(
        F.col("label").cast("double"), "appeared", "features"))
    rows = store.read(spark, "rows").withColumn("x", _as_vector("features"))

    in_order = Window.orderBy("appeared")  # one row a month
    later = F.collect_list(F.struct(F.col("appeared").alias("tested"), F.col("n").alias("n_test"))).over(
        in_order.rowsBetween(1, Window.unboundedFollowing))
    store.write("months", rows.groupBy("appeared").agg(F.count(F.lit(1)).alias("n"), F.collect_set("label").alias("labels")).select(
        F.col("appeared").alias("trained_to"), F.sum("n").over(in_order).alias("n_train"), later.alias("later"),
        F.size(F.array_distinct(F.flatten(F.collect_list("labels").over(in_order)))).alias("classes")))
    months = store.read(spark, "months").where(F.size("later") > 0)

    judged = spark.createDataFrame([], "trained_to string, tested string, accuracy double, precision double, recall double, f1 double")
    for k, month in enumerate(months.where("classes = 2").select("trained_to").orderBy("trained_to").collect()):
        until = F.lit(month["trained_to"])
        model = training.boosted("shallow", n_trees, maxDepth=depth, maxBins=32).fit(rows.where(F.col("appeared") <= until))
        # All fitted months count as the last of them.
        scores = training.scored(model, rows.withColumn("tested", F.greatest("appeared", until)), keep=("tested",))
        store.write(f"measures_{k}", metrics.binary_metrics(scores, by="tested").withColumn("trained_to", until))
        judged = judged.unionByName(store.read(spark, f"measures_{k}").select(judged.columns))
    fitted = judged.where("tested = trained_to").select("trained_to", F.col("accuracy").alias("train_accuracy"))
    return (months.select("trained_to", "n_train", F.inline("later")).join(fitted, "trained_to", "left")
            .join(judged, ["trained_to", "tested"], "left")
            .select("trained_to", "tested", "n_train", "n_test", "train_accuracy", "accuracy", "precision", "recall", "f1"))


# Parameters that a search tries by default, in every combination.
SEARCH_GRID = {"n_trees": (5,), "learning_rate": (0.05,), "max_leaves": (4, 16), "feature_share": (0.5,), "row_share": (0.8,)}


def search_boosted_params(spark: SparkSession, data_dir: str, grid: dict[str, tuple] = SEARCH_GRID) -> DataFrame:
    """Rank parameter sets of boosted trees by how much they detect at very low false-alarm rates.

    Each set is fitted on the earlier records of every time fold and judged on the later ones
    by partial ROC area.  Sets that differ only in their number of trees share one fit, as the
    larger model holds the smaller ones.  A fold that lacks a class in either part gives null.  The best set
    is written for later training.
    """
    store = stores.table_store(new_work_dir(spark, "boosted_search"))
    folds = time_folds(spark, data_dir)
    rows = labelled_vectors(spark, data_dir).select("sha256", F.col("label").cast("double").alias("label"), "features")
    store.write("rows", rows.join(folds, "sha256"))
    rows = store.read(spark, "rows").withColumn("x", _as_vector("features"))
    sets, sizes = list(product(*grid.values())), sorted(grid["n_trees"])
    shapes = list(product(*(v for c, v in grid.items() if c != "n_trees")))
    others = [c for c in grid if c != "n_trees"]
    both = {r["fold"] for r in rows.groupBy("fold").agg(
        F.count_distinct("role", "label").alias("n")).where("n = 4").collect()}
    judged = spark.createDataFrame([], "number int, fold int, pauc double")
    for fold in sorted(both):
        train, test = (rows.where((F.col("fold") == fold) & (F.col("role") == role)) for role in ("train", "test"))
        for shape in shapes:
            fixed = dict(zip(others, shape))
            model = training.boosted_with(n_trees=sizes[-1], **fixed).fit(train)
            for size in sizes:
                number = sets.index(tuple(({"n_trees": size} | fixed)[c] for c in grid))
                name = f"scores_{number}_{fold}"
                store.write(name, training.scored(trees.first_trees(model, size), test).withColumn("number", F.lit(number)))
                judged = judged.unionByName(metrics.roc_auc(store.read(spark, name), by="number").select(
                    "number", F.lit(fold).alias("fold"), "pauc"))
    kinds = ", ".join(f"{c} {'int' if isinstance(v[0], int) else 'double'}" for c, v in grid.items())
    tried = spark.createDataFrame([(k, *values) for k, values in enumerate(sets)], f"number int, {kinds}")
    of_fold = [F.max(F.when(F.col("fold") == k, F.col("pauc"))).alias(f"pauc_{k}") for k in range(3)]
    best_first = Window.orderBy(F.desc_nulls_last("mean_pauc"), *grid)
    ranked = (tried.join(judged.groupBy("number").agg(*of_fold, F.avg("pauc").alias("mean_pauc")), "number", "left")
              .drop("number").withColumn("rank", F.row_number().over(best_first)))
    store.write("ranking", ranked)
    ranked = store.read(spark, "ranking")
    store.write("best", ranked.where("rank = 1").select(*grid))
    return ranked


BYTE_GROUPS = list(layout.BYTE_GROUPS)


def byte_records(files: DataFrame, key: str = "sample_id") -> DataFrame:
    """``key`` and ``label`` plus raw histogram, byte-entropy and strings groups, in one pass over the files."""
    strings = F.struct(
        "numstrings", "avlength", F.col("printabledist").cast("array<double>").alias("printabledist"),
        "printables", "entropy", "paths", "urls", "registry", F.col("mz").alias("MZ"))
    return content.byte_features(files, key, keep=("label",)).select(key, "label", "histogram", "byteentropy", strings.alias("strings"))


def score_binaries(spark: SparkSession, data_dir: str, n_trees: int = 20, depth: int = 5) -> DataFrame:
    """Score every file with a boosted model trained on labelled files' byte groups, saved and reloaded."""
    files = read_table(spark, data_dir, "binaries")
    files_store = stores.table_store(new_work_dir(spark, "byte_vectors"))
    files_store.write("vectors", vectors.vectorize(byte_records(files), groups=BYTE_GROUPS, keep=("sample_id", "label")))
    vecs = files_store.read(spark, "vectors")
    width = sum(layout.GROUP_WIDTHS[i][1] for i in range(3))
    selector = cleaning.FeatureSelector(inputCol="features", outputCol="x", indices=list(range(width)),
                                        width=width, asVector=True)
    labelled = selector.transform(vecs.where(F.col("label").isin(0, 1))) \
        .withColumn("label", F.col("label").cast("double"))
    model = training.boosted("shallow", n_trees, maxDepth=depth, maxBins=32).fit(labelled)
    store = stores.model_store(new_work_dir(spark, "score_binaries"))
    store.save(PipelineModel(stages=[selector, model]), width)
    loaded, expected = store.load(spark)
    if expected != width:
        raise ValueError(f"model expects {expected} features, input has {width}")
    out = loaded.transform(vecs)
    prob = F.get(vector_to_array("probability"), 1)
    return out.select("sample_id", prob.alias("probability"),
                      (prob > metrics.THRESHOLD).cast("int").alias("prediction"))
