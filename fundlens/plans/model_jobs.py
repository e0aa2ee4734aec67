"""Training, tuning, scoring and model-export jobs over prepared campaigns.

Each job prepares the raw export once into a written table in the work area,
so every later pass (vocabulary, IDF, label indexes, solver iterations) reads
compact Parquet rather than re-parsing the raw text.  Models are saved under
the work area, keyed by the input folder, and overwritten on each run.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.dates import epoch_to_utc_date
from fundlens.functions.vectors import vector_entries, vector_width
from fundlens.operators import modeling, splits, tuning
from fundlens.operators.cleaning import converted, label_is_valid, prepared_columns
from fundlens.operators.evaluation import accuracy_of, ranking_quality
from fundlens.operators.explanations import explain_scores
from fundlens.plans.campaign_jobs import prepare_campaigns_table, prepared_campaigns, read_campaigns
from fundlens.plans.feature_jobs import stop_words
from fundlens.session import durable_area, fresh_path, path_exists, reliable_checkpoint

SCORED_COLUMNS = ["project_id", "exported_at", "final_status"]


def model_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a job keeps its saved model for a given input folder."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return durable_area(spark, "models", tag, name)


def _split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return splits.split(prepare_campaigns_table(spark, base_dir))


def _scored(model: PipelineModel, test: DataFrame) -> DataFrame:
    return modeling.score(model, test, keep=SCORED_COLUMNS).select(
        *SCORED_COLUMNS, "probability", "prediction")


def split_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train or test side of every prepared row (by project key)."""
    return splits.assign_sides(prepared_campaigns(spark, base_dir)).select("project_id", "exported_at", "side")


def logistic_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic pipeline on train projects; score the test projects."""
    train, test = _split(spark, base_dir)
    model = modeling.fit_pipeline(train, stop_words(spark, base_dir), modeling.logistic())
    return _scored(model, test)


def tree_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the tree pipeline on train projects, save it, score the test projects."""
    train, test = _split(spark, base_dir)
    model = modeling.fit_pipeline(train, stop_words(spark, base_dir), modeling.decision_tree())
    modeling.save_model(model, model_path(spark, base_dir, "tree"))
    return _scored(model, test)


def _save_grid(spark: SparkSession, result: tuning.GridResult, path: str, table: DataFrame) -> None:
    modeling.save_model(result.best_model, f"{path}/best_model")
    table.write.mode("overwrite").parquet(f"{path}/grid_scores")


def logistic_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out grid search of the logistic model; saves the refitted best with all scores."""
    train, _ = _split(spark, base_dir)
    result = tuning.tune_logistic(train, stop_words(spark, base_dir))
    table = tuning.grid_table(spark, result, ("min_df", "reg_param"), (T.IntegerType(), T.DoubleType()))
    _save_grid(spark, result, model_path(spark, base_dir, "logistic_tuned"), table)
    return table


def tree_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out grid search of the tree; saves the refitted best with all scores."""
    train, _ = _split(spark, base_dir)
    result = tuning.tune_tree(train, stop_words(spark, base_dir))
    table = tuning.grid_table(spark, result, ("max_depth", "max_bins"), (T.IntegerType(), T.IntegerType()))
    _save_grid(spark, result, model_path(spark, base_dir, "tree_tuned"), table)
    return table


def explained_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every word, number and category adds to the tuned logistic model's score of each test row."""
    train, test = _split(spark, base_dir)
    model = tuning.tune_logistic(train, stop_words(spark, base_dir)).best_model
    return explain_scores(model, _feature_names(model, "text:{}", "{}:{}"), test)


def both_grids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both searches with text features fitted once per minimum document frequency."""
    words = stop_words(spark, base_dir)
    train = modeling.stored_words(_split(spark, base_dir)[0], words)
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr_future = pool.submit(tuning.tune_logistic, train, words)
        tree_future = pool.submit(tuning.tune_tree, train, words)
        lr, tree = lr_future.result(), tree_future.result()
    _save_grid(spark, lr, model_path(spark, base_dir, "logistic_tuned"),
               tuning.grid_table(spark, lr, ("min_df", "reg_param"), (T.IntegerType(), T.DoubleType())))
    _save_grid(spark, tree, model_path(spark, base_dir, "tree_tuned"),
               tuning.grid_table(spark, tree, ("max_depth", "max_bins"), (T.IntegerType(), T.IntegerType())))
    rows = [("logistic", float(a), float(b), float(acc), i == lr.best_index)
            for i, (a, b, acc) in enumerate(lr.scores)]
    rows += [("tree", float(a), float(b), float(acc), i == tree.best_index)
             for i, (a, b, acc) in enumerate(tree.scores)]
    return spark.createDataFrame(rows, "grid string, param_a double, param_b double, "
                                       "validation_accuracy double, is_best boolean")


def fit_four_models(train: DataFrame, words: list[str], folder: str) -> dict[str, PipelineModel]:
    """Plain and tuned classifiers fitted on ``train``; the tree and the tuned ones are saved in ``folder``."""
    train = modeling.stored_words(train, words)
    # The plain models and the tuned tree's refit share one feature fit.
    features = modeling.fit_features(train, words)
    vec = modeling.feature_rows(features, train)
    try:
        logistic_model = PipelineModel(stages=list(features.stages) + [modeling.logistic().fit(vec)])
        tree_model = PipelineModel(stages=list(features.stages) + [modeling.decision_tree().fit(vec)])
    finally:
        vec.unpersist()
    modeling.save_model(tree_model, f"{folder}/tree")
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr_future = pool.submit(tuning.tune_logistic, train, words)
        tree_future = pool.submit(tuning.tune_tree, train, words, train_features=features)
        lr_grid, tree_grid_result = lr_future.result(), tree_future.result()
    modeling.save_model(lr_grid.best_model, f"{folder}/logistic_tuned/best_model")
    modeling.save_model(tree_grid_result.best_model, f"{folder}/tree_tuned/best_model")
    return {"logistic": logistic_model, "logistic_tuned": lr_grid.best_model,
            "tree": tree_model, "tree_tuned": tree_grid_result.best_model}


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four classifiers on one shared split, each scored on the same test rows."""
    train, test = _split(spark, base_dir)
    models = fit_four_models(train, stop_words(spark, base_dir), model_path(spark, base_dir, "").rstrip("/"))
    test_rows = test.count()
    rows = []
    for name, model in models.items():
        acc = accuracy_of(_scored(model, test))
        threshold = modeling.LOGISTIC_THRESHOLDS[1] if name.startswith("logistic") else None
        rows.append((name, acc, 1.0 - acc, threshold, test_rows))
    return spark.createDataFrame(rows, "model string, accuracy double, test_error double, "
                                       "threshold double, test_rows bigint")


def train_from_prepared(spark: SparkSession, prepared_path: str, words: list[str], folder: str) -> DataFrame:
    """Train, tune and save the classifiers from a stored prepared table; their confusion matrices on test rows."""
    train, test = splits.split(spark.read.parquet(prepared_path))
    scored = [_scored(model, test).select(F.lit(name).alias("model"), "final_status", "prediction")
              for name, model in fit_four_models(train, words, folder).items()]
    return (reduce(DataFrame.unionByName, scored).groupBy("model", "final_status", "prediction")
            .agg(F.count(F.lit(1)).alias("count")))


def feature_set_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic models on every set of feature groups, judged on the same test rows."""
    train, test = _split(spark, base_dir)
    features = modeling.fit_features(train, stop_words(spark, base_dir))
    *stages, assembler = features.stages
    groups = {"with_text": [c for c in assembler.getInputCols() if c == "tfidf"],
              "with_numbers": list(modeling.NUMERIC_FEATURES),
              "with_categories": [f"{c}_onehot" for c in modeling.CATEGORY_FEATURES]}
    inputs = PipelineModel(stages=stages)
    fit_rows, test_rows = (
        inputs.transform(modeling.spread(rows)).select(F.col("final_status").cast("double"), *assembler.getInputCols())
        .persist(StorageLevel.MEMORY_AND_DISK) for rows in (train, test))

    def scores(used: tuple[bool, ...]) -> DataFrame:
        columns = [c for use, group in zip(used, groups.values()) if use for c in group]
        vectors = VectorAssembler(inputCols=columns, outputCol="features")
        model = modeling.logistic().fit(vectors.transform(fit_rows))
        return modeling.score(PipelineModel(stages=[vectors, model]), test_rows, ["final_status"]).select(
            F.lit("".join("01"[u] for u in used)).alias("used"), "final_status",
            F.col("probability").alias("p"), "prediction")

    sets = [used for used in product((False, True), repeat=3) if any(used)]
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            scored = reliable_checkpoint(reduce(DataFrame.unionByName, pool.map(scores, sets)))
    finally:
        fit_rows.unpersist()
        test_rows.unpersist()
    return (_test_quality(scored, "used").join(ranking_quality(scored, "used"), "used", "left")
            .select(*[(F.substring("used", i + 1, 1) == "1").alias(name) for i, name in enumerate(groups)],
                    "test_rows", "majority_share", "accuracy", "auc"))


def _test_quality(scored: DataFrame, *keys: str) -> DataFrame:
    """Rows, share of the commoner label and accuracy per group of scored rows."""
    share = F.avg(F.col("final_status").cast("double"))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"), F.greatest(share, 1 - share).alias("majority_share"),
        F.avg((F.col("prediction") == F.col("final_status")).cast("double")).alias("accuracy"))


def launch_year_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How models that learn only from earlier exports predict each launch year's campaigns."""
    raw = read_campaigns(spark, base_dir).withColumn("launch_year", F.year(epoch_to_utc_date(converted("launched_at"))))
    words = stop_words(spark, base_dir)
    rows = modeling.stored_words(raw.where(label_is_valid()).select(*prepared_columns(), "launch_year"), words)

    def one_year(year: int) -> DataFrame | None:
        test = rows.where(F.col("launch_year") == year)
        train = (rows.where(F.col("exported_at") < F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz"))
                 .join(test.select("project_id").distinct(), "project_id", "left_anti"))
        counts = {r.final_status: r["count"] for r in train.groupBy("final_status").count().collect()}
        if len(counts) < 2:
            return None
        features = modeling.fit_features(train, words)
        vectors = modeling.feature_rows(features, train)
        judged = []
        try:
            for name, classifier in (("logistic", modeling.logistic()), ("tree", modeling.decision_tree())):
                model = PipelineModel(stages=[*features.stages_for(test), classifier.fit(vectors)])
                judged.append(_test_quality(_scored(model, test).withColumn("model", F.lit(name)), "model"))
        finally:
            vectors.unpersist()
        return reduce(DataFrame.unionByName, judged).select(
            F.lit(year).alias("launch_year"), "model", F.lit(sum(counts.values())).cast("bigint").alias("train_rows"),
            "test_rows", "majority_share", "accuracy")

    # Only years after the first export have anything to learn from, so there are few.
    first = rows.agg(F.year(F.min("exported_at"))).first()[0]
    years = [r.launch_year for r in rows.where(F.col("launch_year") > first).select("launch_year").distinct().collect()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = [r for r in pool.map(one_year, sorted(years)) if r is not None]
    empty = spark.createDataFrame([], "launch_year int, model string, train_rows bigint, test_rows bigint, "
                                      "majority_share double, accuracy double")
    return reduce(DataFrame.unionByName, results, empty)


def saved_model_scores(spark: SparkSession, base_dir: str, name: str = "tree") -> DataFrame:
    """Score every prepared campaign with a model that a training job has saved; nothing is fitted."""
    path = model_path(spark, base_dir, name)
    if not path_exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no model {name!r} is saved at {path}; run its training job first")
    model = modeling.load_model(path)
    return modeling.score(model, prepared_campaigns(spark, base_dir)).select("project_id", "exported_at", "probability",
                                                 "prediction")


def save_reload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, reload from storage in a fresh session and score the test rows with both.

    Both models score the same rows in one pass, so the comparison needs no join.
    """
    table = fresh_path(spark, "prepared_campaigns")
    train, _ = splits.split(prepare_campaigns_table(spark, base_dir, table))
    model = modeling.fit_pipeline(train, stop_words(spark, base_dir), modeling.logistic())
    path = model_path(spark, base_dir, "logistic_reload_check")
    modeling.save_model(model, path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    rows = fresh.read.parquet(table).where(splits.in_holdout("project_id", splits.SPLIT_SEED, 0.1))
    before = model.transform(rows).select(
        *rows.columns, F.col("prediction").cast("int").alias("prediction_before"),
        vector_to_array("probability")[1].alias("probability_before"))
    after = reloaded.transform(before)
    return after.select("project_id", "exported_at", "prediction_before",
                        F.col("prediction").cast("int").alias("prediction_after"),
                        "probability_before",
                        vector_to_array("probability")[1].alias("probability_after"))


def category_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label indicators fitted on train rows, applied to test rows."""
    train, test = splits.split(prepared_campaigns(spark, base_dir))
    encoded = PipelineModel(stages=modeling.fit_categories(train)).transform(test)

    def slot(col: str):
        entries = vector_entries(col)
        return F.when(F.size(entries) > 0, entries[0]["position"]).cast("int")
    return encoded.select("project_id", "exported_at",
                          slot("country2_onehot").alias("country_slot"),
                          slot("currency2_onehot").alias("currency_slot"),
                          vector_width("country2_onehot").alias("country_width"),
                          vector_width("currency2_onehot").alias("currency_width"))


def assembled_feature_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero entries of every document's feature vector, all stages fitted on all rows."""
    prepared = prepare_campaigns_table(spark, base_dir)
    features = modeling.fit_features(prepared, stop_words(spark, base_dir))
    out = features.transform(prepared)
    return out.select("project_id", "exported_at", F.inline(vector_entries("features")),
                      vector_width("features").alias("width")) \
        .select("project_id", "exported_at", F.col("position").cast("int"), "value", "width")


def logistic_coefficient_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and per-feature coefficients of the logistic model with feature names."""
    train, _ = _split(spark, base_dir)
    features = modeling.fit_features(train, stop_words(spark, base_dir))
    model = modeling.fit_classifier(modeling.logistic(), features, train)
    coefficients = model.coefficients.toArray().tolist()
    rows = [(-1, "(intercept)", float(model.intercept))]
    rows += [(i, name, float(c)) for i, (name, c) in enumerate(zip(features.feature_names, coefficients))]
    return spark.createDataFrame(rows, "feature_index int, feature_name string, coefficient double")


def tree_node_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted tree's nodes in pre-order with split, prediction and class counts."""
    train, _ = _split(spark, base_dir)
    model = modeling.fit_pipeline(train, stop_words(spark, base_dir), modeling.decision_tree())
    tree: DecisionTreeClassificationModel = model.stages[-1]
    names = _feature_names(model)
    rows = []
    stack = [(tree._java_obj.rootNode(), 0, 0, None, None)]
    next_id = 0
    while stack:
        node, depth, node_id, parent, side = stack.pop()
        stats = list(node.impurityStats().stats())
        leaf = node.getClass().getSimpleName() == "LeafNode"
        feature = threshold = None
        left_id = right_id = None
        if not leaf:
            split_ = node.split()
            feature = int(split_.featureIndex())
            if split_.getClass().getSimpleName() == "ContinuousSplit":
                threshold = float(split_.threshold())
            left_id, right_id = next_id + 1, next_id + 2
            next_id += 2
            stack.append((node.rightChild(), depth + 1, right_id, node_id, "right"))
            stack.append((node.leftChild(), depth + 1, left_id, node_id, "left"))
        rows.append((node_id, parent, side, depth, leaf, feature,
                     names[feature] if feature is not None and feature < len(names) else None,
                     threshold, float(node.prediction()), float(node.impurity()),
                     float(stats[0]) if stats else 0.0, float(stats[1]) if len(stats) > 1 else 0.0))
    return spark.createDataFrame(rows, "node_id int, parent_id int, side string, depth int, is_leaf boolean, "
                                       "feature_index int, feature_name string, threshold double, "
                                       "prediction double, impurity double, failed double, succeeded double")


def _feature_names(model: PipelineModel, term: str = "tfidf:{}", label: str = "{}={}") -> list[str]:
    names: list[str] = []
    terms = []
    for stage in model.stages:
        if type(stage).__name__ == "CountVectorizerModel":
            terms = list(stage.vocabulary)
        if type(stage).__name__ == "StringIndexerModel":
            labels = stage.labelsArray
        if type(stage).__name__ == "VectorAssembler":
            inputs = stage.getInputCols()
    for col in inputs:
        if col == "tfidf":
            names += [term.format(t) for t in terms]
        elif col.endswith("_onehot"):
            base = col[: -len("_onehot")]
            idx = modeling.CATEGORY_FEATURES.index(base)
            names += [label.format(base, value) for value in labels[idx]]
        else:
            names.append(col)
    return names
