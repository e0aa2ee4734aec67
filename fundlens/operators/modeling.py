"""Feature pipelines and success classifiers.

Feature stages are fitted on training rows only: the vocabulary (ranked by
total occurrences, ties by term, so the same data always gives the same
indexes), IDF weights, and label indexes of country and currency.  The fitted
stages are stock MLlib models assembled into a ``PipelineModel``, so a saved
model loads with ``PipelineModel.load`` and scores with ``transform``.
Only model-sized data reaches the driver: the vocabulary (capped), label
lists, coefficients and tree nodes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import (ElementwiseProduct, OneHotEncoder, RegexTokenizer, StopWordsRemover, StringIndexer,
                                VectorAssembler)
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import TOKEN_SEPARATOR
from fundlens.operators import text_features as tf
from fundlens.operators.sparse_tree import SparseDecisionTree
from fundlens.session import fresh_path

LABEL = "final_status"
NUMERIC_FEATURES = ("days_campaign", "hours_prepa", "goal")
CATEGORY_FEATURES = ("country2", "currency2")
LOGISTIC_THRESHOLDS = (0.7, 0.3)   # success when p / 0.3 > (1 - p) / 0.7, i.e. p > 0.3
TREE_SEED = 7


@dataclass(frozen=True)
class FeatureSettings:
    min_df: int = 1
    vocab_size: int = tf.MAX_VOCABULARY
    text: str = "text"
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categories: tuple[str, ...] = CATEGORY_FEATURES


@dataclass
class FittedFeatures:
    stages: list[Transformer]
    terms: list[str]
    category_labels: dict[str, list[str]]
    feature_names: list[str]

    def stages_for(self, df: DataFrame) -> list[Transformer]:
        """The stages that ``df`` still needs; rows of :func:`stored_words` have the first ones behind them."""
        return [s for s in self.stages if not (_has_words(df) and isinstance(s, (RegexTokenizer, StopWordsRemover)))]

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(stages=self.stages_for(df)).transform(df)


def text_stages(stop_words: Sequence[str], text: str = "text") -> list[Transformer]:
    tokenizer = RegexTokenizer(inputCol=text, outputCol="tokens", pattern=TOKEN_SEPARATOR,
                               gaps=True, toLowercase=True, minTokenLength=1)
    return [tokenizer, tf.stop_word_remover(stop_words)]


def _has_words(rows: DataFrame) -> bool:
    return "filtered" in rows.columns


def stored_words(rows: DataFrame, stop_words: Sequence[str], text: str = "text") -> DataFrame:
    """Rows with the words of their text in place of all texts, written once for several fits.

    Cutting texts into words takes longer than most steps that follow.  :func:`fit_features` and the
    features it returns take these rows like the original ones.
    """
    if _has_words(rows):
        return rows
    path = fresh_path(rows.sparkSession, "campaign_words")
    cut = PipelineModel(stages=text_stages(stop_words, text)).transform(rows)
    cut.drop("tokens", text, "name", "desc", "keywords").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fit_categories(train: DataFrame, categories: Sequence[str] = CATEGORY_FEATURES) -> list[Transformer]:
    """Label indexes by falling frequency, and their indicators."""
    indexed, onehot = ([f"{c}_{kind}" for c in categories] for kind in ("indexed", "onehot"))
    indexer = StringIndexer(inputCols=list(categories), outputCols=indexed,
                            handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    encoder = OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True)
    return [indexer, encoder.fit(indexer.transform(train.select(*categories).limit(1)))]


def fit_features(train: DataFrame, stop_words: Sequence[str], settings: FeatureSettings = FeatureSettings(),
                 term_statistics: DataFrame | None = None) -> FittedFeatures:
    """Fit every feature stage on ``train``: one pass for the vocabulary and its
    document frequencies (which give the IDF weights), one for the label indexes.

    An empty vocabulary leaves only the numeric and categorical features.
    ``term_statistics`` are those of ``train``, if they are known already.
    """
    stages = text_stages(stop_words, settings.text)
    if term_statistics is None:
        tokenized = train if _has_words(train) else PipelineModel(stages=list(stages)).transform(train)
        term_statistics = tf.term_statistics(tokenized)
    n_docs = train.count()
    vocab = tf.ranked_vocabulary(term_statistics, settings.min_df, settings.vocab_size)
    # Terms and their IDF weights, ln((N + 1) / (df + 1)), in index order; the
    # vocabulary cap bounds what reaches the driver.
    weighted = (vocab.select("index", "term", tf.idf_weight(F.col("df"), n_docs).alias("idf"))
                .orderBy("index").collect())
    terms = [r.term for r in weighted]
    if len(terms) == settings.vocab_size:
        logging.getLogger(__name__).warning("the vocabulary is full: terms rarer than the first %d have no feature", len(terms))
    inputs: list[str] = []
    if terms:
        counter = tf.count_vectorizer(terms, "filtered", "rawFeatures")
        idf = ElementwiseProduct(inputCol="rawFeatures", outputCol="tfidf",
                                 scalingVec=Vectors.dense([r.idf for r in weighted]))
        stages += [counter, idf]
        inputs.append("tfidf")
    onehot_cols = [f"{c}_onehot" for c in settings.categories]
    indexer, encoder_model = fit_categories(train, settings.categories)
    inputs += list(settings.numeric) + onehot_cols
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    stages += [indexer, encoder_model, assembler]
    labels = {c: list(ls) for c, ls in zip(settings.categories, indexer.labelsArray)}
    names = ([f"tfidf:{t}" for t in terms] + list(settings.numeric)
             + [f"{c}={label}" for c in settings.categories for label in labels[c]])
    return FittedFeatures(stages, terms, labels, names)


def logistic(reg_param: float = 0.0, max_iter: int = 20, tol: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                              rawPredictionCol="raw_prediction", probabilityCol="probability",
                              fitIntercept=True, standardization=True, regParam=reg_param,
                              elasticNetParam=0.0, maxIter=max_iter, tol=tol,
                              thresholds=list(LOGISTIC_THRESHOLDS))


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = TREE_SEED) -> SparseDecisionTree:
    return SparseDecisionTree(DecisionTreeClassifier(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction", rawPredictionCol="raw_prediction",
        probabilityCol="probability", impurity="gini", maxDepth=max_depth, maxBins=max_bins,
        minInstancesPerNode=1, minInfoGain=0.0, seed=seed))


def fit_pipeline(train: DataFrame, stop_words: Sequence[str], classifier,
                 settings: FeatureSettings = FeatureSettings()) -> PipelineModel:
    """Features and classifier fitted on ``train`` only, as one PipelineModel."""
    features = fit_features(train, stop_words, settings)
    return PipelineModel(stages=list(features.stages) + [fit_classifier(classifier, features, train)])


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out to all cores, once for all passes of a solver, however few files they came from."""
    session = rows.sparkSession
    return rows.repartition(max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions"))))


def feature_rows(features: FittedFeatures, rows: DataFrame) -> DataFrame:
    """Feature vectors and labels of all rows, kept for several passes; the caller unpersists them."""
    return (features.transform(spread(rows)).select("features", F.col(LABEL).cast("double").alias(LABEL))
            .persist(StorageLevel.MEMORY_AND_DISK))


def fit_classifier(classifier, features: FittedFeatures, train: DataFrame):
    """Fit on features that are computed once and kept for the solver's passes."""
    rows = feature_rows(features, train)
    try:
        return classifier.fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("project_id", "exported_at")) -> DataFrame:
    """Success probability and predicted class per input row."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
