"""Text and categorical feature jobs over prepared campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import keyword_rules, topics
from fundlens.operators import text_features as tf
from fundlens.operators.cleaning import converted, label_is_valid
from fundlens.operators.drift import feature_drift
from fundlens.operators.versions import current_versions
from fundlens.plans.campaign_jobs import prepared_campaigns, read_campaigns
from fundlens.sources import read_table
from fundlens.sources.stop_words import stop_word_list

# Minimum document frequencies reported: 1 and 5, then the logistic tuning grid.
TUNING_MIN_DFS = (1, 5, 55, 75, 95)


def stop_words(spark: SparkSession, base_dir: str) -> list[str]:
    """The stop-word list (small and fixed)."""
    return stop_word_list(read_table(spark, base_dir, "stop_words"))


def filtered_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared campaigns with their tokens and stop-word-filtered tokens."""
    return tf.with_filtered_tokens(prepared_campaigns(spark, base_dir), stop_words(spark, base_dir))


def text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens of every prepared campaign, with positions."""
    return tf.tokens_long(tf.with_tokens(prepared_campaigns(spark, base_dir)), "tokens")


def filtered_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens left after stop-word removal, with positions in the filtered list."""
    return tf.tokens_long(filtered_documents(spark, base_dir), "filtered")


def text_vocabulary_table(spark: SparkSession, base_dir: str, min_df: int = 1) -> DataFrame:
    """Vocabulary with total and document frequencies and a stable index."""
    return tf.vocabulary(filtered_documents(spark, base_dir), min_df)


def vocabulary_sizes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of terms kept at each reported minimum document frequency."""
    return tf.vocabulary_sizes(filtered_documents(spark, base_dir), TUNING_MIN_DFS)


def term_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the count of every vocabulary term it holds."""
    docs = filtered_documents(spark, base_dir)
    return tf.term_counts(docs, tf.fitted_vocabulary(docs))


def document_count(spark: SparkSession, base_dir: str) -> int:
    """Prepared rows; counting them needs no tokenizing."""
    return prepared_campaigns(spark, base_dir).count()


def idf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term."""
    docs = filtered_documents(spark, base_dir)
    return tf.inverse_document_frequency(tf.vocabulary(docs), document_count(spark, base_dir))


def tfidf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unnormalised TF-IDF weight per document and vocabulary term."""
    docs = filtered_documents(spark, base_dir)
    return tf.tfidf_long(docs, tf.fitted_vocabulary(docs), document_count(spark, base_dir))


def top_tfidf_terms(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k terms of largest positive TF-IDF weight in each document."""
    docs = filtered_documents(spark, base_dir)
    vocab = tf.fitted_vocabulary(docs)
    return tf.top_terms_per_document(docs, vocab, document_count(spark, base_dir), k)


def outcome_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per label, the terms held by the most documents and their share."""
    return tf.top_terms_by_outcome(filtered_documents(spark, base_dir), k)


def category_index_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and currency label indexes by falling frequency."""
    return tf.category_indexes(prepared_campaigns(spark, base_dir))


def term_association_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association of every term with the outcome of prepared campaigns."""
    return tf.term_outcome_association(filtered_documents(spark, base_dir))


def feature_drift_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each export year's campaigns differ from all earlier ones, feature by feature."""
    return feature_drift(filtered_documents(spark, base_dir))


def campaign_topic_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics of every project's current title, description and keywords."""
    projects = current_versions(read_campaigns(spark, base_dir))
    texts = projects.select("project_id", F.concat_ws(" ", "name", "desc", "keywords").alias("text"))
    return topics.text_topics(texts, stop_words(spark, base_dir))


def keyword_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent keyword combinations of projects with an outcome, and their success."""
    projects = current_versions(read_campaigns(spark, base_dir)).where(label_is_valid())
    return keyword_rules.keyword_rules(projects.select("keywords", converted("final_status").alias("final_status")),
                                       stop_words(spark, base_dir))
