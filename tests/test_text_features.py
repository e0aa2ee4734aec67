import math

import pytest

from fundlens.functions.text import remove_stop_words, tokenize
from fundlens.operators import text_features as tf
from fundlens.plans import feature_jobs as jobs
from fundlens.plans import reference_sql
from tests.helpers import assert_same_rows

JOBS = {
    "tokenize_text": jobs.text_tokens,
    "remove_stop_words": jobs.filtered_tokens,
    "text_vocabulary": jobs.text_vocabulary_table,
    "vocabulary_size_by_min_df": jobs.vocabulary_sizes_table,
    "term_counts": jobs.term_count_table,
    "inverse_document_frequency": jobs.idf_table,
    "tfidf_vectors": jobs.tfidf_table,
    "top_tfidf_terms_per_campaign": jobs.top_tfidf_terms,
    "top_terms_by_outcome": jobs.outcome_terms,
    "index_categories": jobs.category_index_table,
}


def test_tokenize_and_stop_words(spark):
    df = spark.createDataFrame([("Café_x d'été 3D!",), ("the cat cat",), ("",)], "text string")
    rows = df.select(tokenize("text").alias("t")).select(
        "t", remove_stop_words("t", ["the", "don't"]).alias("f")).collect()
    assert rows[0].t == ["caf", "_x", "d", "t", "3d"]
    assert rows[1].f == ["cat", "cat"]
    assert rows[2].t == []


def test_vocabulary_and_idf_example(spark):
    docs = spark.createDataFrame([(["z", "y", "x", "x"],), (["x", "w"],), (["x", "v"],)],
                                 "filtered array<string>")
    vocab = tf.vocabulary(docs)
    assert [(r["index"], r.term) for r in vocab.orderBy("index").collect()] == \
        [(0, "x"), (1, "v"), (2, "w"), (3, "y"), (4, "z")]
    idf = {r.term: r.idf for r in tf.inverse_document_frequency(vocab, 3).collect()}
    assert idf["x"] == 0.0 and all(math.isclose(idf[t], math.log(2)) for t in "vwyz")


def test_empty_vocabulary_is_an_error():
    with pytest.raises(ValueError):
        tf.count_vectorizer([])


def test_vocabulary_sizes_never_grow(spark, odd):
    sizes = [r.n_terms for r in jobs.vocabulary_sizes_table(spark, odd).orderBy("min_df").collect()]
    assert sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("k", [1, 7, 50, 1000])
def test_large_k_ranking_matches_small_k_path(spark, k):
    from pyspark.sql import functions as F

    from fundlens.operators.ranking import first_k_ranked, top_k
    # Made-up term statistics with many ties.
    stats = spark.range(600).select(F.concat(F.lit("t"), (F.col("id") * 7919 % 600).cast("string")).alias("term"),
                                    (F.col("id") % 13).alias("tf")).repartition(5)
    order = [F.desc("tf"), F.asc("term")]
    fast = first_k_ranked(stats, order, k)
    slow = top_k(stats, order, k)
    assert sorted(tuple(r) for r in fast.select("rank", "term", "tf").collect()) == \
        sorted(tuple(r) for r in slow.select("rank", "term", "tf").collect())
    assert fast.count() == min(k, 600)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_assembled_features_match_reference_sql(spark, request, folder):
    from fundlens.plans import model_jobs
    base = request.getfixturevalue(folder)
    assert_same_rows(model_jobs.assembled_feature_entries(spark, base), base,
                     reference_sql("assemble_features"))


def test_term_outcome_association_of_a_known_table(spark):
    from fundlens.operators.text_features import term_outcome_association
    # Made-up documents: "x" is in 1 of 4 failed and 3 of 4 succeeded ones, "all" in every one.
    rows = [(0, ["x", "x", "all"])] + [(0, ["all"])] * 3 + [(1, ["all", "x"])] * 3 + [(1, ["all"])]
    found = term_outcome_association(spark.createDataFrame(rows, "final_status int, filtered array<string>"))
    assert {tuple(r) for r in found.collect()} == {("x", 1, 3, 0.75, 2.0), ("all", 4, 4, 0.5, 0.0)}
