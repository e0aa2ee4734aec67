from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlens.operators import sketches, words
from fundlens.plans import reference_sql
from fundlens.plans import word_jobs as jobs
from tests.helpers import assert_same_rows, duckdb_rows

JOBS = {
    "word_count": jobs.word_frequencies,
    "word_count_trimmed": jobs.trimmed_word_frequencies,
    "word_count_folded": jobs.folded_word_frequencies,
    "top_words": jobs.most_frequent_words,
    "split_words": jobs.line_words,
    "word_count_by_file": jobs.file_word_frequencies,
    "top_words_per_file": jobs.top_file_words,
    "case_variants": jobs.case_variant_words,
    "word_report": jobs.corpus_word_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), base, reference_sql(name))


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_split_variants(spark):
    lines = _lines(spark, ["a  b ", "", "  "])
    got = Counter({r.word: r["count"] for r in words.word_count(lines).collect()})
    assert got == Counter({"a": 1, "": 6, "b": 1})
    trimmed = {r.word: r["count"] for r in words.word_count(lines, trimmed=True).collect()}
    assert trimmed == {"a": 1, "": 2, "b": 1}
    both = {r.word: (r.split, r.trimmed) for r in words.split_and_trimmed_counts(lines).collect()}
    assert both == {"a": (1, 1), "": (6, 2), "b": (1, 1)}


def test_fold_and_rank(spark):
    counts = spark.createDataFrame([("The", 2), ("the", 3), ("b", 2), ("a", 2), ("c", 1)],
                                   "word string, count bigint")
    folded = {r.word: r["count"] for r in words.fold_case(counts).collect()}
    assert folded == {"the": 5, "b": 2, "a": 2, "c": 1}
    top = [(r.rank, r.word) for r in words.ranked_words(counts.where("word <> 'the' and word <> 'The'"), 1).collect()]
    assert top == [(1, "a")]


def test_word_count_law(spark, odd):
    lines = jobs.read_lines(spark, odd)
    total = words.word_count(lines).agg(F.sum("count")).first()[0]
    spaces = lines.agg(F.sum(F.length("value") - F.length(F.regexp_replace("value", " ", ""))),
                       F.count(F.lit(1))).first()
    assert total == spaces[0] + spaces[1]


def test_distinct_estimates_within_five_percent(spark, odd):
    est = jobs.distinct_word_estimates(spark, odd).first()
    _, exact = duckdb_rows(odd, "SELECT (SELECT count(*) FROM (" + reference_sql("word_count") + ")),"
                           " (SELECT count(*) FROM (" + reference_sql("word_count_folded") + "))")
    words_n, folded_n = exact[0]
    assert abs(est.distinct_words - words_n) <= 0.05 * words_n
    assert abs(est.distinct_folded - folded_n) <= 0.05 * folded_n


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_words_bounds(spark, odd, partitions):
    lines = jobs.read_lines(spark, odd).repartition(partitions)
    got = {r.word: r["count"] for r in sketches.frequent_words(lines).collect()}
    _, exact_rows = duckdb_rows(odd, reference_sql("word_count"))
    exact = dict(exact_rows)
    n = sum(exact.values())
    for word, count in exact.items():
        if count > 0.001 * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0005 * n
        assert abs(est - exact[word]) <= 0.0005 * n


def test_words_of_files_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(words, "LINES_PER_TASK", 10)
    # Each line's only word is the number of the task that cuts it.
    monkeypatch.setattr(words, "split_on_spaces", lambda _: F.array(F.spark_partition_id().cast("string")))
    lines = spark.range(60).select(F.lit("f").alias("file_name"), F.format_string("%02d", "id").alias("value")).coalesce(1)
    counts = [r["count"] for r in words.word_count_by_file(lines).collect()]
    assert len(counts) == 6 and max(counts) <= 20
