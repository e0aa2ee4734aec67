"""Word-count jobs over the ``text_lines`` table (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import sketches, word_relations, words
from fundlens.sources import read_table
from fundlens.sources.text_files import read_text_folder


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text_lines table."""
    return read_table(spark, base_dir, "text_lines")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive count of every space-separated word (the empty word included)."""
    return words.word_count(read_lines(spark, base_dir))


def trimmed_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts without the empty pieces at line ends."""
    return words.word_count(read_lines(spark, base_dir), trimmed=True)


def folded_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts merged by lower-cased form."""
    return words.fold_case(words.word_count(read_lines(spark, base_dir)))


def most_frequent_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words, ties by code point."""
    return words.ranked_words(words.word_count(read_lines(spark, base_dir)), k)


def line_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line and space-separated piece, with its position."""
    return words.split_words(read_lines(spark, base_dir))


def file_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word counts per source file."""
    return words.word_count_by_file(read_lines(spark, base_dir))


def top_file_words(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent non-empty words of every file."""
    return words.top_words_per_file(words.word_count_by_file(read_lines(spark, base_dir)), k)


def case_variant_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased forms reached by several distinct words, with their totals."""
    return words.case_variants(words.word_count(read_lines(spark, base_dir)))


def distinct_word_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct words, case-sensitive and folded."""
    return words.approx_distinct_words(read_lines(spark, base_dir))


def frequent_word_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words above 0.1% of all words, with over-estimates bounded by 0.05%."""
    return sketches.frequent_words(read_lines(spark, base_dir))


def corpus_word_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The top words under the four counting variants."""
    return words.word_report(read_lines(spark, base_dir), k)


def text_folder_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of all plain-text files in a folder.

    ``folded_count`` is the count over all words with the same lower-cased form.
    """
    counts = words.word_count(read_text_folder(spark, folder))
    forms = Window.partitionBy(F.lower("word"))
    return counts.select("word", "count", F.sum("count").over(forms).alias("folded_count"))


def probable_word_typos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare words that are probably misspellings of a frequent one."""
    return word_relations.probable_typos(word_relations.letter_word_counts(read_lines(spark, base_dir)))


def corpus_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that stand together far more often than chance explains."""
    return word_relations.phrases(word_relations.word_pairs(read_lines(spark, base_dir)))
