"""Relations between the words of a corpus: probable typos, and pairs that belong together.

Here a word is a longest run of letters.  It is lower-cased after it has been cut and
counted, so each step works on distinct words or pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import lower_text
from fundlens.session import reliable_checkpoint

LETTERS = r"\p{L}+"
#: Letters of a word whose shortened forms are indexed.
INDEXED = 10


def letter_words(value: str = "value") -> Column:
    return F.regexp_extract_all(F.col(value), F.lit(LETTERS), F.lit(0))


def letter_word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    exact = lines.select(F.explode(letter_words(value)).alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    return exact.groupBy(lower_text("word").alias("word")).agg(F.sum("count").cast("bigint").alias("count"))


def _shortened(words: DataFrame) -> DataFrame:
    """Each word's beginning with none, one or two letters taken out, as ``form``.

    Words that are two edits apart share such a form: of two beginnings that an alignment
    ends at, one is as long as the index looks, and each edit takes one letter from either.
    """
    without_one = lambda c: F.transform(F.sequence(F.lit(1), F.char_length(c)), lambda i: F.concat(
        F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.lit(INDEXED))))
    forms = words.withColumn("form", F.substring("word", 1, INDEXED))
    for _ in range(2):
        forms = forms.withColumn("form", F.explode(F.array_distinct(F.concat(F.array("form"), without_one(F.col("form"))))))
    return forms.distinct()


def probable_typos(counts: DataFrame, times: int = 100, shortest: int = 5) -> DataFrame:
    """Words within two edits of one that is at least ``times`` as frequent, with that word.

    ``counts`` has ``word`` and ``count``.  The suggestion is the word with the fewest
    edits, then the most frequent, then the first.
    """
    counts = reliable_checkpoint(counts)
    most = counts.agg(F.max("count")).first()[0] or 0
    # A word two edits from one of five letters has three or more.
    frequent = _shortened(counts.where((F.col("count") >= times) & (F.char_length("word") >= shortest - 2)))
    rare = _shortened(counts.where((F.col("count") * times <= most) & (F.char_length("word") >= shortest)))
    near = (rare.join(frequent.withColumnsRenamed({"word": "suggestion", "count": "suggestion_count"}), "form")
            .where((F.col("count") * times <= F.col("suggestion_count"))
                   & (F.abs(F.char_length("word") - F.char_length("suggestion")) <= 2)).drop("form").distinct()
            .withColumn("edits", F.levenshtein("word", "suggestion", 2)).where("edits between 1 and 2"))
    best = F.min(F.struct("edits", (-F.col("suggestion_count")).alias("minus"), "suggestion")).alias("best")
    return near.groupBy("word", "count").agg(best).select(
        "word", "count", F.col("best.suggestion").alias("suggestion"), (-F.col("best.minus")).alias("suggestion_count"),
        F.col("best.edits").cast("int").alias("edits"))


def word_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """How often each word is directly followed by each other one in a line."""
    words = lines.select(letter_words(value).alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first"),
                         F.slice("words", F.lit(2), F.size("words") - 1).alias("second"))
    exact = words.select(F.inline(pairs)).groupBy("first", "second").agg(F.count("*").alias("count"))
    return (exact.groupBy(lower_text("first").alias("first"), lower_text("second").alias("second"))
            .agg(F.sum("count").cast("bigint").alias("count")))


def phrases(pairs: DataFrame, least_count: int = 5, least_g2: float = 10.83) -> DataFrame:
    """Pairs that stand together more often than chance explains, by log-likelihood.

    ``g2`` compares the four counts of pairs with and without either word with what
    independent words would give; 10.83 is exceeded by chance once in a thousand.
    """
    pairs = reliable_checkpoint(pairs)
    total = float(pairs.agg(F.sum("count")).first()[0] or 0)
    begins = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("b"))
    both, a, b, n = F.col("count").cast("double"), F.col("a"), F.col("b"), F.lit(total)
    cells = [(both, a, b), (a - both, a, n - b), (b - both, n - a, b), (n - a - b + both, n - a, n - b)]
    g2 = 2 * sum((F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells), F.lit(0.0))
    return (pairs.where(F.col("count") >= least_count).join(begins, "first").join(ends, "second")
            .select("first", "second", "count", (a * b / n).alias("expected"), g2.alias("g2"))
            .where((F.col("count") > F.col("expected")) & (F.col("g2") >= least_g2)))
