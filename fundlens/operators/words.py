"""Word frequencies of text lines.

Words are the pieces of a line cut at every U+0020.  Counting is a
partial-then-final hash aggregate, so frequent words (the empty word, 'the')
are combined inside each map task before the shuffle; folding case is a second
aggregate over distinct words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import lower_text, split_on_spaces, split_on_spaces_trimmed
from fundlens.operators.ranking import top_k, top_k_per_group
from fundlens.session import reliable_checkpoint

#: Words of one file rarely repeat, so a task keeps nearly all words of this many lines in memory.
LINES_PER_TASK = 250_000


def _count() -> Column:
    return F.count(F.lit(1)).alias("count")


def words(lines: DataFrame, trimmed: bool = False, value: str = "value") -> DataFrame:
    splitter = split_on_spaces_trimmed if trimmed else split_on_spaces
    return lines.select(F.explode(splitter(value)).alias("word"))


def word_count(lines: DataFrame, trimmed: bool = False, value: str = "value") -> DataFrame:
    """Case-sensitive frequency of every word (the empty word included)."""
    return words(lines, trimmed, value).groupBy("word").agg(_count())


def fold_case(counts: DataFrame) -> DataFrame:
    """Merge counts of words that lower-case to the same form."""
    return (counts.groupBy(lower_text("word").alias("word"))
            .agg(F.sum("count").cast("bigint").alias("count")))


def ranked_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k words by count, ties by word in code-point order."""
    return (top_k(counts, [F.desc("count"), F.asc("word")], k)
            .select(F.col("rank").cast("int"), "word", "count"))


def split_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line and piece with the piece's 0-based position."""
    return lines.select("file_name", "line_no",
                        F.posexplode(split_on_spaces(value)).alias("position", "word"))


def word_count_by_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """Case-sensitive frequency of every word of each file, counted in tasks of bounded size.

    Lines of a file stay together, unless it is a large one, so that its words add up before the shuffle.
    """
    lines = lines.select("file_name", value)
    tasks = -(-lines.count() // LINES_PER_TASK)
    dealt = lines.repartitionByRange(tasks, "file_name", value) if tasks > 1 else lines
    return (dealt.select("file_name", F.explode(split_on_spaces(value)).alias("word"))
            .groupBy("file_name", "word").agg(_count()))


def top_words_per_file(by_file: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent non-empty words of each file.

    The window's row limit is applied partially before the shuffle, so even
    a file holding a large share of all lines sends at most k rows per map task.
    """
    ranked = top_k_per_group(by_file.where(F.col("word") != ""), ["file_name"],
                             [F.desc("count"), F.asc("word")], k)
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "count")


def case_variants(counts: DataFrame) -> DataFrame:
    """Lower-cased forms reached by at least two distinct words."""
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("word").alias("word")))
    return (counts.groupBy(lower_text("word").alias("folded"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_forms"),
                 F.sum("count").cast("bigint").alias("total"), top.alias("_top"))
            .where(F.col("n_forms") >= 2)
            .select("folded", "n_forms", "total", F.col("_top.word").alias("top_form")))


def approx_distinct_words(lines: DataFrame, relative_error: float = 0.01,
                          value: str = "value") -> DataFrame:
    """HyperLogLog++ estimates of distinct words, case-sensitive and folded."""
    w = words(lines, value=value)
    return w.agg(F.approx_count_distinct("word", relative_error).alias("distinct_words"),
                 F.approx_count_distinct(lower_text("word"), relative_error).alias("distinct_folded"))


def trimmed_piece_count(col: Column | str) -> Column:
    """How many pieces the trailing-trimmed split keeps, without splitting."""
    v = F.col(col) if isinstance(col, str) else col
    t = F.rtrim(v)
    spaces = F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))
    return F.when(v == "", F.lit(1)).when(t == "", F.lit(0)).otherwise(spaces + 1)


def split_and_trimmed_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Both counting variants from one scan and one shuffle.

    The trimmed pieces of a line are a prefix of its space-split pieces, so
    each piece carries a flag telling whether it is inside that prefix.
    """
    # The kept count is computed per line before exploding; in the same
    # projection as the generator it would be evaluated once per word.
    per_line = lines.select(F.col(value).alias("_v"), trimmed_piece_count(value).alias("kept"))
    pieces = per_line.select(F.posexplode(split_on_spaces("_v")).alias("pos", "word"), "kept")
    return (pieces.groupBy("word")
            .agg(F.count(F.lit(1)).alias("split"),
                 F.count_if(F.col("pos") < F.col("kept")).alias("trimmed")))


def word_report(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """Top k words under four variants: space-split, trailing-trimmed, and both folded.

    The input is scanned and aggregated once; the per-word counts (distinct
    words only) are checkpointed, then the four rankings come from one window
    whose row limit is applied before its shuffle.
    """
    both = reliable_checkpoint(split_and_trimmed_counts(lines, value))
    direct = both.select(F.inline(F.array(
        F.struct(F.lit("split").alias("variant"), F.col("word"), F.col("split").alias("count")),
        F.struct(F.lit("trimmed").alias("variant"), F.col("word"), F.col("trimmed").alias("count")))))
    folded = (direct.groupBy(F.concat(F.col("variant"), F.lit("_folded")).alias("variant"),
                             lower_text("word").alias("word"))
              .agg(F.sum("count").cast("bigint").alias("count")))
    counts = direct.unionByName(folded).where(F.col("count") > 0)
    ranked = top_k_per_group(counts, ["variant"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("variant", F.col("rank").cast("int"), "word", "count")
