"""Text features of prepared campaigns in long form.

Tokens are lower-cased pieces of ``text`` between runs of characters other
than ASCII letters, digits and underscore; stop words are then removed.  The
vocabulary keeps terms found in at least ``min_df`` documents, ranked by total
occurrences then by term, capped at ``max_size`` terms; that cap bounds every
table derived from it, which is why the vocabulary may be broadcast.
Documents are rows: repeated rows count as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import tokenize
from fundlens.functions.vectors import vector_entries
from fundlens.operators.ranking import first_k_ranked, top_k_per_group
from fundlens.session import reliable_checkpoint

MAX_VOCABULARY = 262_144
DOC_KEYS = ["project_id", "exported_at"]


def with_tokens(prepared: DataFrame, text: str = "text") -> DataFrame:
    return prepared.withColumn("tokens", tokenize(text))


def stop_word_remover(stop_words: Iterable[str], input_col: str = "tokens",
                      output_col: str = "filtered") -> StopWordsRemover:
    """MLlib's remover: a hash-set lookup per token, case-insensitive."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=sorted({w.lower() for w in stop_words}),
                            caseSensitive=False, locale="en_US")


def with_filtered_tokens(prepared: DataFrame, stop_words: Iterable[str], text: str = "text") -> DataFrame:
    """Tokens and stop-word-filtered tokens, by the same stages the models use."""
    return stop_word_remover(stop_words).transform(with_tokens(prepared, text))


def tokens_long(docs: DataFrame, column: str = "tokens") -> DataFrame:
    """One row per document and token with its 0-based position."""
    return docs.select(*DOC_KEYS, F.posexplode(column).alias("position", "token")) \
        .select(*DOC_KEYS, F.col("position").cast("int"), "token")


def term_statistics(docs: DataFrame, column: str = "filtered") -> DataFrame:
    """Per term: tf (occurrences) and df (documents holding it), in one pass.

    Each document lists its tokens and then its distinct terms, and the position
    tells the two apart, so no document key is needed and one aggregation counts both.
    """
    tokens = F.col(column)
    listed = docs.select(F.size(tokens).alias("_size"), F.concat(tokens, F.array_distinct(tokens)).alias("_listed"))
    return (listed.select("_size", F.posexplode("_listed").alias("_position", "term")).groupBy("term")
            .agg(F.count_if(F.col("_position") < F.col("_size")).alias("tf"),
                 F.count_if(F.col("_position") >= F.col("_size")).alias("df")))


def vocabulary(docs: DataFrame, min_df: int = 1, max_size: int = MAX_VOCABULARY,
               column: str = "filtered") -> DataFrame:
    """index, term, tf, df of the kept terms, index 0 the most frequent."""
    return ranked_vocabulary(term_statistics(docs, column), min_df, max_size)


def ranked_vocabulary(statistics: DataFrame, min_df: int = 1, max_size: int = MAX_VOCABULARY) -> DataFrame:
    """The vocabulary that follows from the statistics of all terms."""
    ranked = first_k_ranked(statistics.where(F.col("df") >= min_df), [F.desc("tf"), F.asc("term")], max_size, rank_col="_rank")
    return ranked.select((F.col("_rank") - 1).cast("int").alias("index"), "term", "tf", "df")


def fitted_vocabulary(docs: DataFrame, min_df: int = 1, max_size: int = MAX_VOCABULARY,
                      column: str = "filtered") -> DataFrame:
    """The vocabulary computed once and checkpointed (it is bounded by
    ``max_size``), so every later use reads it instead of re-tokenizing."""
    return reliable_checkpoint(vocabulary(docs, min_df, max_size, column))


def vocabulary_sizes(docs: DataFrame, min_dfs: Iterable[int], max_size: int = MAX_VOCABULARY,
                     column: str = "filtered") -> DataFrame:
    """Number of terms kept at each minimum document frequency, from one pass."""
    stats = term_statistics(docs, column)
    mins = sorted(set(min_dfs))
    counts = stats.agg(*[F.count_if(F.col("df") >= m).alias(f"m{m}") for m in mins])
    rows = F.array(*[F.struct(F.lit(m).alias("min_df"),
                              F.least(F.col(f"m{m}"), F.lit(max_size)).cast("bigint").alias("n_terms"))
                     for m in mins])
    return counts.select(F.inline(rows))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The kept terms in index order; bounded by the vocabulary cap."""
    return [r.term for r in vocab.orderBy("index").select("term").collect()]


def count_vectorizer(terms: list[str], input_col: str = "filtered",
                     output_col: str = "rawFeatures") -> CountVectorizerModel:
    """A counting model over a fixed, deterministically ordered vocabulary."""
    if not terms:
        raise ValueError("the vocabulary is empty: no term reaches the minimum document frequency")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def term_counts(docs: DataFrame, vocab: DataFrame, terms: list[str] | None = None,
                column: str = "filtered") -> DataFrame:
    """Per document and vocabulary term present in it: index, term and count."""
    terms = terms if terms is not None else vocabulary_terms(vocab)
    counted = count_vectorizer(terms, column, "_counts").transform(docs)
    entries = counted.select(*DOC_KEYS, F.inline(vector_entries("_counts")))
    names = F.broadcast(vocab.select(F.col("index").alias("position"), "term"))
    return (entries.join(names, "position")
            .select(*DOC_KEYS, F.col("position").cast("int").alias("term_index"), "term",
                    F.col("value").cast("bigint").alias("count")))


def idf_weight(df: Column, n_docs: int) -> Column:
    """ln((N + 1) / (df + 1)); zero for a term in every document."""
    return F.log((F.lit(n_docs) + 1.0) / (df + 1.0))


def inverse_document_frequency(vocab: DataFrame, n_docs: int) -> DataFrame:
    return vocab.select("term", "df", idf_weight(F.col("df"), n_docs).alias("idf"))


def tfidf_long(docs: DataFrame, vocab: DataFrame, n_docs: int, terms: list[str] | None = None,
               column: str = "filtered") -> DataFrame:
    """count x idf per document and vocabulary term, unnormalised (zero weights kept).

    One broadcast join (position to term and weight) over the vocabulary,
    which the vocabulary cap bounds.
    """
    terms = terms if terms is not None else vocabulary_terms(vocab)
    counted = count_vectorizer(terms, column, "_counts").transform(docs)
    entries = counted.select(*DOC_KEYS, F.inline(vector_entries("_counts")))
    weights = F.broadcast(vocab.select(F.col("index").alias("position"), "term",
                                       idf_weight(F.col("df"), n_docs).alias("idf")))
    return (entries.join(weights, "position")
            .select(*DOC_KEYS, F.col("position").cast("int").alias("term_index"), "term",
                    (F.col("value") * F.col("idf")).alias("weight")))


def top_terms_per_document(docs: DataFrame, vocab: DataFrame, n_docs: int, k: int = 3,
                           terms: list[str] | None = None, column: str = "filtered") -> DataFrame:
    """The k terms of largest positive TF-IDF weight in each document.

    Each row gets an identifier fixed by its position in the input splits, so
    repeated rows stay separate documents; a document's terms are few, so the
    per-document window never gathers much in one place.
    """
    terms = terms if terms is not None else vocabulary_terms(vocab)
    with_id = docs.withColumn("_doc", F.monotonically_increasing_id())
    counted = count_vectorizer(terms, column, "_counts").transform(with_id)
    entries = counted.select("_doc", *DOC_KEYS, F.inline(vector_entries("_counts")))
    weights = F.broadcast(vocab.select(F.col("index").alias("position"), "term",
                                       idf_weight(F.col("df"), n_docs).alias("idf")))
    scored = (entries.join(weights, "position")
              .select("_doc", *DOC_KEYS, "term", (F.col("value") * F.col("idf")).alias("weight"))
              .where(F.col("weight") > 0))
    ranked = top_k_per_group(scored, ["_doc"], [F.desc("weight"), F.asc("term")], k)
    return ranked.select(*DOC_KEYS, F.col("rank").cast("int"), "term", "weight")


def top_terms_by_outcome(docs: DataFrame, k: int = 20, label: str = "final_status",
                         column: str = "filtered") -> DataFrame:
    """Per label, the k terms held by the most documents and their share."""
    per_label = docs.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    term_df = (docs.select(label, F.explode(F.array_distinct(column)).alias("term"))
               .groupBy(label, "term").agg(F.count(F.lit(1)).alias("df")))
    ranked = top_k_per_group(term_df, [label], [F.desc("df"), F.asc("term")], k)
    # One row per label value: a tiny, bounded side.
    return (ranked.join(F.broadcast(per_label), label)
            .select(F.col(label).cast("int").alias(label), F.col("rank").cast("int"), "term", "df",
                    (F.col("df") / F.col("_rows")).alias("share")))


def category_indexes(prepared: DataFrame, columns: Iterable[str] = ("country2", "currency2")) -> DataFrame:
    """Label indexes by falling frequency, ties by label; NULL is not a label."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))
                      for c in columns])
    counts = (prepared.select(F.inline(pairs)).where(F.col("label").isNotNull())
              .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("count")))
    # Labels per column are few (countries, currencies), so one window task
    # per column stays small.
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("label"))
    return counts.select("column_name", "label",
                         (F.row_number().over(order) - 1).cast("int").alias("index"), "count")


def term_outcome_association(filtered: DataFrame, label: str = "final_status") -> DataFrame:
    """How strongly each term separates failed (0) from succeeded (1) documents.

    ``chi_squared`` is the Pearson statistic of documents by outcome and by whether
    they hold the term; it is 0 where either side has only one value.
    """
    totals = filtered.agg(F.count_if(F.col(label) == 0).alias("all_failed"), F.count_if(F.col(label) == 1).alias("all_succeeded"))
    held = (filtered.select(label, F.explode(F.array_distinct("filtered")).alias("term")).groupBy("term")
            .agg(F.count_if(F.col(label) == 0).alias("n_failed"), F.count_if(F.col(label) == 1).alias("n_succeeded")))
    # The totals are a single row.
    table = held.join(F.broadcast(totals))
    a, b = F.col("n_failed").cast("double"), F.col("n_succeeded").cast("double")
    c, d = F.col("all_failed") - a, F.col("all_succeeded") - b
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    return table.select("term", "n_failed", "n_succeeded", (b / (a + b)).alias("success_rate"),
                        F.when(margins == 0, 0.0).otherwise((a + b + c + d) * (a * d - b * c) ** 2 / F.nullif(margins, F.lit(0.0)))
                        .alias("chi_squared"))
