"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and a folder of tables, and
returns documents again; the last returns token pieces with their place in a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlens.llm.mixing import LANGUAGE_SHARES, language_examples, mix_documents
from fundlens.llm.near_duplicates import near_duplicate_groups
from fundlens.llm.packing import pack_documents
from fundlens.llm.passages import remove_repeated_passages
from fundlens.llm.toxicity import score_toxicity, toxicity_model
from fundlens.session import fresh_path


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Null and empty texts stay, and repeated rows share their fate.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return score_toxicity(rows, toxicity_model(docs, labels)).where("predicted = 0").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Rows are told apart by a key of their own, so of rows that share an id one
    stays, and a row without id stays if its group has no other with one.
    """
    path = fresh_path(spark, "keyed")
    # Stored, because the keys must be the same whenever the rows are read.
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    keyed = spark.read.parquet(path)
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "key")
    groups = near_duplicate_groups(keyed.select(place.alias("place"), F.col("row.text").alias("text")), "place")
    first = groups.where("doc_id.key = component_id.key").select("doc_id.key")
    return keyed.join(first, "key", "left_semi").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go.

    What stays of a text keeps its spaces and line breaks.  Null texts and texts without
    words stay as they are.  Rows that share an id never take each other's passages.
    """
    others = [c for c in docs.columns if c != "text"]
    found = remove_repeated_passages(docs.select("doc_id", "text", F.struct(*others).alias("row")), keep_layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = {c: F.col(f"row.`{c}`") for c in others} | {"text": text}
    if "n_chars" in left:
        size = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        left["n_chars"] = F.when(F.col("n_removed") > 0, size).otherwise(left["n_chars"])
    return found.where("n_removed = 0 or n_removed < n_words").select(*(left[c].alias(c) for c in docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages reach their shares of tokens; none is dropped.

    Null and empty texts are used once.
    """
    labelled = language_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    mixed = mix_documents(rows, labelled, LANGUAGE_SHARES, tokenizer_path())
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
