"""The stages of the corpus pipeline on documents made up here, with awkward columns and rows."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Columns whose names the stages use themselves.
CLASHES = ["score", "predicted", "body", "kept", "n_words", "expected", "rate", "copies", "copy", "row", "key", "part"]
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHES)


def rows_of(texts):
    return [(i, t, lang, None if t is None else len(t), *CLASHES) for i, t, lang in texts]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two made-up languages; made-up insults mark the toxic texts."""
    rng = random.Random(12)
    words = {"en": [f"word{i}" for i in range(300)], "de": [f"wort{i}" for i in range(300)]}
    prose = lambda lang, n=60: "\n".join(" ".join(rng.choice(words[lang]) for _ in range(12)) for _ in range(n // 12))
    texts, toxic = [], {}
    for i in range(500):
        lang = "de" if i % 5 == 0 else "en"
        toxic[i] = int(i % 4 == 1)
        texts.append((i, prose(lang) + (" you zorgface blimp" if toxic[i] else ""), lang))
    shared = prose("en", 24)
    texts += [(600, f"{prose('en')}\n{shared}\n\n{prose('en')}", "en"), (601, f"{prose('en')}\n{shared}\n\nlast  words\there", "en"),
              (602, shared, "en"), (603, None, None), (604, "", "en"), (605, texts[0][1], "de"), (None, "no id at all", "en")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t for i, t, _ in texts}, toxic


def test_every_stage_keeps_columns_and_clean_documents(spark, corpus):
    folder, texts, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.schema.names == docs.schema.names
    left = {r.doc_id for r in clean.collect()}
    assert left == {i for i in texts if not toxic.get(i)}

    alone = corpus_pipeline.drop_repeated_passages(spark, docs, folder)
    assert alone.schema.names == docs.schema.names
    found = {r.doc_id: r for r in alone.collect()}
    # The second text loses the passage and keeps its own line breaks; those that are nothing but a copy go.
    before = texts[601].split("\n")
    assert found[601].text == "\n".join(before[:5]) + "\nlast  words\there" and found[601].n_chars == len(found[601].text)
    assert set(texts) - set(found) == {602, 605}
    assert all(r.text == texts[i] and r.kept == "kept" for i, r in found.items() if i != 601)

    mixed = corpus_pipeline.mix_languages(spark, docs, folder)
    assert mixed.schema.names == docs.schema.names
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == set(texts)


def test_run_packs_what_the_stages_keep(spark, corpus):
    folder, texts, toxic = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    # Of equal texts and of those without words one stays.
    gone = {i for i in texts if toxic.get(i)} | {602, 604, 605}
    assert {r.doc_id for r in packed} == set(texts) - gone
    used = Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048


def test_stages_take_an_empty_table(spark, corpus):
    folder, *_ = corpus
    nothing = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_language_mix_learns_from_every_labelled_text(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    docs = spark.range(5000).selectExpr("id as doc_id", "'two words' as text", "'en' as lang")
    spark.range(5000).selectExpr("id as doc_id", "1 as quality", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    learned = []

    def mix(rows, labelled, *_):
        learned.append(labelled.count())
        return rows.withColumn("copies", F.lit(1))
    monkeypatch.setattr(corpus_pipeline, "mix_documents", mix)
    assert corpus_pipeline.mix_languages(spark, docs, folder).count() == 5000 and learned == [5000]
