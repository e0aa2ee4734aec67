"""Toxicity scores from logistic regression over word n-grams and skip-grams.

FTRL-proximal training keeps a learning rate for each feature and sets the
weights of uninformative ones to exactly zero, so the model that scoring
broadcasts is small however many distinct n-grams the texts hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fundlens.llm.text_arrays import ASCII_LOWER, byte_hashes, mix, text_chunks, word_bounds
from fundlens.session import reliable_checkpoint

#: Labelled texts that training uses at most; they are chosen by a hash of their id.
TRAINING_TEXTS = 10_000
PASSES = 10
#: A feature counts from so many texts on.
LEAST_TEXTS = 8
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 0.1
THRESHOLD = 0.7

#: Anything but letters, digits and bytes of longer characters separates words.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = False
_BREAKS[128:] = False


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs with one word between, with the text of each."""
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, offsets, _BREAKS)
    words = byte_hashes(data).of(starts, ends)
    of_text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    features, texts = [words], [of_text]
    for gap in (1, 2):
        near = np.flatnonzero(of_text[gap:] == of_text[:-gap])
        features.append(mix(words[near] * np.uint64(2 * gap + 1) + words[near + gap]))
        texts.append(of_text[near])
    return np.concatenate(features), np.concatenate(texts)


def _distinct_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text, each once."""
    features, of_text = text_features(data, offsets)
    order = np.lexsort((features, of_text))
    features, of_text = features[order], of_text[order]
    new = np.ones(len(features), dtype=bool)
    new[1:] = (features[1:] != features[:-1]) | (of_text[1:] != of_text[:-1])
    return features[new], of_text[new]


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray, size: int, passes: int = PASSES) -> np.ndarray:
    """Weights of ``size`` features; each text lists the features it has, the last one being the bias."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(passes):
        for has, label in zip(features, labels):
            w = weights(z[has], n[has])
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            if abs(slope) > 1e-4:
                seen = n[has]
                z[has] += slope - (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / ALPHA * w
                n[has] = seen + slope * slope
    return weights(z, n)


def train_toxicity(labelled: DataFrame) -> DataFrame:
    """Nonzero ``weight`` of each hashed ``feature``; feature 0 is the bias.

    ``labelled`` has ``text`` and ``label`` (0 or 1) and a bounded number of rows,
    which one task goes through in turn, as the method does.
    Rows without label are left out.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, labels, seen = [], [], np.zeros(1 << 24, dtype=np.int32)
        for rows, data, offsets in text_chunks(batches, "text"):
            chunks.append((data, offsets))
            labels.append(rows.column("label").to_numpy())
            np.add.at(seen, _distinct_features(data, offsets)[0] >> np.uint64(40), 1)
        if not chunks:
            return
        # Features in too few texts go before all are held at once.
        found, texts = [], 0
        for data, offsets in chunks:
            features, of_text = _distinct_features(data, offsets)
            maybe = seen[features >> np.uint64(40)] >= LEAST_TEXTS
            found.append((features[maybe], of_text[maybe] + texts))
            texts += len(offsets) - 1
        features, of_text = (np.concatenate(x) for x in zip(*found))
        known, number, count = np.unique(features, return_inverse=True, return_counts=True)
        common = count >= LEAST_TEXTS
        place = np.cumsum(common) - 1
        use = common[number]
        has = np.split(place[number[use]], np.searchsorted(of_text[use], np.arange(1, texts)))
        bias = int(common.sum())
        weights = fit_ftrl([np.append(x, bias) for x in has], np.concatenate(labels), bias + 1)
        names = np.append(known[common], np.uint64(0)).view(np.int64)
        kept = (weights != 0) | (names == 0)
        yield pa.RecordBatch.from_arrays([pa.array(names[kept]), pa.array(weights[kept])], ["feature", "weight"])

    labelled = labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"))
    return reliable_checkpoint(labelled.repartition(1).mapInArrow(fit, "feature long, weight double"))


def score_toxicity(docs: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) instead of ``text``.

    The model has a bounded number of rows, since its training sample has.  Null
    and empty texts get the score of the bias alone.
    """
    rows = sorted((r.feature % (1 << 64), r.weight) for r in model.collect())
    names = np.array([f for f, _ in rows], dtype=np.uint64)
    weights = np.array([w for _, w in rows])
    bias = weights[names == 0].sum()
    names, weights = names[names != 0], weights[names != 0]
    likely = np.zeros(1 << 20, dtype=bool)
    likely[names >> np.uint64(44)] = True
    shared = docs.sparkSession.sparkContext.broadcast((names, weights, likely))
    schema = T.StructType([*docs.drop("text").schema, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, likely = shared.value
        for rows, data, offsets in text_chunks(batches, "text"):
            total = np.full(rows.num_rows, bias)
            features, of_text = text_features(data, offsets)
            maybe = np.flatnonzero(likely[features >> np.uint64(44)])
            place = np.searchsorted(names, features[maybe])
            hit = np.flatnonzero(names[np.minimum(place, len(names) - 1)] == features[maybe]) if len(names) else []
            if len(hit):
                pairs = np.unique(of_text[maybe[hit]].astype(np.int64) * len(names) + place[hit])
                total += np.bincount(pairs // len(names), weights[pairs % len(names)], rows.num_rows)
            value = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [*rows.drop_columns(["text"]).columns, pa.array(value), pa.array((value >= threshold).astype(np.int32))],
                schema.names)

    return docs.mapInArrow(score, schema)


def held_out(id_column: str = "doc_id", folds: int = 3):
    """Whether a document serves for testing only, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Train on at most ``texts`` labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, from a model fitted to the labels table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
