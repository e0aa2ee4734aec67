"""Mixing of documents so that the tokens of each domain meet target shares.

A classifier learnt from labelled texts gives every document a probability for each
domain.  Each document then gets a rate, the number of times it is used.  Projected
gradient steps fit the rates, which never fall below a floor, so that the expected
tokens of each domain approach their targets in the least-squares sense.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.packing import word_encoder
from fundlens.llm.text_arrays import ASCII_LOWER, byte_hashes, text_chunks, word_bounds
from fundlens.session import reliable_checkpoint

#: Word features of the classifier.
FEATURES = 1 << 18
STEPS = 30
#: Steps end once no domain is further from its target than this share of all tokens.
TOLERANCE = 1e-4


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts and the number of words in each."""
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    return (byte_hashes(data).of(starts, ends) % np.uint64(FEATURES)).astype(np.int64), np.diff(first)


def domain_weights(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Naive Bayes log weights, a row for each feature and a column for each domain.

    ``labelled`` has ``text`` and ``domain``.  The table of counts has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), FEATURES), np.int64)
        for rows, data, offsets in text_chunks(batches, "text"):
            features, words = _word_features(data, offsets)
            domain = np.array([domains.index(d) for d in rows.column("domain").to_pylist()])
            np.add.at(total, (np.repeat(domain, words), features), 1)
        domain, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(domain), pa.array(feature), pa.array(total[domain, feature])], ["domain", "feature", "n"])

    counts = (labelled.where(F.col("domain").isin(domains)).select("text", "domain")
              .mapInArrow(count, "domain long, feature long, n long").groupBy("domain", "feature").agg(F.sum("n").alias("n")))
    found = counts.toArrow()
    table = np.full((FEATURES, len(domains)), 0.1)
    table[found["feature"].to_numpy(), found["domain"].to_numpy()] += found["n"].to_numpy()
    return np.log(table / table.sum(0))


def expected_tokens(docs: DataFrame, weights: np.ndarray, tokenizer_path: str | None = None) -> DataFrame:
    """The columns of ``docs`` with ``expected``, the expected tokens in each domain.

    They add up to the ids of the text and its end, or to its words if there is no tokenizer.
    A text without words spreads evenly, with no tokens at all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    domains = weights.shape[1]
    names = [*docs.columns, "expected"]
    schema = docs.select("*", F.array(F.lit(0.0)).alias("expected")).schema

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        encoder = word_encoder(tokenizer_path) if tokenizer_path else None
        for rows, data, offsets in text_chunks(batches, "text"):
            features, words = _word_features(data, offsets)
            total = np.zeros((rows.num_rows, domains))
            some = np.flatnonzero(words)
            if len(some):
                total[some] = np.add.reduceat(weights[features], (np.cumsum(words) - words)[some])
            chance = np.exp(total - total.max(1, keepdims=True))
            tokens = words
            if encoder is not None:
                tokens = np.array([len(encoder.encode(data[a:b].tobytes())) + 1 if n else 0
                                   for a, b, n in zip(offsets, offsets[1:], words)])
            chance *= (tokens / chance.sum(1))[:, None]
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(chance) + 1) * domains, pa.int32()),
                                              pa.array(chance.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, values], names)

    return docs.mapInArrow(expect, schema)


def _rate(expected, slopes: list[np.ndarray], floor: float):
    """The rate after the given steps from 1, each projected back onto the floor."""
    rate = F.lit(1.0)
    size = F.greatest(F.aggregate(expected, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
    for slope in slopes:
        pull = sum((expected[i] * float(s) for i, s in enumerate(slope)), F.lit(0.0)) / size
        rate = F.greatest(rate - pull, F.lit(floor))
    return rate


def fit_rates(expected: DataFrame, target: np.ndarray, floor: float = 0.0, steps: int = STEPS) -> DataFrame:
    """Add ``rate`` to rows with ``expected`` so that rate times expected sums to the targets.

    Only one number for each domain returns to the driver in a step.  Rates follow
    from those numbers, so a lost task repeats them exactly.  Steps are scaled by the
    number of tokens of a document, which lets long and short ones move alike.
    """
    domains = len(target)
    slopes: list[np.ndarray] = []
    step = None
    rate = F.lit(1.0)
    for _ in range(steps):
        slim = expected.select("expected", rate.alias("rate"))
        size = F.greatest(F.aggregate("expected", F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
        row = slim.agg(*(F.coalesce(F.sum(F.col("expected")[i] * F.col("rate")), F.lit(0.0)) for i in range(domains)),
                       *(F.coalesce(F.sum(F.col("expected")[i] ** 2 / size), F.lit(0.0)) for i in range(domains))).first()
        reached, bend = np.array(row[:domains]), np.array(row[domains:])
        miss = reached - target
        if np.abs(miss).max() <= TOLERANCE * max(target.sum(), 1):
            break
        if step is None:
            step = 1 / np.maximum(bend, 1)
        slopes.append(miss * step)
        rate = _rate(F.col("expected"), slopes, floor)
    return expected.withColumn("rate", rate)


def mix_documents(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float],
                  tokenizer_path: str | None = None) -> DataFrame:
    """Add ``rate`` and ``copies`` to documents so that domains reach the given shares of tokens.

    The total grows until no domain has to shrink, so every document is used at least
    once and none is lost.  ``copies`` rounds the rate up or down by a hash of the
    document, in proportion to its fraction.  Also adds ``expected``, the tokens the
    document is expected to hold in each domain, in alphabetical order.  Tokens are those
    that the tokenizer finds in each document, or words if there is none.  Null and
    empty texts keep rate 1.  Repeated rows get the same rate, and other columns stay.
    """
    domains = sorted(shares)
    weights = domain_weights(labelled, domains)
    expected = reliable_checkpoint(expected_tokens(docs, weights, tokenizer_path).drop("text"))
    sums = expected.agg(*(F.coalesce(F.sum(F.col("expected")[i]), F.lit(0.0)) for i in range(len(domains)))).first()
    wanted = np.array([shares[d] for d in domains]) / sum(shares.values())
    total = max((have / share for have, share in zip(sums, wanted) if share), default=0.0)
    rated = fit_rates(expected, total * wanted, floor=1.0)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int"))


def language_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts of known language that the labels call good.

    Labels grow with the documents, so they are never sent whole to every executor.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").hint("merge")
    return docs.join(good, "doc_id").select("text", F.col("lang").alias("domain"))


#: Shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def mixed_languages(spark, folder: str) -> DataFrame:
    """How often to use each document so that languages meet their shares."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labelled = language_examples(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mixed = mix_documents(docs.select("doc_id", "text"), labelled, LANGUAGE_SHARES, path)
    tokens = F.aggregate("expected", F.lit(0.0), lambda a, x: a + x)
    return mixed.select("doc_id", F.round(tokens).cast("long").alias("n_tokens"),
                        *(F.col("expected")[i].alias(f"expected_{d}") for i, d in enumerate(sorted(LANGUAGE_SHARES))),
                        "rate", "copies")
