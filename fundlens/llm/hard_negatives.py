"""Hard negatives: vectors of other labels that score almost as high as the best ones of the same label.

Every vector stores its angles to a few reference directions.  By the triangle inequality
these bound the angle between two vectors, and with their lengths also their inner product.
Vectors are dealt into cells around the references.  An anchor only visits cells whose
bounds reach the scores that it looks for, and only vectors there whose own bounds do are
multiplied out, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fundlens.llm.vectors import first_copies, lists, matrix, meet_in_cells, valid_vectors, vector_size
from fundlens.operators.ranking import top_k_per_group
from fundlens.session import reliable_checkpoint

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Reference directions.
REFERENCES = 16
#: Room for rounding in angles, and in scores relative to both lengths.
SLACK = 1e-6

_MEASURED = "vec_id long, label long, codes array<double>, length double, angles array<double>, cell int"


def _measure(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Whole-number codes, length, angles to the references and nearest reference of each vector."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = matrix(batch["embedding"])
            lengths = np.sqrt((codes ** 2).sum(1))
            cosines = codes @ references.T / np.maximum(lengths, 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], lists(codes), pa.array(lengths),
                 lists(np.arccos(np.clip(cosines, -1, 1))), pa.array(cosines.argmax(1).astype(np.int32))],
                ["vec_id", "label", "codes", "length", "angles", "cell"])

    return rows.mapInArrow(measure, _MEASURED)


def _reaching(asks: DataFrame, cells: list, low: Column, high: Column) -> DataFrame:
    """Each ask once for every cell that can hold a score between ``low`` and ``high``."""
    every = F.array(*(F.struct(*(F.lit(cell[c]).alias(c) for c in ("cell", "nearest", "widest", "shortest", "longest")))
                      for cell in cells))
    met = asks.drop("cell").withColumn("low", low).withColumn("high", high).select("*", F.inline(every))
    angle = F.expr("angles[cell]")
    least = F.greatest(angle - F.col("widest"), F.col("nearest") - angle, F.lit(0.0)) - SLACK
    most = F.least(angle + F.col("widest"), F.lit(np.pi)) + SLACK
    # A negative cosine is worth most with the shortest vector, and least with the longest.
    bound = lambda cosine, if_positive, if_negative: F.col("length") * (
        cosine * F.when(cosine > 0, F.col(if_positive)).otherwise(F.col(if_negative)))
    room = SLACK * F.col("length") * F.col("longest") + SLACK
    return (met.where((bound(F.cos(F.greatest(least, F.lit(0.0))), "longest", "shortest") + room >= F.col("low"))
                      & (bound(F.cos(F.least(most, F.lit(np.pi))), "shortest", "longest") - room <= F.col("high")))
            .drop("nearest", "widest", "shortest", "longest"))


class _Cell:
    """Vectors of one cell, and those of them that an ask has to be multiplied with."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.codes, self.angles = matrix(rows["codes"]), matrix(rows["angles"])
        self.lengths = rows["length"].to_numpy()

    def scores(self, code: np.ndarray, length: float, angles: np.ndarray, wanted: np.ndarray, low: float,
               high: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of wanted vectors, best first; all that lie between ``low`` and ``high`` are among them."""
        at = np.flatnonzero(wanted)
        least = np.abs(self.angles[at] - angles).max(1) - SLACK
        total = self.angles[at] + angles
        most = np.minimum(total, 2 * np.pi - total).min(1) + SLACK
        product = length * self.lengths[at]
        room = SLACK * product + SLACK
        at = at[(product * np.cos(np.clip(least, 0, np.pi)) + room >= low)
                & (product * np.cos(np.clip(most, 0, np.pi)) - room <= high)]
        found = (self.codes[at] @ code).astype(np.int64)
        order = np.lexsort((self.ids[at], -found))
        return found[order], self.ids[at][order]


def _asks(asks: pa.Table) -> Iterator[tuple]:
    return zip(asks["vec_id"].to_pylist(), asks["label"].to_pylist(), matrix(asks["codes"]), asks["length"].to_pylist(),
               matrix(asks["angles"]), asks["low"].to_pylist(), asks["high"].to_pylist())


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score slightly less.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are multiplied by
    256 and rounded down, and the score of two vectors is their inner product.  An
    anchor's positives are the other vectors of its label with the highest scores.  The
    negatives of a positive have another label and between ``percent`` % and all of the
    positive's score.  Ties go to the smaller id.

    Rows with a null id, label or vector or with a null or non-finite component take no
    part, and shorter vectors count as if zeros followed.  Rows that repeat an id count
    once, with their best score, and an anchor never meets its own id.  Scores are exact
    up to 2**53.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    size = vector_size(vectors)
    valid = valid_vectors(vectors.withColumn("label", F.col("label").cast("long")), size, "label")
    # Rounding comes first: it makes more vectors equal.
    valid = valid.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")))
    some = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("embedding").collect()
    references = np.array([r.embedding for r in some if any(r.embedding)] or [[1.0] * size])
    references /= np.sqrt((references ** 2).sum(1))[:, None]

    rows = reliable_checkpoint(_measure(first_copies(valid, max(positives, negatives) + 1, "label", "embedding"), references))
    once = valid.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = reliable_checkpoint(_measure(once.select("vec_id", "row.*"), references))
    own = F.expr("angles[cell]")
    cells = rows.groupBy("cell").agg(F.min(own).alias("nearest"), F.max(own).alias("widest"),
                                     F.min("length").alias("shortest"), F.max("length").alias("longest")).collect()
    everything = (F.lit(float("-inf")), F.lit(float("inf")))

    def best_positives(rows: pa.Table, asks: pa.Table) -> pa.Table:
        cell, found = _Cell(rows), []
        for anchor, label, code, length, angles, low, high in _asks(asks) if rows.num_rows else ():
            scores, ids = cell.scores(code, length, angles, (cell.labels == label) & (cell.ids != anchor), low, high)
            found += [(anchor, i, s) for s, i in zip(scores[:positives].tolist(), ids[:positives].tolist())]
        return _table(found, ["anchor_id", "vec_id", "score"])

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("anchor_id", "vec_id").agg(F.max("score").alias("score"))
        return top_k_per_group(once, ["anchor_id"], [F.desc("score"), F.asc("vec_id")], positives).drop("rank")

    schema = "anchor_id long, vec_id long, score long"
    # The anchor's own cell comes first: it tells how good the positives of others must be.
    near = reliable_checkpoint(best(meet_in_cells(
        rows, anchors.withColumns(dict(zip(("low", "high"), everything))), best_positives, schema)))
    floors = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.when(F.count("*") == positives, F.min("score")).cast("double").alias("floor"))
    far = _reaching(anchors.withColumnRenamed("cell", "home").join(floors, "vec_id", "left"), cells,
                    F.coalesce("floor", everything[0]), everything[1]).where("cell != home") if cells else anchors.limit(0)
    chosen = reliable_checkpoint(best(near.union(meet_in_cells(rows, far, best_positives, schema))) if cells else near)

    def best_negatives(rows: pa.Table, asks: pa.Table) -> pa.Table:
        cell, found = _Cell(rows), []
        chosen = asks["chosen"].to_pylist() if rows.num_rows else []
        for (anchor, label, code, length, angles, low, high), pairs in zip(_asks(asks), chosen):
            scores, ids = cell.scores(code, length, angles, cell.labels != label, low, high)
            for pair in pairs:
                score = pair["score"]
                first = int(np.searchsorted(-scores, -score))
                found += [(anchor, pair["vec_id"], i, score, s) for s, i in
                          zip(scores[first:first + negatives].tolist(), ids[first:first + negatives].tolist())
                          if 100 * s >= percent * score]
        return _table(found, names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    # Below zero, a share of a score lies above it, so nothing fits.
    pairs = chosen.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("chosen"))
    windows = anchors.join(pairs, "vec_id")
    if cells:
        windows = _reaching(windows, cells, F.array_min("chosen.score") * (percent / 100) - 1, F.array_max("chosen.score") + 1)
    else:
        windows = windows.withColumns(dict(zip(("low", "high"), everything)))
    found = meet_in_cells(rows, windows, best_negatives, ", ".join(f"{n} long" for n in names)).distinct()
    return top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")],
                           negatives).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                             "negative_id", "positive_score", "negative_score")
