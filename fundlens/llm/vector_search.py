"""Exact search for the largest inner products with M-trees.

The top pages of the tree lie across the cluster: every vector joins the nearest of some
sampled centres, and each of these cells keeps the radius that covers its vectors.  A query
first searches the cell whose centre scores best, and then only cells that could hold
something better than what it found.

Each cell has a tree of pages.  A page entry keeps a centre, the radius that covers
everything below it and its distance from the parent's centre.  Search opens the page that
could hold the nearest vector first.  The triangle inequality on stored distances excludes
most entries before their own distance is computed.  One more component makes all vectors
of a tree equally long, so the nearest vector is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.vectors import first_copies, lists, matrix, meet_in_cells, valid_vectors, vector_size
from fundlens.operators.ranking import top_k_per_group
from fundlens.session import reliable_checkpoint

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Entries of a page, vectors that a cell holds on average, and the most centres that tasks receive.
PAGE, CELL, CENTRES = 512, 4096, 1024
#: Room for rounding in distances, relative to the length of the vectors.
SLACK = 1e-9


class MTree:
    """Pages of vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors ** 2).sum(1)
        self.reach = squares.max()
        self.points = np.c_[self.vectors, np.sqrt(self.reach - squares)]
        self.pages: list[tuple] = []
        self.root = self._build(np.arange(len(ids)), self.points[0])

    def _distances(self, points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points - centre) ** 2).sum(1))

    def _build(self, members: np.ndarray, parent: np.ndarray) -> int:
        """Add the page of these vectors and all below it; returns its number."""
        if len(members) <= PAGE:
            entries = ((self.ids[members], self.vectors[members]), None, self._distances(self.points[members], parent), None, None)
        else:
            # Evenly spaced members serve as centres, and every member joins the nearest.
            wanted = min(PAGE, -(-len(members) // (PAGE // 2)))
            centres = self.points[members[np.linspace(0, len(members) - 1, wanted).astype(int)]]
            points = self.points[members]
            apart = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
            nearest = apart.argmin(1)
            groups = [members[nearest == k] for k in range(wanted)]
            if max(map(len, groups)) == len(members):  # equal vectors
                groups = np.array_split(members, wanted)
            some = [k for k, group in enumerate(groups) if len(group)]
            radii = np.array([self._distances(self.points[groups[k]], centres[k]).max() for k in some])
            below = [self._build(groups[k], centres[k]) for k in some]
            entries = (None, centres[some], self._distances(centres[some], parent), radii, below)
        self.pages.append(entries)
        return len(self.pages) - 1

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` best (score, vec_id) other than the query's own, best first; those below ``floor`` may be missing."""
        length = float((query ** 2).sum())
        point = np.append(query, 0.0)
        slack = SLACK * (self.reach + length + 1)
        best: list[tuple[int, int]] = []

        def distance_of(score: float) -> float:
            return np.sqrt(max(length + self.reach - 2 * score, 0.0) + slack) * (1 + SLACK)

        limit = distance_of(floor)
        queue = [(0.0, self.root, float(np.sqrt(((self.points[0] - point) ** 2).sum())))]
        while queue:
            least, page, from_parent = heapq.heappop(queue)
            if least > limit:
                break
            members, centres, parents, radii, below = self.pages[page]
            gap = np.abs(from_parent - parents)
            if members is None:
                near = np.flatnonzero(gap - radii <= limit)
                apart = self._distances(centres[near], point)
                for entry, distance in zip(near.tolist(), apart.tolist()):
                    bound = max(distance - radii[entry], 0.0)
                    if bound <= limit:
                        heapq.heappush(queue, (bound, below[entry], distance))
                continue
            ids, vectors = members
            near = gap <= limit
            if not near.all():
                ids, vectors = ids[near], vectors[near]
            scores = vectors @ query
            # Most vectors score less than the worst that is kept.
            some = np.flatnonzero((scores >= floor) & (ids != query_id))
            if not len(some):
                continue
            best += zip(scores[some].astype(np.int64).tolist(), (-ids[some]).tolist())
            if len(best) >= k:
                best = heapq.nlargest(k, best)
                floor = max(floor, best[-1][0])
                limit = distance_of(floor)
        return [(score, -vec_id) for score, vec_id in heapq.nlargest(k, best)]


def _in_cells(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Put each vector into the cell of its nearest centre; ``apart`` is the distance."""
    squares = (centres ** 2).sum(1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = matrix(batch["embedding"])
            cell = (squares - 2 * codes @ centres.T).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], lists(codes), pa.array(cell.astype(np.int32)),
                 pa.array(np.sqrt(((codes - centres[cell]) ** 2).sum(1)))], ["vec_id", "codes", "cell", "apart"])

    return rows.mapInArrow(place, "vec_id long, codes array<double>, cell int, apart double")


def _reached_cells(asks: DataFrame, centres: np.ndarray, radii: np.ndarray) -> DataFrame:
    """Each ask once for every cell that it has to search.

    Without ``floor``, the column of scores to reach, that is the cell whose centre scores best.
    With it, all others where a vector may score as much: within ``radius`` of the centre, a
    score exceeds the centre's by at most the radius times the query's length.
    """
    first = "floor" not in asks.columns

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = matrix(batch["embedding"])
            scores = codes @ centres.T
            scores[:, radii < 0] = -np.inf
            home = np.arange(len(radii)) == scores.argmax(1)[:, None]
            floor = np.full(len(codes), -np.inf) if first else batch["floor"].to_numpy()
            lengths = np.sqrt((codes ** 2).sum(1))[:, None]
            bound = scores + lengths * radii + SLACK * lengths * (np.sqrt((centres ** 2).sum(1)) + radii) + SLACK
            ask, cell = np.nonzero(home if first else ~home & (radii >= 0) & (bound >= floor[:, None]))
            # A few asks at a time: each may reach many cells.
            for at in range(0, len(ask), 4096):
                some = ask[at:at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(some)), lists(codes[some]), pa.array(floor[some]),
                     pa.array(cell[at:at + 4096].astype(np.int32))], ["vec_id", "codes", "floor", "cell"])

    return asks.mapInArrow(reach, "vec_id long, codes array<double>, floor double, cell int")


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  Components are multiplied by 256 and
    rounded down; scores are exact up to 2**53.  Ties go to the smaller id, and a query never
    finds its own id.  Vectors that are null, empty or hold a null or non-finite component take
    no part, and shorter ones count as if zeros followed.  Rows that repeat an id count once,
    with their best score.  Large cells are split, so no task sees a whole table.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    size = max(vector_size(vectors), vector_size(queries))
    # Rounding comes first: it makes more vectors equal.
    found, asked = (valid_vectors(table, size).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double"))) for table in (vectors, queries))
    found = reliable_checkpoint(first_copies(found, k + 1, "embedding"))
    asks = reliable_checkpoint(asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    wanted = min(CENTRES, -(-found.count() // CELL))
    some = found.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(wanted, 1)).select("embedding").collect()
    centres = np.unique(np.array([r.embedding for r in some] or [[0.0] * size]), axis=0)
    rows = reliable_checkpoint(_in_cells(found, centres))
    radii = np.full(len(centres), -1.0)  # below zero: an empty cell
    for cell in rows.groupBy("cell").agg(F.max("apart").alias("radius")).collect():
        radii[cell.cell] = cell.radius

    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        result = []
        if rows.num_rows and asks.num_rows:
            tree = MTree(rows["vec_id"].to_numpy(), matrix(rows["codes"]))
            for query_id, query, floor in zip(asks["vec_id"].to_pylist(), matrix(asks["codes"]), asks["floor"].to_pylist()):
                result += [(query_id, vec_id, score) for score, vec_id in tree.search(query_id, query, k, floor)]
        columns = zip(*result) if result else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return top_k_per_group(once, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)

    schema = "query_id long, vec_id long, score long"
    near = reliable_checkpoint(best(meet_in_cells(rows, _reached_cells(asks, centres, radii), search, schema)).drop("rank"))
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
    others = asks.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    # Kept, because it is read twice: to size the cells and to search them.
    far = reliable_checkpoint(_reached_cells(others, centres, radii))
    return best(near.unionByName(meet_in_cells(rows, far, search, schema))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
