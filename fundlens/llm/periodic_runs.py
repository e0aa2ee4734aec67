"""Periodic runs: stretches of words in which the same few words come round again and again.

Every run holds a Lyndon word as long as its period.  So the longest Lyndon word from
each place, in both alphabetical orders, gives all candidates.  Suffix trees of the words
and of their reversal tell in constant time how far a candidate's period holds on either
side.  Runs are reported from four periods up, and those leave a trace that is cheap to
find: three words in a row recur within one period, at every place after the first
period.  Trees are built only where that is so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.suffix_tree import SuffixTree
from fundlens.llm.text_arrays import RangeHashes, byte_hashes, mix, ranges, text_chunks, word_bounds

#: A run has at least so many periods and so many words.
PERIODS, WORDS = 4, 6
#: Words whose recurrence marks the places where a run can be.
GRAM = 3

_RUN = "runs array<struct<start: long, length: long, period: long>>"


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    found, open_places = [len(ranks)] * len(ranks), []
    ranks = ranks.tolist()
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found, dtype=np.int64)


def maximal_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run of a few sequences laid end to end.

    ``first`` says where each sequence begins, and where the last one ends.  No run
    crosses from one sequence to the next.
    """
    pieces = len(first) - 1
    # A mark of its own ends each sequence; it sorts before all words and equals nothing else.
    _, codes = np.unique(words, return_inverse=True)
    codes = np.insert(codes + pieces, first[1:], np.arange(pieces))
    tree = SuffixTree(codes)
    top = int(codes.max())
    backwards = np.r_[np.arange(pieces), np.arange(top, pieces - 1, -1)]
    tree.index_ancestors()
    places = np.flatnonzero(codes >= pieces)
    starts = np.concatenate([places, places])
    ends = np.concatenate([_next_smaller(tree.ranks(order))[places] for order in (None, backwards)])
    pairs = np.unique(starts << 32 | ends)
    starts, ends = pairs >> 32, pairs & 0xFFFFFFFF
    right = tree.shared(starts, ends)
    del tree
    mirror = SuffixTree(np.r_[codes[-2::-1], codes[-1]])
    mirror.index_ancestors()
    last = len(codes) - 1
    left = mirror.shared(last - starts, last - ends)
    periods = ends - starts
    runs = np.array([starts - left, ends + right, periods])
    runs = runs[:, runs[1] - runs[0] >= np.maximum(WORDS, PERIODS * runs[2])]
    starts, ends, periods = np.unique(runs, axis=1)
    piece = np.searchsorted(first + np.arange(pieces + 1), starts, side="right") - 1
    return starts - piece, ends - piece, periods


def suspect_stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches that can hold a run; each run lies in one, with its neighbours.

    ``words`` are codes of the words of several texts, which begin at ``first``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begin = np.flatnonzero(text[GRAM - 1:] == text[:len(text) - GRAM + 1]) if len(text) >= GRAM else np.zeros(0, np.int64)
    if not len(begin):
        return begin, begin
    keys = RangeHashes(words).of(begin, begin + GRAM) ^ mix(text[begin].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    back = np.full(len(words) + 1, len(words) + 1)
    back[begin[order[1:][same]]] = (begin[order[1:]] - begin[order[:-1]])[same]
    edges = np.flatnonzero(np.diff(np.r_[False, back <= len(words)].astype(np.int8)))
    low, high = edges[::2], edges[1::2]
    if not len(low):
        return low, low
    # A run of period q gives at least (PERIODS - 1) * q - GRAM + 1 such places in a row, each at most q after the last.
    count = high - low
    period = np.maximum((count + GRAM - 1) // (PERIODS - 1), 1)
    nearest = np.minimum.reduceat(back, np.c_[low, high].ravel())[::2]
    found = (count > WORDS - 1 - GRAM) & (nearest <= period)
    low, high, period = low[found], high[found], period[found]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(low - period - 1, first[text[low]]), 1)
    np.add.at(change, np.minimum(high + GRAM, first[text[low] + 1]), -1)
    inside = np.cumsum(change[:-1]) > 0
    new = inside & np.r_[True, ~inside[:-1] | (text[1:] != text[:-1])]
    done = inside & np.r_[~inside[1:] | (text[1:] != text[:-1]), True]
    return np.flatnonzero(new), np.flatnonzero(done) + 1


def text_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs of all texts, sorted by start and period."""
    low, high = suspect_stretches(words, first)
    if not len(low):
        return low, low, low
    sizes = high - low
    at = np.repeat(low, sizes) + ranges(sizes)
    begins = np.r_[0, np.cumsum(sizes)]
    starts, ends, periods = maximal_runs(words[at], begins)
    shift = (low - begins[:-1])[np.searchsorted(begins, starts, side="right") - 1]
    order = np.lexsort((periods, starts + shift))
    return (starts + shift)[order], (ends + shift)[order], periods[order]


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The given words of each text, joined by single spaces."""
    data, change = data.copy(), np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    # The byte after a word is a space or belongs to the next text.
    after = ends[~np.isin(ends, offsets)]
    data[after], taken[after] = 0x20, True
    found, cuts = data[taken].tobytes(), np.r_[0, np.cumsum(taken)][offsets].tolist()
    return [found[a:b].rstrip(b" ").decode() for a, b in zip(cuts, cuts[1:])]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep only their first period.

    Returns ``doc_id``, ``runs`` (first word from 0, words and smallest period of each,
    by start and period) and ``collapsed``, the words that are left, joined by single
    spaces.  A run has at least four periods and six words, and no neighbouring word
    continues it.  Null and empty texts have no runs and collapse to an empty text; rows
    are judged one by one, so repeated or missing ids do no harm.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            starts, ends, first = word_bounds(data, offsets)
            low, high, period = text_runs(byte_hashes(data).of(starts, ends), first)
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, low + period, 1)
            np.add.at(change, high, -1)
            kept = np.cumsum(change[:-1]) == 0
            cuts = np.searchsorted(low, first)
            begin = first[np.searchsorted(cuts, np.arange(len(low)), side="right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(low - begin), pa.array(high - low), pa.array(period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                 pa.array(_joined(data, offsets, starts[kept], ends[kept]), pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.mapInArrow(find, f"doc_id {id_type}, {_RUN}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then that with the shortest
    period; without runs its columns are null.
    """
    # Lengths and periods are compared as exact fractions.
    most = F.expr("aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), runs[0], "
                  "(best, run) -> if(run.length * best.period > best.length * run.period, run, best))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return (collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
