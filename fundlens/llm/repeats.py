"""Removal of long byte strings that occur more than once, by a sparse suffix array.

Every window of bytes is seen from one of its suffixes: the one that begins where the
hash of the next few bytes is least.  Such suffixes are few, and equal windows are
seen from the same place.  Suffixes whose beginning occurs once are settled by hash,
and so are those that recur with all their surroundings.  The rest are
range-partitioned by their leading bytes at sampled splitters and sorted within each
bucket, eight bytes at a time as a multikey quicksort does.  The bytes shared with
the neighbours in that order tell which windows can recur at all.  Where very many
suffixes begin alike, the hashes of their windows are counted instead, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from fundlens.llm.lots import groups_of, lot_count, packed, part_column, part_of, unpacked
from fundlens.llm.text_arrays import RangeHashes, byte_hashes, gathered, mix, ranges, text_chunks
from fundlens.session import reliable_checkpoint

#: Bytes of a string that may occur only once.
WINDOW = 400
#: Bytes whose hash decides where a suffix begins.
GRAM = 16
#: Suffixes that begin alike and are still sorted in one task.
CROWD = 1000
#: As many of them in one run of texts are settled together with those of other runs.
FEW = 4
#: Stands in for a missing id.
NO_ID = np.iinfo(np.int64).max

_SPANS = "part int, open boolean, ids binary, starts binary, ends binary, backs binary"
_NAMES = ["part", "open", "ids", "starts", "ends", "backs"]


def _least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each place the leftmost one with the least hash among the next ``reach``."""
    bits = np.uint64(len(hashes).bit_length())
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // reach) * reach, np.iinfo(np.uint64).max)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    last = np.minimum(np.arange(len(keys)) + reach - 1, len(keys) - 1)
    return (np.minimum(ahead[:len(keys)], behind[last]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def suffix_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[RangeHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows seen from one suffix: first and last window, and where the suffix begins."""
    hashes = byte_hashes(data)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    begins = np.flatnonzero(room >= window)
    if not len(begins):
        return hashes, begins, begins, begins
    every = np.arange(len(data) - GRAM + 1)
    at = _least_places(hashes.of(every, every + GRAM), window // 2)[begins]
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    return hashes, begins[first], begins[np.r_[first[1:], len(begins)] - 1], at[first]


def _joined(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of the same text that touch or overlap."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    text = np.cumsum(np.r_[False, ids[1:] != ids[:-1]])
    lift = text * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + lift)
    new = np.r_[True, starts[1:] + lift[1:] > reach[:-1]]
    first = np.flatnonzero(new)
    return ids[first], starts[first], (reach - lift)[np.r_[first[1:], len(ids)] - 1]


def _span_rows(parts: int, is_open: bool, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               backs: np.ndarray | None = None) -> pa.RecordBatch:
    backs = np.zeros(len(ids), np.uint16) if backs is None else backs
    part = part_of(ids, parts)
    order = np.lexsort((starts, ids, part))
    found = groups_of(part[order])
    columns = [pa.array([packed(x[order][at]) for _, at in found], pa.binary()) for x in (ids, starts, ends, backs)]
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in found], pa.int32()), pa.array([is_open] * len(found), pa.bool_()), *columns], _NAMES)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpacked(x.as_py(), kind) for x in table[name])])


def settle_by_hash(docs: DataFrame, window: int, parts: int) -> DataFrame:
    """Spans that certainly recur, and open runs whose suffix recurs in other surroundings."""
    lead, shift = window // 2, np.uint64(65 - parts.bit_length())
    fields = [("leads", np.uint64), ("wholes", np.uint64), ("ids", np.int64), ("starts", np.int64),
              ("ends", np.int64), ("backs", np.uint16), ("sent", np.uint8)]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch, data, offsets in text_chunks(batches, "text"):
            hashes, low, high, at = suffix_runs(data, offsets, window)
            text = np.searchsorted(offsets, low, side="right") - 1
            start = low - offsets[text]
            wholes = hashes.of(low, high + window) ^ mix(((at - low) << 16 | (high - low)).astype(np.uint64))
            yield len(data), [hashes.of(at, at + lead), wholes, batch.column("doc_id").to_numpy()[text], start,
                              start + high - low + window, (at - low).astype(np.uint16)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leads, wholes, ids, start, ends, backs in gathered(suffixes(batches)):
            order = np.lexsort((wholes, leads))
            same = (leads[order][1:] == leads[order][:-1]) & (wholes[order][1:] == wholes[order][:-1])
            twice = np.zeros(len(order), dtype=bool)
            twice[1:] = same
            twice[:-1] |= same
            again = order[twice]
            # One of those that recur within the task stands for all of them.
            order = order[np.r_[True, ~same][:len(order)]]
            # Of many that begin alike, a few tell the lot so; all are open whatever it finds.
            _, first, group, size = np.unique(leads[order], return_index=True, return_inverse=True, return_counts=True)
            many = size[group] > FEW
            sent = np.zeros(len(leads), np.uint8)
            sent[order[many]] = 1
            for spans in (_span_rows(parts, False, *_joined(ids[again], start[again], ends[again])),
                          _span_rows(parts, True, *(x[order[many]] for x in (ids, start, ends, backs)))):
                none = pa.nulls(len(spans), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [spans["part"], none, none, spans["ids"], spans["starts"], spans["ends"], spans["backs"],
                     pc.if_else(spans["open"], pa.scalar(b"open"), pa.scalar(None, pa.binary()))], ["lot", *(n for n, _ in fields)])
            order = order[~many | (np.arange(len(order)) - first[group] < 2)]
            found = groups_of((leads[order] >> shift).astype(np.int32))
            values = [x[order] for x in (leads, wholes, ids, start, ends, backs, sent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lot for lot, _ in found], pa.int32()),
                 *(pa.array([packed(x[at]) for _, at in found], pa.binary()) for x in values)],
                ["lot", *(n for n, _ in fields)])

    def settle(table: pa.Table) -> pa.Table:
        is_span = pc.is_null(table["leads"])
        spans, asked = table.filter(is_span), table.filter(pc.invert(is_span))
        found = [pa.table([spans["lot"], pc.is_valid(spans["sent"]), *(spans[n] for n in _NAMES[2:])], _NAMES)]
        leads, wholes, ids, starts, ends, backs, sent = (_column(asked, name, kind) for name, kind in fields)
        order = np.lexsort((wholes, leads))
        leads, wholes = leads[order], wholes[order]
        if len(order):
            new_lead = np.r_[True, leads[1:] != leads[:-1]]
            new_whole = new_lead | np.r_[True, wholes[1:] != wholes[:-1]]
            whole = np.cumsum(new_whole) - 1
            size, is_open = np.bincount(whole)[whole], np.bincount(whole, sent[order])[whole] > 0
            kinds = np.bincount(np.cumsum(new_lead) - 1, new_whole)[np.cumsum(new_lead) - 1]
            again, unsure = order[size > 1], order[new_whole & (kinds > 1) & ~is_open]
            found.append(pa.Table.from_batches([
                _span_rows(parts, False, *_joined(ids[again], starts[again], ends[again])),
                _span_rows(parts, True, ids[unsure], starts[unsure], ends[unsure], backs[unsure])]))
        return pa.concat_tables(found)

    schema = "lot int, " + ", ".join(f"{name} binary" for name, _ in fields)
    return docs.mapInArrow(ask, schema).groupBy("lot").applyInArrow(settle, _SPANS)


def suffix_order(suffixes: np.ndarray) -> np.ndarray:
    """Order of rows of bytes; only rows that still tie look at their next eight bytes."""
    words = np.ascontiguousarray(suffixes).view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    group = np.cumsum(np.r_[False, np.diff(words[order, 0]) != 0])
    for word in range(1, words.shape[1]):
        tied = np.zeros(len(order), dtype=bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows, values = order[at], words[order[at], word]
        inner = np.lexsort((values, group[at]))
        order[at] = rows[inner]
        values, mates = values[inner], group[at][inner]
        split = np.zeros(len(order), dtype=np.int64)
        split[at[1:]] = (mates[1:] == mates[:-1]) & (values[1:] != values[:-1])
        group = np.cumsum(np.r_[0, (group[1:] != group[:-1]) | (split[1:] > 0)])
    return order


def recurring_windows(texts: list[bytes], backs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the given surroundings occur twice: number of the text and place in it."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(window), np.uint8)
    width = -(-window // 8) * 8
    rights = sizes - backs
    suffixes = np.zeros((len(texts), width), np.uint8)
    for start in range(0, len(texts), 4096):
        rows = slice(start, start + 4096)
        places = (begins + backs)[rows, None] + np.arange(window)
        suffixes[rows, :window] = np.where(np.arange(window) < rights[rows, None], data[np.minimum(places, len(data) - 1)], 0)
    order = suffix_order(suffixes)
    shared = np.zeros(len(texts) + 1, dtype=np.int64)
    for start in range(1, len(texts), 4096):
        here, before = order[start:start + 4096], order[start - 1:start - 1 + len(order[start:start + 4096])]
        differ = suffixes[here] != suffixes[before]
        length = np.where(differ.any(1), differ.argmax(1), width)
        shared[start:start + len(here)] = np.minimum(length, np.minimum(rights[here], rights[before]))
    longest = np.zeros(len(texts), dtype=np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])
    # A window that begins at i needs window - (back - i) bytes of the suffix.
    counts = np.clip(np.minimum(sizes - window, longest - window + backs) + 1, 0, None)
    text, place = np.repeat(np.arange(len(texts)), counts), ranges(counts)
    start = begins[text] + place
    _, number, count = np.unique(byte_hashes(data).of(start, start + window), return_inverse=True, return_counts=True)
    again = count[number] > 1
    return text[again], place[again]


def remove_repeats(docs: DataFrame, window: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """Remove every byte in a string of ``window`` bytes that also begins anywhere else.

    Overlaps count, the same document included, and strings are judged on the input;
    none spans two documents.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (the other bytes, which need not be valid UTF-8); the
    columns of ``docs`` stay.  Null texts count as empty, and rows with equal or
    missing ids as copies whose spans go from each.  More than ``crowd`` suffixes
    that begin alike are spread over many tasks.
    """
    parts = lot_count(docs)
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    settled = reliable_checkpoint(settle_by_hash(
        docs.select(owner.alias("doc_id"), F.col("text").cast("string").alias("text")), window, parts))
    sources = docs.select(F.struct(*docs.columns).alias("row"), owner.alias("owner"), part_column(owner, parts).alias("part"))

    def with_text(texts: pa.Table) -> Iterator[tuple]:
        for batch in texts.combine_chunks().to_batches():
            text = pc.fill_null(pc.struct_field(batch.column("row"), "text").cast(pa.string()), "").cast(pa.binary())
            yield batch, text.to_pylist(), batch.column("owner").to_numpy()

    def surroundings(texts: pa.Table, runs: pa.Table) -> pa.Table:
        ids, starts, ends, backs = (_column(runs, *x) for x in (
            ("ids", np.int64), ("starts", np.int64), ("ends", np.int64), ("backs", np.uint16)))
        found: list[tuple] = []
        order = np.argsort(ids, kind="stable")
        ids, starts, ends, backs = ids[order], starts[order], ends[order], backs[order]
        for _, column, owners in with_text(texts):
            for text, owner, low, high in zip(column, owners.tolist(), np.searchsorted(ids, owners).tolist(),
                                              np.searchsorted(ids, owners, side="right").tolist()):
                for start, end, back in zip(starts[low:high].tolist(), ends[low:high].tolist(), backs[low:high].tolist()):
                    if end <= len(text):
                        found.append((text[start + back:start + back + window // 2], text[start:end], owner, start, back))
        lead, text, owner, start, back = zip(*found) if found else [()] * 5
        return pa.table({"lead": pa.array(lead, pa.binary()), "text": pa.array(text, pa.binary()),
                         "owner": pa.array(owner, pa.int64()), "start": pa.array(start, pa.int64()),
                         "back": pa.array(back, pa.int32())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        text, place = recurring_windows(table["text"].to_pylist(), table["back"].to_numpy().astype(np.int64), window)
        start = table["start"].to_numpy()[text] + place
        yield _span_rows(parts, False, *_joined(table["owner"].to_numpy()[text], start, start + window))

    # A suffix has many windows, so these lots are finer than those of suffixes.
    lots, asked_names = parts * 32, ["lot", "hashes", "ids", "starts", "ends"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(i, 2048) for batch in batches for i in range(0, batch.num_rows, 2048)):
            # Surroundings may begin or end within a character, so they are bytes here.
            offsets = np.r_[0, np.cumsum(pc.binary_length(rows["text"]).to_numpy())]
            data = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
            counts = np.maximum(np.diff(offsets) - window + 1, 0)
            text, place = np.repeat(np.arange(len(counts)), counts), ranges(counts)
            begin = offsets[text] + place
            hashes = byte_hashes(data).of(begin, begin + window)
            order, again = repeated(hashes)
            ids, starts = rows["owner"].to_numpy()[text][order], rows["start"].to_numpy()[text][order] + place[order]
            hashes = hashes[order]
            spans = _span_rows(parts, False, *_joined(ids[again], starts[again], starts[again] + window))
            yield pa.RecordBatch.from_arrays(
                [spans["part"], pa.nulls(len(spans), pa.binary()), spans["ids"], spans["starts"], spans["ends"]], asked_names)
            # One of those that recur here stands for all of them.
            one = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
            hashes, ids, starts = hashes[one], ids[one], starts[one]
            found = groups_of((hashes >> np.uint64(65 - lots.bit_length())).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lot for lot, _ in found], pa.int32()),
                 *(pa.array([packed(x[at]) for _, at in found], pa.binary()) for x in (hashes, ids, starts, starts + window))],
                asked_names)

    def repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        return order, (np.r_[False, same] | np.r_[same, False])[:len(order)]

    def count_windows(table: pa.Table) -> pa.Table:
        is_span = pc.is_null(table["hashes"])
        spans, asked = table.filter(is_span), table.filter(pc.invert(is_span))
        order, again = repeated(_column(asked, "hashes", np.uint64))
        ids, starts, ends = (_column(asked, name, np.int64)[order[again]] for name in ("ids", "starts", "ends"))
        none = pa.nulls(len(spans), pa.binary())
        known = pa.table([spans["lot"], pa.array(np.zeros(len(spans), bool)), spans["ids"], spans["starts"], spans["ends"], none], _NAMES)
        return pa.concat_tables([known, pa.Table.from_batches([_span_rows(parts, False, *_joined(ids, starts, ends))])])

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        ids, starts, ends = _joined(*(_column(spans, name, np.int64) for name in ("ids", "starts", "ends")))
        tables = []
        for batch, column, owners in with_text(texts):
            gone, runs, kept = [], [], []
            for text, low, high in zip(column, np.searchsorted(ids, owners).tolist(),
                                       np.searchsorted(ids, owners, side="right").tolist()):
                cuts = np.r_[0, np.stack([starts[low:high], ends[low:high]], 1).ravel(), len(text)].tolist()
                kept.append(b"".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2])]))
                gone.append(len(text) - len(kept[-1]))
                runs.append(high - low)
            tables.append(pa.table([batch.column("row"), pa.array([len(t) for t in column], pa.int64()),
                                    pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                   ["row", "n_bytes", "n_removed", "n_spans", "kept"]))
        empty = pa.table([texts["row"].slice(0, 0), *[pa.array([], pa.int64())] * 3, pa.array([], pa.binary())],
                         ["row", "n_bytes", "n_removed", "n_spans", "kept"])
        return pa.concat_tables([empty, *tables])

    by_part = sources.groupBy("part")
    unsure = reliable_checkpoint(by_part.cogroup(settled.where("open").groupBy("part")).applyInArrow(
        surroundings, "lead binary, text binary, owner long, start long, back int"))
    unsure = unsure.withColumn("beginning", F.xxhash64("lead"))
    crowded = unsure.groupBy("beginning").count().where(F.col("count") > crowd).select("beginning")
    counted = (unsure.join(crowded, "beginning", "left_semi").select("text", "owner", "start")
               .mapInArrow(windows, "lot int, hashes binary, ids binary, starts binary, ends binary")
               .groupBy("lot").applyInArrow(count_windows, _SPANS))
    # Suffixes that begin alike never fall into two buckets, so no match crosses a boundary.
    compared = unsure.join(crowded, "beginning", "left_anti").drop("beginning").repartitionByRange(parts, "lead").mapInArrow(compare, _SPANS)
    spans = settled.where("not open").union(compared).union(counted)
    schema = T.StructType([T.StructField("row", sources.schema["row"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(remove, schema).select(
        "row.*", "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What removing every repeated 400-byte string leaves of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
