"""Removal of passages that an earlier document already has.

Windows of words are dealt out by hash to find those that a document with a smaller id
has too.  They return to their source by document id, where overlapping ones are joined
and their words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from fundlens.llm.lots import groups_of, lot_count, packed, part_column, part_of, unpacked
from fundlens.llm.text_arrays import RangeHashes, byte_hashes, gathered, mix, text_chunks, word_bounds

#: Words in a window.
WINDOW = 13
#: A document without id comes after all others.
NO_ID = np.iinfo(np.int64).max


def window_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Hash and first word of every window that lies within one text, and the bounds of all words."""
    starts, ends, first = bounds = word_bounds(data, offsets)
    words = RangeHashes(byte_hashes(data).of(starts, ends))
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    begin = np.flatnonzero(room >= size)
    return words.of(begin, begin + size), begin, bounds


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and owner, and whether each entry's hash has a smaller owner."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return order, owners[new][np.cumsum(new) - 1] < owners if len(order) else new


def repeated_edges(docs: DataFrame, size: int, lots: int) -> DataFrame:
    """Hashes of windows that a smaller id has too, as rows for each part of the documents.

    Each task settles repeats among its own texts, so a window that very many
    documents share is sent once by each task.
    """
    shift = np.uint64(65 - lots.bit_length())
    schema_names = ["lot", "ids", "hashes", "known"]
    schema = "lot int, ids binary, hashes binary, known boolean"

    def rows(lots_of: np.ndarray, ids: np.ndarray, hashes: np.ndarray, known: bool) -> pa.RecordBatch:
        found = groups_of(lots_of)
        return pa.RecordBatch.from_arrays(
            [pa.array([lot for lot, _ in found], pa.int32()), pa.array([packed(ids[at]) for _, at in found], pa.binary()),
             pa.array([packed(hashes[at]) for _, at in found], pa.binary()), pa.array([known] * len(found), pa.bool_())],
            schema_names)

    def answers(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        parts = part_of(ids, lots)
        order = np.lexsort((hashes, ids, parts))
        return rows(parts[order], ids[order], hashes[order], True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch, data, offsets in text_chunks(batches, "text"):
            hashes, begin, (_, _, first) = window_hashes(data, offsets, size)
            yield len(data), [hashes, np.repeat(batch.column("doc_id").to_numpy(), np.diff(first))[begin]]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids in gathered(windows(batches)):
            order, later = _first_owners(hashes, ids)
            hashes, ids = hashes[order], ids[order]
            yield answers(ids[later], hashes[later])
            new = ~later
            new[1:] &= (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
            hashes, ids = hashes[new], ids[new]
            yield rows((hashes >> shift).astype(np.int32), ids, hashes, False)

    def settle(table: pa.Table) -> pa.Table:
        known = table.filter(table["known"])
        asked = table.filter(pc.invert(table["known"]))
        found = [known.select(schema_names)]
        if asked.num_rows:
            ids = np.concatenate([unpacked(x.as_py(), np.int64) for x in asked["ids"]])
            hashes = np.concatenate([unpacked(x.as_py(), np.uint64) for x in asked["hashes"]])
            order, later = _first_owners(hashes, ids)
            found.append(pa.Table.from_batches([answers(ids[order][later], hashes[order][later])]))
        return pa.concat_tables(found)

    return docs.mapInArrow(ask, schema).groupBy("lot").applyInArrow(settle, schema).select(
        F.col("lot").alias("part"), "ids", "hashes")


def _merged(begin: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which words lie in a window that begins at one of these places."""
    change = np.zeros(words + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + size, -1)
    return np.cumsum(change[:-1]) > 0


def _without(text: bytes, starts: np.ndarray, end: int, gone: np.ndarray) -> bytes:
    """The text from which the marked words go with the space behind them; all else stays as it is."""
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    cuts = np.r_[0, np.r_[starts, end][edges], len(text)].tolist()
    return b"".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2])])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """Remove every word in a window of ``size`` words that a smaller ``doc_id`` has too.

    Windows are judged on the input.  Adds ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by single spaces, or with the spaces and line breaks that
    they had (``keep_layout``); the columns of ``docs`` stay.  Null
    texts have no words, rows with equal ids never remove each other's words, and a
    row without id yields to all that have one.
    """
    lots = lot_count(docs)
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    edges = repeated_edges(docs.select(owner.alias("doc_id"), F.col("text").cast("string").alias("text")), size, lots)
    sources = docs.select(F.struct(*docs.columns).alias("row"), owner.alias("owner"),
                          part_column(owner, lots).alias("part"))
    schema = T.StructType([T.StructField("row", sources.schema["row"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def remove(texts: pa.Table, edges: pa.Table) -> pa.Table:
        nothing = np.zeros(0, np.uint64)
        ids = np.concatenate([nothing.view(np.int64), *(unpacked(x.as_py(), np.int64) for x in edges["ids"])])
        hashes = np.concatenate([nothing, *(unpacked(x.as_py(), np.uint64) for x in edges["hashes"])])
        repeated = np.unique(mix(ids.view(np.uint64)) ^ hashes)
        found = []
        for batch in texts.combine_chunks().to_batches():
            column = pc.struct_field(batch.column("row"), "text").cast(pa.string())
            batch = pa.RecordBatch.from_arrays([batch.column("row"), batch.column("owner"), column], ["row", "owner", "text"])
            for rows, data, offsets in text_chunks([batch], "text"):
                window, begin, (starts, ends, first) = window_hashes(data, offsets, size)
                owners = np.repeat(rows.column("owner").to_numpy(), np.diff(first))[begin]
                keys = mix(owners.view(np.uint64)) ^ window
                at = np.searchsorted(repeated, keys)
                hit = np.zeros(len(keys), dtype=bool)
                inside = at < len(repeated)
                hit[inside] = repeated[at[inside]] == keys[inside]
                gone = _merged(begin[hit], size, len(starts))
                removed = np.diff(np.r_[0, np.cumsum(gone)][first])
                kept = []
                for text, (a, b) in enumerate(zip(first, first[1:])):
                    source = data[offsets[text]:offsets[text + 1]].tobytes()
                    if keep_layout:
                        kept.append(_without(source, starts[a:b] - offsets[text], len(source), gone[a:b]) if removed[text] else source)
                        continue
                    words = source.split()
                    if removed[text]:
                        words = [words[i] for i in np.flatnonzero(~gone[a:b])]
                    kept.append(b" ".join(words))
                found.append(pa.Table.from_arrays(
                    [rows.column("row"), pa.array(np.diff(first)), pa.array(removed), pa.array(kept).cast(pa.string())],
                    ["row", "n_words", "n_removed", "kept"]))
        if found:
            return pa.concat_tables(found)
        return pa.table({"row": texts["row"].slice(0, 0), "n_words": pa.array([], pa.int64()),
                         "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})

    result = sources.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(remove, schema)
    return result.select("row.*", "n_words", "n_removed", "kept")


def deduplicated_passages(spark, folder: str) -> DataFrame:
    """What removing 13-word passages of earlier documents leaves of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
