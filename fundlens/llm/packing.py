"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents become token pieces, pieces are dealt evenly into lots, and each lot is
packed by a grouping genetic algorithm on several islands at once.  A crossover
takes the fullest sequences of one parent whole, drops the sequences of the other
parent that hold a piece twice, and best-fits the displaced pieces.  After each
epoch every island passes its best packing on to the next one.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.text_arrays import flat_text, ranges
from fundlens.session import reliable_checkpoint

#: The id that ends every document.
END_ID = 0
#: Distinct words whose ids a worker remembers.
WORD_CACHE = 600_000
#: Pieces that one lot holds on average.
LOT_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 4

#: Punctuation after a letter and before white space; tokenizers part it from the word anyway.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")
_MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
_encoders: dict[str, "WordEncoder"] = {}


class _Letters(dict):
    """How a tokenizer writes each letter before it merges letters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        self[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self[letter]


class WordEncoder(dict):
    """Token ids of texts for lower-casing tokenizers to which white space is a boundary only.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once; a word of letters alone goes straight to the merges.  Maps a word to its number; ``ids[begins[n]:begins[n + 1]]``
    are its token ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters(self.tokenizer)
        self.fresh: list[list[int]] = []
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.marks: dict[str, list[int]] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        core = text.rstrip(_MARKS)
        if core.isalpha() and core.islower() and is_normalized("NFC", core):
            marks = text[len(core):]
            if marks not in self.marks:
                self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
            letters = "".join([self.letters[c] for c in core])
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)] + self.marks[marks]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.fresh.append(ids)
        self[word] = number = len(self)
        return number

    def _numbers(self, text: bytes) -> np.ndarray:
        if len(self) > WORD_CACHE:
            self.forget()
        if b"<|" not in text:
            text = _STOP.sub(rb" \1", text.lower())
        words = np.array([self[word] for word in text.split()], dtype=np.int64)
        if self.fresh:
            self._store()
        return words

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a text."""
        words = self._numbers(text)
        counts = self.begins[words + 1] - self.begins[words]
        return self.ids[np.repeat(self.begins[words], counts) + ranges(counts)]

    def count(self, text: str) -> int:
        """The number of ids of a text."""
        words = self._numbers(text.encode())
        return int((self.begins[words + 1] - self.begins[words]).sum())

    def _store(self) -> None:
        sizes = np.array([len(ids) for ids in self.fresh], dtype=np.int64)
        first = len(self) - len(sizes)
        stops = self.begins[first] + np.cumsum(sizes)
        if len(self) >= len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros(len(self) + 1, np.int64)])
        if stops[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(stops[-1]), np.uint32)])
        self.ids[self.begins[first]:stops[-1]] = [i for ids in self.fresh for i in ids]
        self.begins[first + 1:len(self) + 1] = stops
        self.fresh = []


def word_encoder(path: str) -> WordEncoder:
    """The encoder that this worker keeps for a tokenizer file."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Every document as pieces of at most ``length`` token ids, its end id included.

    Only longer documents are cut, into full pieces and one rest.  A null or empty
    text is a single end id.  ``start`` counts the document's ids before the piece.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            rows = []
            for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
                ids = np.append(encoder.encode(data[a:b].tobytes()), np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, size, crc = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Bins by free room; finds the fullest bin that still takes a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.with_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set while a bin with room r exists

    def add(self, number: int, room: int) -> None:
        if room:
            self.with_room.setdefault(room, []).append(number)
            self.rooms |= 1 << room

    def best_fit(self, size: int) -> tuple[int, int]:
        """The bin for a piece and the room it had, or -1 if none is large enough."""
        fitting = self.rooms >> size
        if not fitting:
            return -1, self.capacity
        room = size + (fitting & -fitting).bit_length() - 1
        bins = self.with_room[room]
        number = bins.pop()
        if not bins:
            self.rooms &= ~(1 << room)
        return number, room


def _place(pieces: np.ndarray, sizes: np.ndarray, bins: np.ndarray, open_bins: OpenBins, used: int) -> int:
    """Best-fit pieces in the given order; returns the number of bins then used."""
    for piece, size in zip(pieces.tolist(), sizes[pieces].tolist()):
        number, room = open_bins.best_fit(size)
        if number < 0:
            number, used = used, used + 1
        bins[piece] = number
        open_bins.add(number, room - size)
    return used


def _cross(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, capacity: int,
           rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``first`` into ``second`` and repair the rest."""
    fill = np.bincount(first, sizes)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[first]
    broken = np.zeros(second.max() + 1, dtype=bool)
    broken[second[injected]] = True
    kept = ~injected & ~broken[second]
    child = np.full(len(sizes), -1)
    numbers, child[injected] = np.unique(first[injected], return_inverse=True)
    more, place = np.unique(second[kept], return_inverse=True)
    child[kept] = place + len(numbers)
    used = len(numbers) + len(more)
    open_bins = OpenBins(capacity)
    for number, room in enumerate((capacity - np.bincount(child[child >= 0], sizes[child >= 0], used)).astype(int).tolist()):
        open_bins.add(number, room)
    displaced = np.flatnonzero(child < 0)
    _place(displaced[np.argsort(-sizes[displaced], kind="stable")], sizes, child, open_bins, used)
    return child


def _worth(bins: np.ndarray, sizes: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, those with fuller bins."""
    fill = np.bincount(bins, sizes)
    return -len(fill), float((fill ** 2).sum())


def evolve(sizes: np.ndarray, capacity: int, elites: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """Bin of each piece after some generations, starting from the elites if there are any."""
    least = -(-int(sizes.sum()) // capacity)
    population = list(elites)
    while len(population) < POPULATION and not any(b.max() + 1 <= least for b in population):
        noisy = sizes * (1 + 0.02 * len(population) * rng.random(len(sizes)))
        bins = np.full(len(sizes), -1)
        _place(np.argsort(-noisy, kind="stable"), sizes, bins, OpenBins(capacity), 0)
        population.append(bins)
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: _worth(bins, sizes), reverse=True)
        if population[0].max() + 1 <= least:
            break
        parents = population[:POPULATION]
        population = parents + [_cross(parents[0], other, sizes, capacity, rng) for other in parents[1:]]
    return max(population, key=lambda bins: _worth(bins, sizes))


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Pieces of one sequence lie side by side from offset 0 and never exceed
    ``length`` together.  Rows are dealt into lots of a fixed average size,
    whatever their ids, so no lot grows with the table.
    """
    pieces = reliable_checkpoint(pieces)
    lots = -(-pieces.count() // LOT_PIECES) or 1
    # The checkpoint fixes the order of rows, so a repeated task deals them out alike.
    dealt = pieces.withColumn("place", F.monotonically_increasing_id())
    dealt = dealt.withColumns({"lot": F.pmod(F.xxhash64("place"), F.lit(lots)),
                               "island": F.explode(F.array(*map(F.lit, range(ISLANDS)))),
                               "origin": F.lit(-1), "bin": F.lit(-1).cast("long")})
    schema = dealt.schema

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "place"], ignore_index=True)
        packings = [part for _, part in rows.groupby("origin", sort=True)]
        own = packings[0].reset_index(drop=True)
        elites = [part["bin"].to_numpy() for part in packings if part["bin"].iloc[0] >= 0]
        rng = np.random.default_rng([int(key[0]), int(key[1]), len(elites)])
        own["bin"] = evolve(own["length"].to_numpy(), length, elites, rng)
        own["island"] = own["origin"] = int(key[1])
        return own

    for turn in range(EPOCHS):
        if turn:
            # Each island goes on with its own packing and that of its neighbour.
            targets = F.array(F.col("origin"), (F.col("origin") + 1) % ISLANDS)
            dealt = dealt.withColumn("island", F.explode(F.array_distinct(targets)))
        dealt = reliable_checkpoint(dealt.groupBy("lot", "island").applyInPandas(epoch, schema))
    fewest = (dealt.groupBy("lot", "island").agg(F.max("bin").alias("last"))
              .groupBy("lot").agg(F.min_by("island", F.struct("last", "island")).alias("island")))
    best = dealt.join(fewest, ["lot", "island"])
    best = best.withColumn("sequence_id", F.shiftleft("lot", 24) + F.col("bin"))
    before = "sum(length) OVER (PARTITION BY sequence_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return best.withColumn("offset", F.coalesce(F.expr(before), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its sequence and place there.

    Repeated rows are packed as often as they occur; null texts count as empty.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, length), length)


def packed_documents(spark, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 word-BPE tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
