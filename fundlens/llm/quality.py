"""Quality rules: counts of each text, and bounds on how well it compresses.

Repetitive text compresses far better than prose and random text far worse.
Since a longer text also compresses better, the bounds depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.text_arrays import IS_SPACE, RangeHashes, byte_hashes, text_chunks, word_bounds

#: Up to so many bytes, the compression ratio of a text lies between these bounds.
WHOLE_BANDS = [
    (300, 0.0, 2.0), (600, 1.1, 2.0), (1_000, 1.2, 2.1), (2_000, 1.3, 2.3), (4_000, 1.4, 2.35),
    (8_000, 1.5, 2.5), (16_000, 1.5, 2.6), (32_000, 1.5, 2.7), (1 << 62, 1.5, 3.0),
]
#: Bytes of a fixed chunk, the bounds of its ratio, and the share of chunks that may lie outside.
CHUNK, CHUNK_LOW, CHUNK_HIGH, CHUNK_SHARE = 2048, 1.3, 2.6, 0.2
#: zstandard level.
LEVEL = 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NOT_NEW_LINE_END = np.arange(256) == 0x0A


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    total = np.r_[0, np.cumsum(flags)]
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(values: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it did before."""
    order = np.lexsort((np.arange(len(values)), values, texts))
    same = (values[order][1:] == values[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    later, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    starts, ends, first = word_bounds(data, offsets)
    n_words = np.diff(first)
    of_text = np.repeat(np.arange(len(n_words)), n_words)
    hashes = byte_hashes(data)

    windows = RangeHashes(hashes.of(starts, ends))
    begin = np.flatnonzero(of_text[2:] == of_text[:-2])
    twice, _ = _repeats(windows.of(begin, begin + 3), of_text[begin])
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[begin[twice] + k] = True

    line_start, line_end, first_line = word_bounds(data, offsets, _NOT_NEW_LINE_END)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = np.repeat(np.arange(len(n_words)), np.diff(first_line))[has_word]
    _, again = _repeats(hashes.of(line_start[has_word], line_end[has_word]), line_text)
    return {
        "n_words": n_words,
        "word_chars": _sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(n_words)),
        "n_repeat_words": np.bincount(of_text[repeated], minlength=len(n_words)),
    }


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks out of bounds, and whether both are accepted."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(compressor.compress(text))
    _, low, high = next(band for band in WHOLE_BANDS if len(text) <= band[0])
    outside = 0.0
    if len(text) > CHUNK:
        # The last chunk ends with the text, so that every byte lies in one.
        places = [*range(0, len(text) - CHUNK, CHUNK), len(text) - CHUNK]
        ratios = np.array([CHUNK / len(compressor.compress(text[i:i + CHUNK])) for i in places])
        outside = float(((ratios < CHUNK_LOW) | (ratios > CHUNK_HIGH)).mean())
    return ratio, outside, low <= ratio <= high and outside <= CHUNK_SHARE


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, compression ratio and verdict for every document, in one pass without a shuffle.

    ``base_failed`` marks texts with under 50 words or with over half of their
    words in repeated three-word windows.  ``kept`` is false for those and for
    texts whose compression is out of bounds, as a whole or in too many chunks.
    Null texts count as empty and are not kept.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        for rows, data, offsets in text_chunks(batches, "text"):
            found = text_counts(data, offsets)
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            ratio, outside, accepted = map(np.array, zip(*(
                compression_verdict(data[a:b].tobytes(), compressor) for a, b in zip(offsets, offsets[1:]))))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in counts), pa.array(failed),
                 pa.array(ratio), pa.array(outside), pa.array(accepted & ~failed)],
                ["doc_id", *counts, "base_failed", "compression_ratio", "chunks_outside", "kept"])

    return docs.mapInArrow(judge, f"doc_id {id_type}, {', '.join(f'{c} long' for c in counts)}, "
                           "base_failed boolean, compression_ratio double, chunks_outside double, kept boolean")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality report of the documents table."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
