"""Token counts that follow edits of a document without encoding it again.

A document is cut after white space into segments, the leaves of a tree whose nodes
hold the characters and tokens below them.  An edit is found by its position from the
root down.  Only the segments that it touches and those beside it are encoded anew,
and the sums above them change.  Trees are plain arrays that a table can keep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fundlens.llm.packing import word_encoder

#: A segment ends at the first white space after so many characters.
SEGMENT = 512

#: An edit replaces the characters from ``start`` to before ``end`` of the text that earlier edits left.
EDITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("text", T.StringType())]))


def _segments(text: str) -> list[str]:
    pieces, start = [], 0
    while start < len(text):
        end = start + SEGMENT
        while end < len(text) and text[end - 1] not in " \n\t":
            end += 1
        pieces.append(text[start:end])
        start = end
    return pieces or [""]


class CountTree:
    """Characters and tokens of a document's segments; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, count) -> CountTree:
        """Encode every segment once."""
        pieces = _segments(text)
        leaves = 1 << (len(pieces) - 1).bit_length()
        chars, tokens = np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64)
        chars[leaves:leaves + len(pieces)] = [len(p) for p in pieces]
        tokens[leaves:leaves + len(pieces)] = [count(p) for p in pieces]
        for sums in (chars, tokens):
            low = leaves
            while low > 1:
                sums[low // 2:low] = sums[low:2 * low].reshape(-1, 2).sum(1)
                low //= 2
        return cls(chars, tokens)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at a position, and where the leaf begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, replacement: str, count) -> tuple[str, int]:
        """Apply an edit; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        if not text:
            first = last = begin = stop = 0
        else:
            first, begin = self.find(max(start - 1, 0))
            last, stop = self.find(min(end, len(text) - 1))
            stop += int(self.chars[self.leaves + last])
        region = text[begin:start] + replacement + text[end:stop]
        at = slice(self.leaves + first, self.leaves + last + 1)
        self.chars[at], self.tokens[at] = 0, 0
        self.chars[at.start], self.tokens[at.start] = len(region), count(region)
        low, high = at.start // 2, (at.stop - 1) // 2
        while low:
            for sums in (self.chars, self.tokens):
                sums[low:high + 1] = sums[2 * low:2 * high + 2].reshape(-1, 2).sum(1)
            low, high = low // 2, high // 2
        return text[:start] + replacement + text[end:], len(region)


def with_count_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``chars`` and ``tokens``, the nodes of each text's count tree; the root is at index 1.

    Null texts count as empty.  The tokenizer must treat white space as a boundary only.
    """
    names = [*docs.columns, "chars", "tokens"]
    schema = T.StructType([*docs.schema, *(T.StructField(n, T.ArrayType(T.LongType())) for n in names[-2:])])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_encoder(tokenizer_path).count
        for batch in batches:
            trees = [CountTree.build(text or "", count) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([getattr(t, n) for t in trees], pa.list_(pa.int64())) for n in names[-2:])], names)

    return docs.mapInArrow(build, schema)


def _applied(text: str, tree: CountTree, edits: Sequence[dict] | None, count) -> tuple[str, int]:
    encoded = 0
    for edit in edits or []:
        if edit and edit["start"] is not None and edit["end"] is not None:
            text, more = tree.edit(text, edit["start"], edit["end"], edit["text"] or "", count)
            encoded += more
    return text, encoded


def apply_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the ``edits`` of each text in turn and bring its count tree up to date.

    ``docs`` comes from :func:`with_count_trees` and has a column ``edits`` of type
    :data:`EDITS`.  ``text``, ``chars`` and ``tokens`` change; ``n_before``,
    ``n_tokens`` and ``n_encoded`` (characters encoded again) are added.  Positions
    beyond a text are cut back to its end; edits that are null or lack a position
    change nothing.
    """
    names = [*docs.columns, "n_before", "n_tokens", "n_encoded"]
    schema = T.StructType([*docs.schema, *(T.StructField(n, T.LongType()) for n in names[-3:])])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_encoder(tokenizer_path).count
        for batch in batches:
            new: dict[str, list] = {name: [] for name in ("text", "chars", "tokens", *names[-3:])}
            for text, chars, tokens, edits in zip(*(batch.column(n).to_pylist() for n in ("text", "chars", "tokens", "edits"))):
                tree = CountTree(np.array(chars), np.array(tokens))
                new["n_before"].append(int(tree.tokens[1]))
                after, encoded = _applied(text or "", tree, edits, count)
                for name, value in (("text", after), ("chars", tree.chars), ("tokens", tree.tokens),
                                    ("n_tokens", int(tree.tokens[1])), ("n_encoded", encoded)):
                    new[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[n], batch.schema.field(n).type if n in batch.schema.names else pa.int64())
                 if n in new else batch.column(n) for n in names], names)

    return docs.mapInArrow(update, schema)


def count_edited_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` with the tokens before and after its ``edits`` and the characters encoded again."""
    trees = with_count_trees(docs.select("doc_id", F.col("text").cast("string").alias("text"), "edits"), tokenizer_path)
    return apply_edits(trees, tokenizer_path).select("doc_id", "n_before", "n_tokens", "n_encoded",
                                                     F.char_length("text").cast("long").alias("n_chars"))
