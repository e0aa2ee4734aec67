"""A hierarchical Pitman-Yor language model of words and their letters.

A text is its lower-cased words and an end.  Each text is a restaurant.  What it has
not served yet comes from the restaurant of the two words before, which backs off to
that of the one word before and then to that of all words.  There, new tables spell
their word, letter by letter, in restaurants for the four letters before.  Each new
table sends a customer on to the restaurant of the shorter context, which several
contexts share.  A word sits at one table of a restaurant of words.  For letters Gibbs
sweeps reseat the customers dish by dish, and scores average the predictive
probabilities over sweeps, so even a word never seen gets its due.

Texts lie in parts and the restaurants' dishes in lots by hash.  A part asks each lot
about its own distinct word sequences, and the answers return in the order asked.

Letters fall into 32 classes, so the model never has more than 2**25
probabilities however large the corpus is; a second table tells the bytes of a
class apart.  A plain word-frequency model serves as the measure to beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundlens.llm.lots import TEXT_PER_LOT, groups_of, packed, unpacked
from fundlens.llm.text_arrays import ASCII_LOWER, IS_SPACE, flat_text, mix, ranges, text_chunks, word_bounds, word_hashes
from fundlens.session import reliable_checkpoint

#: Letters of context, and bits of a class.
ORDER, BITS = 4, 5
CLASSES = 1 << BITS
#: The classes: end, gap, a to z, digits, other ASCII, first bytes and later bytes of longer characters.
END, GAP = 0, 1
CLASS_OF = np.full(256, 29, dtype=np.uint8)
CLASS_OF[97:123] = np.arange(2, 28)
CLASS_OF[48:58] = 28
CLASS_OF[192:] = 30
CLASS_OF[128:192] = 31
#: Classes from this one on hold several bytes.
MIXED = 28

SWEEPS, BURN_IN, STRENGTH = 12, 4, 2.0
#: The same for the restaurant that each text is.
TEXT_DISCOUNT, TEXT_STRENGTH = 0.8, 20.0
#: Bytes of text in a part: the more, the fewer of its word sequences are distinct.
PART_BYTES = 4 << 20
#: Words before a word that have a restaurant.
WORDS_BEFORE = 2

_BLOCK = CLASSES ** ORDER


class Letters:
    """The letters of texts, each with its context.

    ``code`` holds the class of a letter and, in higher bits, the classes of those
    before it, the nearest lowest; before a text all are ends.  ``tokens`` are the
    places at which words and ends begin, ``names`` their hashes (0 for an end)
    and ``of_text`` their texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = ASCII_LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        texts = len(offsets) - 1
        self.counts = np.diff(first) + 1
        self.of_text = np.repeat(np.arange(texts), self.counts)
        last = np.cumsum(self.counts) - 1
        is_word = np.ones(len(self.of_text), dtype=bool)
        is_word[last] = False
        self.names = np.zeros(len(is_word), dtype=np.uint64)
        self.names[is_word] = word_hashes(data, starts, ends)
        sizes = np.ones(len(is_word), dtype=np.int64)
        sizes[is_word] += ends - starts
        stops = np.cumsum(sizes)
        self.tokens, self.sizes = stops - sizes, sizes

        self.bytes = np.zeros(stops[-1], dtype=np.uint8)
        letter = np.ones(stops[-1], dtype=bool)
        letter[stops - 1] = False
        letters = data[~IS_SPACE[data]]
        self.bytes[letter] = letters
        classes = np.full(stops[-1], GAP, dtype=np.int32)
        classes[stops[last] - 1] = END
        classes[letter] = CLASS_OF[letters]
        self.code = classes.copy()
        final = stops[last] - 1
        begins = np.r_[0, final[:-1] + 1]
        for back in range(1, ORDER + 1):
            self.code[back:] |= classes[:-back] << (BITS * back)
        for k in range(ORDER):
            place = (begins + k)[begins + k <= final]
            self.code[place] &= (1 << (BITS * (k + 1))) - 1

    def mixed(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of letters whose class has several bytes, and each byte after the class before it."""
        place = np.flatnonzero(self.code % CLASSES >= MIXED)
        return place, ((self.code[place] >> BITS) % CLASSES) << 8 | self.bytes[place]


class Sequences:
    """Distinct word sequences of texts: single words, pairs and so on up to ``WORDS_BEFORE + 1`` words.

    For each of the given ``lengths``, less one word, ``keys`` has their sorted hashes, ``of_token`` the place there of
    the sequence that ends with a token, and ``first`` one such token for each key.
    ``context`` is the place of the sequence before a token among those one word
    shorter.  Key 0 stands for the start of a text.
    """

    def __init__(self, names: np.ndarray, counts: np.ndarray, lengths: range = range(WORDS_BEFORE + 1)):
        begins = np.cumsum(counts) - counts
        self.keys, self.of_token, self.first, self.context = {}, {}, {}, {}
        hashes = names
        for length in range(lengths.stop):
            if length:
                before = np.r_[np.uint64(0), hashes[:-1]]
                before[begins] = 0
                hashes = mix(mix(before + np.uint64(length)) + names)
            if length - 1 in self.of_token:
                self.context[length] = np.r_[0, self.of_token[length - 1][:-1]]
                self.context[length][begins] = 0
            if length in lengths:
                every = np.r_[hashes, np.uint64(0)]
                order = np.argsort(every)
                every = every[order]
                new = np.r_[True, every[1:] != every[:-1]]
                place = np.empty(len(order), np.int64)
                place[order] = np.cumsum(new) - 1
                self.keys[length], self.of_token[length] = every[new], place[:-1]
                self.first[length] = np.minimum(order[new], len(names) - 1)


#: What lots add up for each key: customers of the dish, customers and tables of the
#: restaurant with this context, and occurrences.
_SUMS = ["customers", "inside", "tables", "seen"]
_ASKED = "lot int, part long, keys binary, " + ", ".join(f"{name} binary" for name in _SUMS)
#: The totals are over the dishes whose table the part opens.
_TOTALS = ["total", "kinds", "once", "twice", "words"]
_ANSWERS = ("part long, level int, lot int, " + ", ".join(f"{name} binary" for name in [*_SUMS, "opens"])
            + ", " + ", ".join(f"{name} long" for name in _TOTALS))


def _asked(part: int, lots: int, keys: np.ndarray, sums: dict[str, np.ndarray]) -> pa.Table:
    """A row for each lot that has some of the sorted keys; sums that are all zero stay empty."""
    found = groups_of((keys >> np.uint64(65 - lots.bit_length())).astype(np.int64))
    cut = lambda name, at: _small(sums[name][at]) if name in sums else b""
    return pa.table([pa.array([lot for lot, _ in found], pa.int32()), pa.array([part] * len(found), pa.int64()),
                     pa.array([packed(keys[at]) for _, at in found], pa.binary()),
                     *(pa.array([cut(name, at) for _, at in found], pa.binary()) for name in _SUMS)],
                    ["lot", "part", "keys", *_SUMS])


def _small(values: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, compressed, and none if all are zero."""
    most = int(values.max(initial=0))
    return zstandard.compress(packed(values.astype(np.min_scalar_type(most))), 1) if most else b""


def _numbers(data: bytes, size: int) -> np.ndarray:
    """The ``size`` counts that :func:`_small` wrote."""
    if not data:
        return np.zeros(size, np.int64)
    data = zstandard.decompress(data)
    return unpacked(data, np.dtype(f"u{len(data) // size}")).astype(np.int64)


def seated_words(asked: DataFrame, level: int) -> DataFrame:
    """Add up what all parts say of each key, and choose the part that opens the table of each dish."""
    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        keys = [unpacked(x.as_py(), np.uint64) for x in table["keys"]]
        sizes = np.array([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        new = np.r_[True, keys[order][1:] != keys[order][:-1]]
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        found = {}
        for name in _SUMS:
            each = np.concatenate([_numbers(x.as_py(), n) for x, n in zip(table[name], sizes)])
            if name == "customers":
                guests = order[each[order] > 0]
                opens = np.zeros(len(keys), np.int64)
                opens[guests[np.r_[True, group[guests][1:] != group[guests][:-1]][:len(guests)]]] = 1
            found[name] = np.add.reduceat(each[order], np.flatnonzero(new))[group] if each.any() else each
        served, opened = found["customers"], opens > 0
        totals = [served * opens, opens, opened & (served == 1), opened & (served == 2), found["seen"] * opens]
        begins = np.cumsum(sizes) - sizes
        cut = lambda x: pa.array([_small(x[a:a + n]) for a, n in zip(begins, sizes)], pa.binary())
        return pa.table([table["part"], pa.array([level] * len(table), pa.int32()), table["lot"],
                         *(cut(found[name]) for name in _SUMS), cut(opens),
                         *(pa.array(np.add.reduceat(x.astype(np.int64), begins)) for x in totals)],
                        ["part", "level", "lot", *_SUMS, "opens", *_TOTALS])

    return asked.groupBy("lot").applyInArrow(settle, _ANSWERS)


def _answered(answers: pa.Table, level: int, keys: np.ndarray, lots: int, names: list[str]) -> dict[str, np.ndarray]:
    """The named answers for a part's keys of one level, in the order of the keys."""
    rows = answers.filter(pc.equal(answers["level"], level)).sort_by("lot")
    sizes = [at.stop - at.start for _, at in groups_of((keys >> np.uint64(65 - lots.bit_length())).astype(np.int64))]
    return {name: np.concatenate([_numbers(x.as_py(), n) for x, n in zip(rows[name], sizes, strict=True)])
            for name in names}


def stored_parts(source: DataFrame) -> DataFrame:
    """Rows in parts of a few megabytes of text, stored so that each part stays the same."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for rows, data, _ in text_chunks(batches, "text", PART_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
                stream.write_batch(rows)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(data)]), pa.array([sink.getvalue().to_pybytes()])],
                                             ["part", "size", "rows"])
            part += 1

    return reliable_checkpoint(source.mapInArrow(pack, "part long, size long, rows binary"))


def _opened(rows: bytes) -> tuple[pa.RecordBatch, Letters]:
    batch = pa.ipc.open_stream(rows).read_next_batch()
    return batch, Letters(*flat_text(batch.column("text")))


def _sequences(rows: bytes, lengths: range) -> tuple[np.ndarray, Sequences]:
    """Whether the model learns from each token, and the sequences of a part."""
    batch = pa.ipc.open_stream(rows).read_next_batch()
    data, offsets = flat_text(batch.column("text"))
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    counts = np.diff(first) + 1
    is_word = np.ones(counts.sum(), dtype=bool)
    is_word[np.cumsum(counts) - 1] = False
    names = np.zeros(len(is_word), np.uint64)
    names[is_word] = word_hashes(data, starts, ends)
    return np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), counts), Sequences(names, counts, lengths)


def word_restaurants(parts: DataFrame, lots: int) -> list[DataFrame]:
    """Answers to all parts about single words, pairs and so on; the longest are seated first."""
    def ask_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch["part"].to_pylist(), batch["rows"]):
                learn, found = _sequences(rows.as_py(), range(WORDS_BEFORE, WORDS_BEFORE + 1))
                keys = found.keys[WORDS_BEFORE]
                served = np.bincount(found.of_token[WORDS_BEFORE][learn], minlength=len(keys))
                yield from _asked(part, lots, keys, {"customers": served}).to_batches()

    def asking(level: int):
        def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
            learn, found = _sequences(texts["rows"][0].as_py(), range(level, level + 2))
            keys, longer = found.keys[level], _answered(answers, level + 1, found.keys[level + 1], lots, ["customers", "opens"])
            # Each new table of a longer context sends a customer on.
            new = np.flatnonzero(longer["opens"])
            token = found.first[level + 1][new]
            count = lambda place, weights=None: np.bincount(place, weights, len(keys)).astype(np.int64)
            context = found.context[level + 1][token]
            sums = {"customers": count(found.of_token[level][token]), "tables": count(context),
                    "inside": count(context, longer["customers"][new])}
            if level == 0:
                sums["seen"] = count(found.of_token[0][learn])
            return _asked(texts["part"][0].as_py(), lots, keys, sums)
        return ask

    asked, answers = parts.select("part", "rows").mapInArrow(ask_longest, _ASKED), []
    for level in reversed(range(WORDS_BEFORE + 1)):
        if answers:
            asked = parts.groupBy("part").cogroup(answers[0].select(
                "part", "level", "lot", "customers", "opens").groupBy("part")).applyInArrow(asking(level), _ASKED)
        answers.insert(0, reliable_checkpoint(seated_words(asked, level)))
    return answers


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it ends, not once its plan is collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def letter_counts(parts: DataFrame, words: DataFrame, lots: int) -> DataFrame:
    """Occurrences ``n`` of each ``key`` in the spelling of new words; ``kind`` is ``letter`` or ``byte``."""
    def count(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, found = _opened(texts["rows"][0].as_py())
        names, first = np.unique(np.r_[found.names, np.uint64(0)], return_index=True)
        new = first[_answered(answers, 0, names, lots, ["opens"])["opens"] > 0]
        at = np.repeat(found.tokens[new], found.sizes[new]) + ranges(found.sizes[new])
        chosen = np.zeros(len(found.code), dtype=bool)
        chosen[at] = True
        spot, mixed = found.mixed()
        tables = []
        for kind, values in (("letter", found.code[at]), ("byte", mixed[chosen[spot]])):
            keys, n = np.unique(values, return_counts=True)
            tables.append(pa.table([pa.array([kind] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
                                    pa.array(n.astype(np.int64))], ["kind", "key", "n"]))
        return pa.concat_tables(tables)

    words = words.select("part", "level", "lot", "opens")
    found = parts.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(count, "kind string, key long, n long")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take when seated one after another.

    ``pull`` is the weight of a new table with that dish.  Beyond the first few,
    customers sit down in batches that grow with the number already seated.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    active = np.flatnonzero(customers > seated)
    while len(active):
        now = np.minimum(customers[active] - seated[active], np.maximum(1, seated[active] // 4))
        new = pull[active] / (pull[active] + seated[active] - discount * tables[active])
        tables[active] += rng.binomial(now, np.clip(new, 0, 1))
        seated[active] += now
        active = active[customers[active] > seated[active]]
    return tables


def _discount(counts: np.ndarray) -> float:
    """Share of the mass of new dishes, from dishes served once and twice."""
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


def predictive(contexts: np.ndarray, counts: np.ndarray, base: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Probability of each class in each context, averaged over Gibbs sweeps.

    ``counts`` has a row for each of the ``contexts``, which are full ones with the
    same nearest letter, the farthest letter in the highest bits.  ``base`` is what
    the shortest context falls back on.  The result has a row for every context.
    """
    width = CLASSES ** (ORDER - 2)
    parents = [contexts % width] + [np.arange(CLASSES ** k) % CLASSES ** (k - 1) for k in range(ORDER - 2, 0, -1)]

    def passed_on(level: int) -> np.ndarray:
        size = CLASSES ** (ORDER - 2 - level)
        total = np.zeros((size, CLASSES), dtype=np.int64)
        np.add.at(total, parents[level], tables[level])
        return total

    customers, tables = [counts], [np.minimum(counts, 1)]
    for level in range(ORDER - 1):
        customers.append(passed_on(level))
        tables.append(np.minimum(customers[-1], 1))
    discounts = [_discount(c) for c in customers]
    found, shorter = np.zeros(counts.shape), np.zeros((width, CLASSES))
    for sweep in range(SWEEPS):
        below = base[None, :]
        for level in reversed(range(ORDER)):
            parent = below[parents[level]] if level < ORDER - 1 else below
            if level == 0 and sweep >= BURN_IN:
                shorter += below
            c, d = customers[level], discounts[level]
            fresh = (STRENGTH + d * tables[level].sum(1, keepdims=True)) * parent
            below = (c - d * tables[level] + fresh) / (STRENGTH + c.sum(1, keepdims=True))
            some = c > 0
            tables[level][some] = seat(c[some], fresh[some], d, rng)
        if sweep >= BURN_IN:
            found += below
        for level in range(1, ORDER):
            customers[level] = passed_on(level - 1)
            tables[level] = np.minimum(np.maximum(tables[level], customers[level] > 0), customers[level])
    every = np.tile(shorter, (CLASSES, 1))
    every[contexts] = found
    return every / (SWEEPS - BURN_IN)


def fit_letter_model(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the letter and byte probabilities, from :func:`letter_counts`.

    Restaurants whose contexts end in the same letter are sampled together, each
    such part by its own task.  Both tables have a fixed largest size.
    """
    letters = counts.where("kind = 'letter'")
    kinds = letters.groupBy((F.col("key") % CLASSES).alias("letter")).agg(
        F.count_distinct(F.shiftright("key", BITS) % CLASSES).alias("n")).collect()
    base = np.full(CLASSES, 0.1)
    for row in kinds:
        base[row.letter] += row.n
    base /= base.sum()

    def sample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        code = rows["key"].to_numpy()
        contexts, row = np.unique(code >> (2 * BITS), return_inverse=True)
        cells = np.zeros((len(contexts), CLASSES), dtype=np.int64)
        cells[row, code % CLASSES] = rows["n"].to_numpy()
        found = predictive(contexts, cells, base, np.random.default_rng(int(key[0])))
        return pd.DataFrame({"nearest": [int(key[0])], "logs": [np.log10(found).astype(np.float16).tobytes()]})

    parts = letters.groupBy((F.shiftright("key", BITS) % CLASSES).alias("nearest")).applyInPandas(
        sample, "nearest long, logs binary")
    table = np.empty((CLASSES, _BLOCK), np.float16)
    table[:] = np.tile(np.log10(base), _BLOCK // CLASSES)
    for row in parts.toLocalIterator():
        table[row.nearest] = np.frombuffer(row.logs, np.float16)

    seen = np.zeros((CLASSES, 256))
    for row in counts.where("kind = 'byte'").collect():
        seen[row.key >> 8, row.key & 255] = row.n
    chance = np.zeros_like(seen)
    for group in range(MIXED, CLASSES):
        has = CLASS_OF == group
        overall = (seen[:, has].sum(0) + 0.5) / (seen[:, has].sum() + 0.5 * has.sum())
        chance[:, has] = (seen[:, has] + 5 * overall) / (seen[:, has].sum(1, keepdims=True) + 5)
    return table, np.log10(np.where(chance > 0, chance, 1)).ravel()


def seats_in_text(words: np.ndarray, of_text: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as a restaurant below that of the corpus, token by token; ``words`` numbers the words from 0.

    Returns the probability of a token from what its text held before, and the
    weight that remains for the corpus.  A word sits at one table of its text.
    """
    # Text, word and place in one number each sort faster than three columns.
    place = np.arange(len(words))
    bits = len(words).bit_length()
    keys = np.sort((of_text * (int(words.max()) + 1) + words) << bits | place)
    order, keys = keys & ((1 << bits) - 1), keys >> bits
    new = np.r_[True, keys[1:] != keys[:-1]]
    before, is_new = np.empty_like(place), np.empty_like(new)
    before[order] = place - place[new][np.cumsum(new) - 1]
    is_new[order] = new
    begins = np.repeat(np.cumsum(counts) - counts, counts)
    tables = np.cumsum(is_new) - is_new
    tables -= tables[begins]
    seated = TEXT_STRENGTH + place - begins
    return np.maximum(before - TEXT_DISCOUNT, 0) / seated, (TEXT_STRENGTH + TEXT_DISCOUNT * tables) / seated


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from the texts of ``training``.

    Adds to the columns of ``docs`` other than ``text``: ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (word frequencies, half a count added), ``score`` (this model)
    and ``perplexity`` per token.  Scores are base-10 logarithms of the text's
    probability.  Null texts count as empty; repeated rows are scored each.
    """
    kept = [c for c in docs.columns if c != "text"]
    asked = _source(docs, F.lit(False), F.lit(True))
    learnt = training.select("text", F.lit(True).alias("learn"), F.lit(False).alias("asked"),
                             *(F.lit(None).cast(asked.schema[f"kept_{i}"].dataType).alias(f"kept_{i}") for i in range(len(kept))))
    return _scored(asked.union(learnt), kept)


def _source(docs: DataFrame, learn: Column, asked: Column) -> DataFrame:
    kept = [c for c in docs.columns if c != "text"]
    return docs.select("text", learn.alias("learn"), asked.alias("asked"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)))


def _scored(source: DataFrame, kept: list[str]) -> DataFrame:
    """Scores of the rows ``asked`` for, by a model of those to ``learn`` from."""
    parts = stored_parts(source)
    lots = 1 << max(3, int((parts.agg(F.sum("size")).first()[0] or 0) // TEXT_PER_LOT).bit_length())
    with brief_shuffles(source.sparkSession):
        answers = word_restaurants(parts, lots)
        spelling = reliable_checkpoint(letter_counts(parts, answers[0], lots))
    sums = [{k: v or 0 for k, v in a.agg(*(F.sum(t).alias(t) for t in _TOTALS)).first().asDict().items()} for a in answers]
    discounts = [min(max(s["once"] / max(s["once"] + 2 * s["twice"], 1), 0.05), 0.95) for s in sums]
    total, kinds, words = (sums[0][k] for k in ("total", "kinds", "words"))
    scale = float(np.log10(words + 0.5 * (kinds + 1)))
    shared = source.sparkSession.sparkContext.broadcast(fit_letter_model(spelling))
    carried = [f"kept_{i}" for i in range(len(kept))]
    names_out = [*carried, "n_tokens", "n_known", "base_score", "score"]
    types = [*(source.schema[k].dataType.simpleString() for k in carried), "long", "long", "double", "double"]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        letter_logs, byte_logs = shared.value
        letter_logs = letter_logs.ravel()
        rows, found = _opened(texts["rows"][0].as_py())
        code, size = found.code, rows.num_rows
        logs = letter_logs[((code >> BITS) % CLASSES) * _BLOCK + ((code >> (2 * BITS)) << BITS | code % CLASSES)]
        logs = logs.astype(np.float64)
        place, mixed = found.mixed()
        logs[place] += byte_logs[mixed]
        chance = 10 ** np.add.reduceat(logs, found.tokens)

        sequences, shorter = Sequences(found.names, found.counts), None
        for level, discount in enumerate(discounts):
            known = _answered(answers, level, sequences.keys[level], lots, _SUMS)
            served = known["customers"][sequences.of_token[level]]
            if level == 0:
                seen, inside, tables = known["seen"][sequences.of_token[0]], total, kinds
            else:
                inside, tables = (shorter[k][sequences.context[level]] for k in ("inside", "tables"))
            chance = (np.maximum(served - discount, 0) + (STRENGTH + discount * tables) * chance) / (STRENGTH + inside)
            shorter = known
        here, beyond = seats_in_text(sequences.of_token[0], found.of_text, found.counts)
        add_up = lambda values: np.bincount(found.of_text, values, size)
        return pa.table([*(rows.column(k) for k in carried), pa.array(found.counts), pa.array(add_up(seen > 0).astype(np.int64)),
                         pa.array(add_up(np.log10(seen + 0.5) - scale)), pa.array(add_up(np.log10(here + beyond * chance)))],
                        names_out).filter(rows.column("asked"))

    every = reduce(DataFrame.union, (a.select("part", "level", "lot", *_SUMS) for a in answers))
    result = parts.groupBy("part").cogroup(every.groupBy("part")).applyInArrow(score, ", ".join(map(" ".join, zip(names_out, types))))
    return result.select(*(F.col(k).alias(c) for c, k in zip(kept, carried)), "n_tokens", "n_known", F.lit(int(words)).cast("long").alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def score_documents(spark, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of them by the checksum of their id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = F.coalesce(remainder == 1, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return _scored(_source(docs, ~F.col("held_out"), F.lit(True)), ["doc_id", "held_out"])
