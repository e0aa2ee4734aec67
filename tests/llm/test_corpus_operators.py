"""Corpus operators against brute-force definitions on small, odd texts made up here."""

import hashlib
import os
import random
import string
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import (language_model, mixing, near_duplicates, packing, passages, quality, repeats, text_arrays,
                          token_counts, toxicity, vector_search)

SCHEMA = "doc_id long, text string, row string, part string, fingerprint string"


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats, junk, empty and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = prose(90), prose(3000)
    found = [prose(rng.randint(1, 300)) for _ in range(25)]
    found += [shared + " " + prose(50), prose(40) + "\n" + shared, "Start " + shared + "\t\r\n end", long, long, long + " more"]
    found += ["of " * 700, "x" * 1000, "", None, None, " \n\t ", "A b c d\x85e f.", "one", "One", shared]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "r", "p", "f") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _bytes(text):
    return (text or "").encode()


def test_near_duplicate_groups(docs, nothing, texts):
    def fingerprint(text):
        words = _bytes(text).lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "only here one two"),
            (None, "twice without id at all"), (None, "twice without id at all"), (9, "same id x y z"), (9, "other text p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[2], rows[4], rows[5], rows[7], rows[8]])


def test_fingerprint_index_links_what_all_pairs_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)).tolist())))
                        for c in centres for _ in range(40)])
    table = spark.createDataFrame([(int(p.astype(np.int64)),) for p in prints], "fingerprint long")
    links = {(r.a, r.b) for r in near_duplicates.fingerprint_links(table).collect()}

    def components(pairs):
        root = {int(p): int(p) for p in prints.astype(np.int64)}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        groups = {}
        for p in root:
            groups.setdefault(find(p), set()).add(p)
        return {frozenset(g) for g in groups.values()}

    signed = prints.astype(np.int64).tolist()
    near = [(signed[i], signed[j]) for i in range(len(prints))
            for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4).tolist()]
    assert components(links) == components(near)


def test_passages_of_earlier_documents_go(docs, nothing, texts):
    words = {i: _bytes(t).split() for i, t in texts.items()}
    owner = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            owner.setdefault(tuple(words[i][j:j + 13]), i)
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if owner[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept, found[i].row) == (len(w), len(gone), kept, "r")
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_repeated_strings_go(docs, nothing, texts):
    data = {i: _bytes(t) for i, t in texts.items()}
    seen = Counter(b[j:j + 400] for b in data.values() for j in range(len(b) - 399))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for j in range(len(b) - 399):
            if seen[b[j:j + 400]] > 1:
                gone[j:j + 400] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(b), int(gone.sum()), runs), i
        assert hashlib.sha256(found[i].kept).digest() == hashlib.sha256(kept).digest()
    assert repeats.remove_repeats(nothing).count() == 0


def test_a_passage_in_very_many_texts_is_spread(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdéfgh ") for _ in range(n))
    shared, more = prose(120), [prose(30) for _ in range(3)]
    texts = {i: prose(50) + rng.choice(more) + shared + rng.choice(more) + prose(50) for i in range(300)}
    data = {i: _bytes(t) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    seen = Counter(t[j:j + 100] for t in data.values() for j in range(len(t) - 99))
    for crowd in (10, 10_000):
        for r in repeats.remove_repeats(docs, 100, crowd).collect():
            text = data[r.doc_id]
            gone = {k for j in range(len(text) - 99) if seen[text[j:j + 100]] > 1 for k in range(j, j + 100)}
            assert r.kept == bytes(c for k, c in enumerate(text) if k not in gone)


def test_suffix_order_is_that_of_bytes():
    rows = np.random.default_rng(1).integers(97, 99, (500, 24)).astype(np.uint8)
    order = repeats.suffix_order(rows)
    assert [rows[i].tobytes() for i in order] == sorted(r.tobytes() for r in rows)


def test_packing_is_a_lossless_round_trip(docs, nothing, texts, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    rows = packing.pack_documents(docs.union(docs), tokenizer_path, 256).collect()
    lengths = Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
    assert lengths == {i: 2 * n for i, n in ids.items()}
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 256 and len(used) <= 1.02 * sum(lengths.values()) / 256 + 1
    assert packing.pack_documents(nothing, tokenizer_path).count() == 0


def test_pieces_hold_the_tokens_of_their_documents(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = set()
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            expected.add((i, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    found = packing.pack_documents(docs, tokenizer_path, 256).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_counts_follow_edits(spark, texts, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    edits = {i: [(a := rng.randint(0, 1500), a + rng.randint(0, 900), rng.choice(["", "new words", " x ", "é"]))
                 for _ in range(4)] for i in texts}
    docs = spark.createDataFrame([(i, t, edits[i]) for i, t in texts.items()],
                                 f"doc_id long, text string, edits {token_counts.EDITS.simpleString()}")
    for r in token_counts.count_edited_documents(docs, tokenizer_path).collect():
        text = texts[r.doc_id] or ""
        for start, end, new in edits[r.doc_id]:
            text = text[:start] + new + text[end:]
        assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_quality_counts_and_verdicts(docs, nothing, texts):
    for r in quality.quality_report(docs).collect():
        text = _bytes(texts[r.doc_id])
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split(b"\n") if x.split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == len(b"".join(words).decode())
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.quality_report(nothing).count() == 0


def test_texts_that_compress_too_well_or_too_badly_go(spark):
    # Made-up texts: prose of several lengths, the same sentence over and over, junk, and prose with junk in it.
    rng = random.Random(4)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    junk = lambda n: " ".join("".join(rng.choice(string.printable[:94]) for _ in range(12)) for _ in range(n))
    texts = [prose(n) for n in (60, 150, 400, 1500, 6000)]
    texts += [", ".join([prose(12)] * 80), junk(60), junk(900), prose(1500) + " " + junk(700), prose(3000) + " " + junk(60)]

    def accepted(text):
        packed_size = lambda part: len(zstandard.ZstdCompressor(level=quality.LEVEL, write_content_size=False).compress(part))
        low, high = next((low, high) for most, low, high in quality.WHOLE_BANDS if len(text) <= most)
        if not low <= len(text) / packed_size(text) <= high:
            return False
        size = quality.CHUNK
        chunks = [text[i:i + size] for i in range(0, len(text), size)]
        if len(chunks) == 1:
            return True
        chunks[-1] = text[-size:]
        bad = [c for c in chunks if not quality.CHUNK_LOW <= size / packed_size(c) <= quality.CHUNK_HIGH]
        return len(bad) / len(chunks) <= quality.CHUNK_SHARE

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality.quality_report(table).collect()}
    assert {i: r.kept for i, r in found.items()} == {
        i: accepted(t.encode()) and not found[i].base_failed for i, t in enumerate(texts)}
    assert all(found[i].kept for i in range(5)) and not any(found[i].kept for i in (5, 6, 7, 8))


def test_toxicity_learns_marked_words(spark):
    # Made-up insults mark the toxic texts.
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice("the of and a river stone walks under quiet light".split()) for _ in range(40))
    rows = [(i, prose() + (rng.choice([" Zorgface!", " you blimp"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(table, table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.withColumn("out", toxicity.held_out()), model).where("toxic is not null and out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97
    assert toxicity.score_toxicity(table.limit(0).drop("toxic"), model.limit(0)).count() == 0


def test_search_finds_the_largest_products(spark):
    rng = np.random.default_rng(4)
    data = [(i, (rng.normal(size=8) / 3).tolist()) for i in range(700)] + [(i, [0.5] * 8) for i in range(700, 800)]
    odd = [(800, None), (801, [0.1, None]), (802, [float("nan")] * 8), (803, [float("inf")] * 8), (804, [])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    codes = np.floor(256 * np.array([v for _, v in data])).astype(int)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
             vector_search.largest_inner_products(table, table.where("vec_id % 50 = 0")).collect()}
    for query in range(0, 800, 50):
        scores = codes @ codes[query]
        best = sorted((i for i in range(800) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert len(found) == 80


def test_mixing_meets_target_shares(spark):
    # Two made-up languages.
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(["uno dos tres", "one two three"][i % 5 == 0].split()) for _ in range(30)),
             "ab"[i % 5 == 0]) for i in range(500)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", "a")], "doc_id long, text string, domain string")
    mixed = mixing.mix_documents(table.select("doc_id", "text"), table.limit(200), {"a": 0.5, "b": 0.5}).cache()
    a, b = mixed.agg(F.sum(F.col("expected")[0] * F.col("copies")), F.sum(F.col("expected")[1] * F.col("copies"))).first()
    assert 0.45 < a / (a + b) < 0.55
    assert mixed.count() == 502 and mixed.where("copies < 1").count() == 0


def test_mixing_counts_the_tokens_of_every_text(spark, docs, texts, tokenizer_path):
    # A made-up label; its short words take fewer tokens than most others do.
    labelled = spark.createDataFrame([("of a of a", "a"), ("a b", "b")], "text string, domain string")
    mixed = mixing.mix_documents(docs.select("doc_id", "text"), labelled, {"a": 0.5, "b": 0.5}, tokenizer_path)
    encoder = packing.word_encoder(tokenizer_path)
    found = {r.doc_id: sum(r.expected) for r in mixed.collect()}
    assert found == {i: pytest.approx(encoder.count(t) + 1 if t and t.split() else 0) for i, t in texts.items()}


def test_mixing_learns_from_every_labelled_text(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "'two words' as text", "'en' as lang")
    labels = spark.range(9000).selectExpr("id as doc_id", "int(id % 3 > 0) as quality", "0 as toxic")
    assert mixing.language_examples(docs, labels).count() == 6000


def test_language_model_scores(spark, docs, nothing, texts):
    table = docs.select("doc_id", "text")
    training = table.where("doc_id % 4 != 0")
    counts = Counter(w for i, t in texts.items() if i % 4 for w in [*_bytes(t).lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(table, training).collect():
        words = [*_bytes(texts[r.doc_id]).lower().split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(nothing.select("doc_id", "text"), training).count() == 0


def test_word_order_counts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    after = {(a, b): rng.choice(words) for a in words for b in words}

    def prose(n):
        found = rng.sample(words, 2)
        while len(found) < n:
            found.append(after[tuple(found[-2:])] if rng.random() < 0.9 else rng.choice(words))
        return found

    training = spark.createDataFrame([(" ".join(prose(100)),) for _ in range(300)], "text string")
    new = [prose(100) for _ in range(20)]
    rows = [(i, kind, " ".join(t)) for i, p in enumerate(new) for kind, t in (("prose", p), ("shuffled", rng.sample(p, 100)))]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, kind string, text string"), training)
    mean = {r.kind: r.score for r in scored.groupBy("kind").agg(F.avg("score").alias("score")).collect()}
    # Over 100 words; the two words before foretell most of the next ones.
    assert mean["prose"] > mean["shuffled"] + 50


def test_a_text_serves_its_own_words_again():
    rng = np.random.default_rng(6)
    counts = np.array([1, 40, 7, 200])
    words = rng.integers(0, 15, counts.sum())
    here, beyond = language_model.seats_in_text(words, np.repeat(np.arange(4), counts), counts)
    discount, strength = language_model.TEXT_DISCOUNT, language_model.TEXT_STRENGTH
    place = 0
    for size in counts:
        seen = Counter()
        for word in words[place:place + size]:
            seated = strength + sum(seen.values())
            assert here[place] == pytest.approx(max(seen[word] - discount, 0) / seated)
            assert beyond[place] == pytest.approx((strength + discount * len(seen)) / seated)
            # Over all words the probabilities add up to one.
            assert sum(n - discount for n in seen.values()) / seated + beyond[place] == pytest.approx(1)
            seen[int(word)] += 1
            place += 1


def test_words_hash_alike_wherever_they_stand():
    # A text longer than one slice, with a word that is longer still.
    text = b"some words " * 120_000 + b"y" * 1_200_000 + b" some  words yy"
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = text_arrays.word_bounds(data, np.array([0, len(data)]))
    found = text_arrays.word_hashes(data, starts, ends)
    assert len(set(found.tolist())) == len(set(text.split())) == 4
    assert found[0] == found[-3] and found[1] == found[-2]
    assert found.tolist() == text_arrays.byte_hashes(data).of(starts, ends).tolist()


def test_seating_keeps_every_dish_at_a_table():
    customers = np.array([1, 2, 50, 100_000])
    tables = language_model.seat(customers, np.full(4, 3.0), 0.5, np.random.default_rng(0))
    assert (tables >= 1).all() and (tables <= customers).all() and tables[3] > tables[2]
