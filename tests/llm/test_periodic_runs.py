"""Periodic runs and suffix trees against brute force, on sequences made up here."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm.periodic_runs import collapse_runs, run_report, text_runs
from fundlens.llm.suffix_tree import SuffixTree


def runs_of(words):
    """(start, length, smallest period) of all runs of at least four periods and six words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def sequence(rng):
    letters, found = rng.choice([1, 2, 3, 30]), []
    for _ in range(rng.randint(0, 4)):
        part = [rng.randint(1, letters) for _ in range(rng.randint(1, 7))]
        found += (part * 8)[:rng.randint(0, 40)] + [rng.randint(1, letters) for _ in range(rng.randint(0, 3))]
    return found


def test_suffix_tree_sorts_and_compares_suffixes():
    rng = random.Random(2)
    for _ in range(100):
        text = [*sequence(rng), 0]
        tree = SuffixTree(np.array(text))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert np.argsort(tree.ranks()).tolist() == order
        if len(text) < 2:
            continue
        tree.index_ancestors()
        left, right = np.array([rng.sample(range(len(text)), 2) for _ in range(50)]).T
        for i, j, shared in zip(left, right, tree.shared(left, right)):
            assert text[i:i + shared] == text[j:j + shared] and text[i + shared] != text[j + shared]


def test_runs_are_those_of_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        texts = [sequence(rng) for _ in range(rng.randint(1, 5))]
        first = np.r_[0, np.cumsum([len(t) for t in texts])]
        words = np.array(sum(texts, []), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = list(zip(*(x.tolist() for x in text_runs(words, first))))
        assert found == [(s + a, s + a + n, p) for a, t in zip(first.tolist(), texts) for s, n, p in runs_of(t)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcé\x85") for _ in range(rng.randint(1, 9)))
    phrase = [word() for _ in range(700)]
    long = [word() for _ in range(200_000)]         # over one megabyte
    return {1: "ha " * 9 + "end", 2: " so it\tgoes\n" * 5, 3: None, 4: "", 5: " \n", 6: "one", 7: "a a a a a", 8: "a a a a a a",
            9: "x y " * 6 + "x x x x x x x", 10: " ".join([*long, *phrase * 4, phrase[0], *long[:50]])}


def test_collapsed_texts_and_report(spark, texts):
    rows = [*texts.items(), (None, texts[1]), (1, texts[1])]
    docs = spark.createDataFrame([(*r, 7, "w", "b") for r in rows], "doc_id long, text string, runs int, words string, best string")
    report = {r.doc_id: r for r in run_report(docs).collect()}
    found = collapse_runs(docs.repartition(2)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r.doc_id or 1] or "").encode().split()
        # The long text has one run by construction.
        runs = runs_of(words) if len(words) < 10_000 else [(200_000, 2801, 700)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert [tuple(x) for x in r.runs] == runs and r.collapsed.encode() == kept
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(report[r.doc_id])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                               hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert run_report(docs.where(F.lit(False))).count() == 0
