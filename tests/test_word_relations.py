"""Probable typos and phrases against brute force, on lines made up here."""

import math
import random
from collections import Counter

import pytest

from fundlens.operators import word_relations


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_typos_of_the_example(spark):
    rows = [("projcet", 3), ("project", 300), ("other", 1)]
    assert [tuple(r) for r in word_relations.probable_typos(spark.createDataFrame(rows, "word string, count long")).collect()] == [
        ("projcet", 3, "project", 300, 2)]
    rows[1] = ("project", 299)
    assert word_relations.probable_typos(spark.createDataFrame(rows, "word string, count long")).count() == 0
    assert word_relations.probable_typos(spark.createDataFrame([], "word string, count long")).count() == 0


def test_typos_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    frequent = {"".join(rng.choice("abcdé𝔞") for _ in range(rng.randint(3, 18))): rng.randint(100, 900) for _ in range(60)}
    rare = {}
    for word in frequent:
        for _ in range(6):
            letters = list(word)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["b"]])
            rare["".join(letters)] = rng.randint(1, 9)
    counts = rare | frequent
    expected = []
    for word, n in counts.items():
        near = [(edits(word, w), -m, w) for w, m in frequent.items() if m >= 100 * n and edits(word, w) <= 2 and w != word]
        if len(word) >= 5 and near:
            e, m, w = min(near)
            expected.append((word, n, w, -m, e))
    found = word_relations.probable_typos(spark.createDataFrame(list(counts.items()), "word string, count long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_phrases(spark):
    rng = random.Random(1)
    lines = [" ".join(rng.choice(["New York", "new, YORK!", "old", "town", "bye bye", "of"]) for _ in range(9)) for _ in range(60)]
    lines += ["", "  ", "one", "1 2 3"]
    words = [[w.strip(",!").lower() for w in line.split() if w.strip(",!").isalpha()] for line in lines]
    pairs = Counter(p for w in words for p in zip(w, w[1:]))
    n = sum(pairs.values())
    expected = {}
    for (a, b), both in pairs.items():
        begin, end = sum(c for p, c in pairs.items() if p[0] == a), sum(c for p, c in pairs.items() if p[1] == b)
        cells = [(both, begin * end), (begin - both, begin * (n - end)), (end - both, (n - begin) * end),
                 (n - begin - end + both, (n - begin) * (n - end))]
        g2 = 2 * sum(o * math.log(o * n / e) for o, e in cells if o)
        if both >= 5 and both > begin * end / n and g2 >= 10.83:
            expected[a, b] = (both, pytest.approx(begin * end / n), pytest.approx(g2))
    table = spark.createDataFrame([(x,) for x in lines], "value string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in word_relations.phrases(word_relations.word_pairs(table)).collect()}
    assert found == expected and ("new", "york") in found
    assert word_relations.phrases(word_relations.word_pairs(table.limit(0))).count() == 0
