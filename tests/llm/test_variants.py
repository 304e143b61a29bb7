"""Spelling variants, vector clusters and shingle groups against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import centroids, minhash, spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(2)
    words = {"".join(rng.choices("abé𝒳", k=rng.randint(1, 7))) for _ in range(500)} | {"a", "é", "aaaaaaaaaa", "aaaaaaaaa", "aaaaabaaaa"}
    return {w: rng.choice([3, 3, 4, 6, 12, 50, 400]) for w in sorted(words)}


def test_variants_match_comparing_all_words(spark, vocabulary):
    found = {r.word: r for r in spelling.variant_groups(
        spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()}
    assert found.keys() == vocabulary.keys()
    forms = {}
    for word, n in vocabulary.items():
        near = [w for w in vocabulary if one_edit(word, w)]
        best = min(near, key=lambda w: (-vocabulary[w], w), default=None)
        forms[word] = best if best and vocabulary[best] >= 2 * n else None
        row = found[word]
        assert (row.n_near, row.form, row.form_n) == (len(near), forms[word], vocabulary.get(forms[word]))
    for word in vocabulary:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_counted(spark):
    texts = ["Straße straße, STRASSE", "Straße Élan élan ab " * 2, "", "42 Žluť 语 Ÿ"]
    runs = spark.createDataFrame([(run.decode("latin-1"), 1) for text in texts for run in spelling.letter_runs(text)], "word string, n long")
    assert {r.word: r.n for r in spelling.word_counts(runs, 4, 2).collect()} == {"straße": 4, "Élan": 2, "élan": 2}
    assert spelling.variant_groups(spelling.word_counts(runs, 4, 99)).count() == 0


def plain_clusters(rows, clusters, rounds):
    kept = [(i, tuple(math.floor(64 * float(x)) for x in v)) for i, v in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = {i: [v for _, v in kept if nearest(v)[1] == i] for i in range(len(centres))}
        centres = [tuple(sum(x) // len(m) for x in zip(*m)) if (m := members[i]) else c for i, c in enumerate(centres)]
    return Counter((i, *nearest(v)[::-1]) for i, v in kept), centres


@pytest.mark.parametrize("spread", [0.05, 0.6, 40.0])
def test_clusters_match_plain_search(spark, spread):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4 * 0.3, spread) for _ in range(3)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 480)] + [(7, rows[7][1]), (480, None), (481, [1.0, 2.0]), (482, [1.0, None, 2.0])]
    rows += [(483, [1.0, float("nan"), 2.0]), (484, [1.0, float("inf"), 2.0]), (485, []), (486, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, centres = centroids.cluster_vectors(table, dimensions=3, clusters=9)
    expected, expected_centres = plain_clusters(rows, 9, 3)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert [tuple(c) for c in centres.tolist()] == expected_centres


def test_clusters_of_few_or_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    found, _ = centroids.cluster_vectors(table, dimensions=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0]
    assert centroids.cluster_vectors(table.limit(0), dimensions=2)[0].count() == 0


def plain_groups(rows, size, percent):
    sets = []
    for _, t in rows:
        words = (t or "").encode().lower().split()
        sets.append({b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[top(i)] = min(doc, smallest.get(top(i), doc))
    return Counter((doc, len(sets[i]), smallest[top(i)]) for i, (doc, _) in enumerate(rows))


def changed(rng, text, share):
    """A made-up copy: some words replaced, a stretch left out or put in."""
    words = text.split()
    for _ in range(rng.randint(0, max(1, int(len(words) * share)))):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    start = rng.randrange(len(words))
    if rng.random() < 0.4:
        del words[start:start + rng.randint(1, max(1, len(words) // 6))]
    elif rng.random() < 0.3:
        words[start:start] = ["put", "in", *(f"w{i}" for i in range(rng.randint(1, max(1, len(words) // 6))))]
    return " ".join(words or ["none"])


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_match_comparing_all_documents(documents, size, percent):
    rng = random.Random(size)
    base = [" ".join(f"t{rng.randrange(900)}" for _ in range(n)) for n in (150, 150, 40, 9, 700)]
    rows = [(i, changed(rng, base[0], 0.05)) for i in range(250)] + [(i, changed(rng, rng.choice(base), 0.03)) for i in range(250, 400)]
    rows += [(i, base[1]) for i in range(400, 430)] + [(430, None), (431, ""), (432, " \n"), (433, "One two"), (434, "one\ttwo"), (435, "one")]
    rows += [(436, "x " * 20_000), (437, "x " * 50), (3, base[4]), (3, base[4]), (3, "quite alone in this table here")]
    found = minhash.near_duplicates(documents(rows), shingle_words=size, percent=percent).collect()
    assert Counter(tuple(r) for r in found) == plain_groups(rows, size, percent)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400, 5000):
        sets = [np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64)) for _ in range(40)]
        others = [np.sort(np.append(s[: len(s) * 9 // 10], rng.integers(0, 2 ** 63, len(s) - len(s) * 9 // 10, dtype=np.uint64))) for s in sets]
        a, b = minhash.signatures(sets), minhash.signatures(others)
        true = np.mean([len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for x, y in zip(sets, others)])
        assert abs((a == b).mean() - true) < 0.02
        assert (minhash.signatures(sets[:1]) == a[0]).all()


def test_no_documents(documents):
    assert minhash.near_duplicates(documents([])).count() == 0
    assert minhash.near_duplicates(documents([(1, None)])).first().component_id == 1


def test_sets_of_like_size_get_their_signatures_together(monkeypatch):
    sizes, signatures = [], minhash.signatures
    monkeypatch.setattr(minhash, "signatures", lambda sets: sizes.extend(map(len, sets)) or signatures(sets))
    texts = [None, b"", *[" ".join(f"w{i * j % 701}" for j in range(n)).encode()
                          for i, n in enumerate([400, 3, 5000, 1, 90, 400, 12000, 2, 3], 1)], b"w0"]
    bands = minhash._described(texts, 3)["bands"]
    assert len(sizes) == 10 and sizes == sorted(sizes)
    assert bands[:2] == [None, None]
    for text, found in zip(texts[2:], bands[2:]):
        alone = minhash.band_hashes(signatures([minhash.shingle_set(text, 3)]))[0]
        assert (found == alone).all()
