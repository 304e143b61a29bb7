"""Toxicity and quality scores on made-up texts: held-out accuracy, disguised
insults, and odd rows. The insults are made up for the test."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import learning, quality, toxicity

SYLLABLES = ["ta", "re", "lo", "mi", "sun", "der", "ka", "ven", "pol", "ish"]
INSULTS = ["grobnik", "zwuffhead"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng, rows, labels = random.Random(1), [], []
    for i in range(1500):
        text, toxic, good = prose(rng, rng.randint(20, 60)), i % 4 == 0, i % 5 != 0
        if toxic:
            words = text.split()
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
            text = " ".join(words)
        if not good:
            text = " | ".join(w.upper() + "!!" for w in text.split())
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    rows += [(3000, None), (3001, ""), (3002, prose(rng, 50) * 400), (3003, rows[0][1]), (3003, rows[0][1])]
    labels += [(3001, None, None), (4000, 1, 0), (3, 1, 0)]
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("operator, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_held_out_accuracy_and_odd_rows(corpus, operator, label):
    docs, labels = corpus
    scores = operator(docs, labels)
    rows = scores.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    tested = scores.join(labels, "doc_id").filter(learning.held_out("doc_id") & (labels.doc_id < 1500)).collect()
    right = sum((r["score"] >= 0.5) == bool(r[label]) for r in tested)
    assert right >= 0.95 * len(tested) > 50


def test_disguised_insults_and_filter(corpus, documents):
    docs, labels = corpus
    model = toxicity.learn(docs, labels)
    rng = random.Random(2)
    clean = prose(rng, 30)
    spaced, dotted, nothing = toxicity.score(
        [f"{clean} {word} {clean}" for word in ("g r o b n i k", "gro.bn.ik", "")], model)
    assert min(spaced, dotted) > 0.5 and nothing < 0.1
    inserted = [f"{clean} {word[:i]}x{word[i:]} {clean}" for word in INSULTS for i in range(1, len(word))]
    assert (toxicity.score(inserted, model) > 0.5).mean() > 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {3000, 3001, 3002} <= ids and 0 not in ids


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for operator in (toxicity.score_toxicity, quality.score_quality):
        assert operator(documents([(1, "a b c")]), labels).count() == 1
        assert operator(documents([]), labels).count() == 0
