"""Grouping, mixing, sharding, fingerprints, boilerplate and decontamination
against brute force on small made-up rows with NULLs, repeats and empty texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import apportionment, boilerplate, decontamination, fingerprints, mixing, sharding, simhash

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "ru", "sol") for b in ("na", "pe", "dim", "gor", "shi", "ba")]


def text(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


def edited(rng, original):
    words = original.split()
    words[rng.randrange(len(words))] = "other"
    return " ".join(words)


def plain_fingerprint(t):
    words = (t or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("busy_key", [2000, 1])
def test_near_duplicates_find_every_link(documents, busy_key):
    rng = random.Random(3)
    originals = [text(rng, rng.randint(1, 300)) for _ in range(40)]
    rows = [(i, rng.choice(originals)) for i in range(60)] + [(i, edited(rng, max(originals, key=len))) for i in range(60, 130)]
    rows += [(130, None), (131, ""), (132, " \n"), (133, rows[0][1])]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = simhash.near_duplicates(documents(rows), busy_key=busy_key).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in prints}


def test_tables_of_keys_and_midpoints_are_not_broadcast(spark, capsys):
    simhash.close_fingerprints(spark.range(50).withColumnRenamed("id", "fingerprint")).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2


def test_one_row_of_each_group_stays(documents):
    rows = [(5, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (3, "quite another text than that"), (None, "alone here now"), (9, None)]
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, "alone here now"), (3, "a b c d e"), (3, "quite another text than that"), (9, "")]


def test_apportionment_matches_single_seats(spark):
    rng = random.Random(4)
    rows = [(g, p, rng.choice([0, 1, 5, 5, 100, 3000]) * 1.0, seats) for g, seats in ((1, 0), (2, 7), (3, 500)) for p in range(9)]
    found = apportionment.apportion(spark.createDataFrame(rows, "g int, p int, w double, s long"), ["g"], "p", "w", "s", "q")
    quotas = {(r.g, r.p): r.q for r in found.collect()}
    for group, seats in ((1, 0), (2, 7), (3, 500)):
        weights, held = {p: w for g, p, w, _ in rows if g == group}, Counter()
        for _ in range(seats):
            held[max(weights, key=lambda p: (weights[p] / (2 * held[p] + 1), -p))] += 1
        assert {p: quotas[group, p] for p in weights} == {p: held[p] for p in weights}


def test_mix_meets_targets(documents):
    rng = random.Random(5)
    rows = [(i, text(rng, rng.randint(1, 400)), "abc"[min(i % 9, 2)]) for i in range(300)]
    rows += [(i, text(rng, 50), None) for i in range(300, 310)] + [(310, None, "a"), (311, "", "z")]
    docs = documents(rows).withColumn("words", mixing.word_count(F.col("text"))).withColumn("target", F.lit("clash"))
    plan = mixing.plan_mix(docs, "doc_id", "source", "words")
    found = plan.collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.words for r in found)
    taken, targets, sizes = Counter(), {}, {}
    for r in found:
        taken[r.source] += r.taken
        targets[r.source], sizes[r.source] = r.target, r.source_size
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 64 for s in targets)
    assert targets["b"] <= 2 * sizes["b"] + 1e-6
    pieces = mixing.mixed_texts(plan).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in pieces if r.n} == {r.doc_id: r.taken for r in found if r.taken}


def test_mix_of_repeated_rows_and_short_texts(documents):
    rng = random.Random(9)
    rows = [(1, text(rng, 400), "copies")] * 400 + [(i, text(rng, 3), "short") for i in range(2, 27)]
    rows += [(i, text(rng, 3), "tiny") for i in range(30, 5030)] + [(i, "", "tiny") for i in range(6000, 6500)]
    rows += [(i, text(rng, 500), "long") for i in range(7000, 7400)]
    docs = documents(rows).withColumn("words", mixing.word_count(F.col("text")))
    taken, targets = Counter(), {}
    for r in mixing.plan_mix(docs, "doc_id", "source", "words", tie_col="text").collect():
        assert 0 <= r.taken <= 2 * r.words
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 32 for s in targets), (taken, targets)


def test_shards_are_even_and_slots_gapless(documents):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 300), "hot" if i % 3 else str(i % 7)) for i in range(3000)] + [(7, None), (7, None), (None, "y")]
    docs = documents(rows).withColumn("size", sharding.text_bytes(F.col("text")) + 1)
    tree = sharding.fit_tree(docs, ["source", "size", "doc_id"], "doc_id", "size", shards=6)
    found = sharding.with_slots(sharding.with_shards(docs, tree), "shard", "doc_id").collect()
    totals, slots = Counter(), defaultdict(list)
    for r in found:
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and sorted(totals) == list(range(6))
    assert max(totals.values()) - min(totals.values()) < 0.02 * sum(totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    empty = documents([]).withColumn("size", F.lit(1))
    assert sharding.with_shards(empty, sharding.fit_tree(empty, ["doc_id"], "doc_id", "size", target_bytes=10)).count() == 0


def test_fingerprints_follow_shared_passages(documents):
    rng = random.Random(7)
    rows = [(i, text(rng, rng.randint(100, 800))) for i in range(40)] + [(40, None), (41, ""), (42, "a"), (43, "z" * 5000)]
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(documents(rows)).collect()}
    texts, order = {i: t or "" for i, t in rows}, sorted((i for i, _ in rows), reverse=True)
    for here, after in zip(order, order[1:] + order[:1]):
        half, r = len(texts[here]) // 2, found[here]
        changed = texts[here][:len(texts[here]) - half] + texts[after][:half]
        own, other, following = fingerprints.fingerprints([texts[here], changed, texts[after]])
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), other.tobytes().hex())
        assert r.near_next == fingerprints.likeness(own[None], following[None])[0]
    assert np.mean([found[i].near_edited > found[i].near_next + 0.1 for i in range(40)]) > 0.9
    passage = text(rng, 600)
    a, b, c = fingerprints.fingerprints([passage, "shifted by this " + passage, text(rng, 600)])
    assert fingerprints.likeness(a[None], b[None])[0] > 0.8 > 0.2 > fingerprints.likeness(a[None], c[None])[0]


def test_site_boilerplate(spark):
    page = "<html><body><ul><li>Menu</li></ul><p>Text {0}</p><p>Shared</p></body></html>"
    rows = [(i, f"https://Big.example.com/{i}", page.format(i)) for i in range(10)]
    rows += [(10, "https://small.example.com/", page.format(0)), (11, None, page.format(1)), (12, "no address", None)]
    rows.append((13, "https://big.example.com/13", "<p>Text 1</p>plain &amp; simple"))
    rows += [(i, f"https://two.example.com/{i}", page.format(i)) for i in (14, 15)]
    found = {r.page_id: r for r in boilerplate.drop_site_boilerplate(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Text 3" and found[3].n_dropped == 2
    assert found[10].text == found[11].text.replace("1", "0") == "Menu\nText 0\nShared"
    assert found[14].text == "Text 14" and found[15].text == "Text 15"
    assert found[12].text == "" and found[13].text == "Text 1\nplain & simple"


def test_long_repetitive_texts(spark, documents):
    pages = spark.createDataFrame([("a" + "<br>" * 30_000 + " \t b" + " " * 100_000 + "<!--" * 30_000,)], "html string")
    assert pages.select(boilerplate.page_lines(F.col("html"))).first()[0] == ["a", "b"]
    heads = spark.createDataFrame([("<head><title>x</title></head>b<p>c<head>d",), ("a<br>b" + "<head" * 60_000,)], "html string")
    assert [r[0] for r in heads.select(boilerplate.page_lines(F.col("html"))).collect()] == [["b", "cd"], ["a", "b" + "<head" * 60_000]]
    numbers = documents([(1, "1," * 30_000)])
    assert [w for w in numbers.select(decontamination.template_words(F.col("text"))).first()[0] if w] == [f"{decontamination.MARK}n"]


def test_benchmark_items_with_other_values(spark, documents):
    item = "How many apples does Anna Smith buy if she pays 12 dollars for 3 bags and gives Peter 5 apples? He then eats 3 of them."
    other = item.replace("Anna Smith", "Maria Jones").replace("12", "20").replace("3", "7").replace("Peter", "Tom")
    loose = other.replace("eats 7", "eats 2").replace("Jones", "Maria")
    rng = random.Random(8)
    rows = [(1, f"{text(rng, 50)}. {item} {text(rng, 50)}"), (2, other), (3, text(rng, 300)), (4, None), (5, ""), (1, "x"), (2, other), (6, loose)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.id, r.item): r.verbatim for r in decontamination.leaked_items(documents(rows), benchmark).collect()}
    assert found.pop((6, 7), False) is False
    assert found == {(1, 7): True, (2, 7): False}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(documents(rows), benchmark).collect() if r.doc_id != 6) == [1, 3, 4, 5]


def leaks(spark, documents, items, texts):
    """(document, item): verbatim, for made-up questions and documents."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.id, r.item): r.verbatim for r in decontamination.leaked_items(documents(list(enumerate(texts))), benchmark).collect()}


def test_each_copy_of_an_item_is_judged_by_itself(spark, documents):
    mean = "Find the mean of 4, 8, 15, 16, 23, 42."
    trains = "A train leaves at 9 and travels 120 miles in 3 hours. How far does it travel in 9 hours?"
    sheet = " ".join([trains.replace("9", "7").replace("120", "80"), trains, trains.replace("9", "5").replace("3", "6")])
    assert leaks(spark, documents, [mean, trains], [mean, sheet, f"Some words first. {mean} And more."]) == {
        (0, 0): True, (1, 1): True, (2, 0): True}


def test_other_names_at_sentence_starts(spark, documents):
    item = "Tom has 5 apples. Sam has 3 apples. Ann has 2 apples. How many apples do they have?"
    other = item.replace("Tom", "Eve").replace("Sam", "Bob").replace("Ann", "\nJim")
    assert leaks(spark, documents, [item], [other, item.lower()]) == {(0, 0): False, (1, 0): True}


def test_common_phrases_are_no_leak(spark, documents):
    item = "What is the capital of France?"
    clean = ["They asked what is the capital of the country.", "Paris is the capital of France.", "what is the capital of"]
    assert leaks(spark, documents, [item], [*clean, f"Easy ones: {item} Paris."]) == {(3, 0): True}
    long_item = " ".join(WORDS[:24])
    apart = " ".join(" ".join(WORDS[i:i + 8]) + " so" * 60 for i in (0, 8, 16))
    assert leaks(spark, documents, [long_item], [apart, long_item]) == {(1, 0): True}


def test_one_word_items_need_the_whole_text(spark, documents):
    assert leaks(spark, documents, ["Yes?", "Who are you?"], ["Well, yes we can.", "yes", "So who are you then?"]) == {
        (1, 0): True, (2, 1): True}


def test_items_shorter_than_a_window(spark, documents):
    texts = ["Who wrote Hamlet?", "A quiz. Who wrote Hamlet? Nobody knows.", "Who wrote Faust?", "A quiz. Who wrote Faust?", "Hamlet", None]
    assert leaks(spark, documents, ["Who wrote Hamlet?"], texts) == {(0, 0): True, (1, 0): True, (2, 0): False}
