"""The mix takes what its targets say, and seats go to the highest quotients."""

import heapq
import random

from pyspark.sql import functions as F

from tidewater.llm.mixing import apportioned, mixed, mixed_texts

SCHEMA = "doc_id long, source string, text string, mix string"


def highest_quotients(weights, seats):
    won = [0] * len(weights)
    heap = [(-w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    for _ in range(seats):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-weights[i] / (2 * won[i] + 1), i))
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rnd = random.Random(3)
    cases = [[1.0], [5.0, 5.0], [1.0, 1.0, 1.0, 1.0], [1000.0] + [1.0] * 30, [0.0, 3.0]]
    cases += [[float(rnd.randint(1, 60) ** rnd.choice((1, 3))) for _ in range(rnd.randint(2, 25))] for _ in range(25)]
    seats = [rnd.randint(0, 90) for _ in cases]
    rows = [(e, i, w, seats[e]) for e, weights in enumerate(cases) for i, w in enumerate(weights)]
    dealt = apportioned(spark.createDataFrame(rows, "e int, i int, w double, seats int"), ["e"], "i", "w", "seats").collect()
    found = {(r["e"], r["i"]): r["quota"] for r in dealt}
    for e, weights in enumerate(cases):
        assert [found[e, i] for i in range(len(weights))] == highest_quotients(weights, seats[e]), (weights, seats[e])


def test_sources_come_near_their_targets(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "b", "b", "b", "b", "b", "c", None]), "w " * rnd.randint(0, 400), "own column") for i in range(600)]
    rows += [(7000, "c", None, None), (7001, "c", "", None), (7002, "b", "long " * 30_000, None), (7003, "a", "twice " * 50, "x"), (7003, "a", "twice " * 50, "x")]
    documents = spark.createDataFrame(rows, SCHEMA)
    taken = mixed(documents, ["doc_id", "mix"], block_words=8)
    assert taken.columns == ["doc_id", "mix", "mix_"]
    rows_out = taken.select("doc_id", "mix_.*").collect()
    assert len(rows_out) == len(rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    total, weights = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    targets = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in targets}
        level = (total - sum(targets.values())) / sum(free.values())
        full = {s: 3 * sizes[s] for s, w in free.items() if w * level > 3 * sizes[s]}
        if not full:
            targets |= {s: w * level for s, w in free.items()}
            break
        targets |= full
    assert targets["c"] == 3 * sizes["c"]
    of = dict((d, s) for d, s, _, _ in rows)
    for source, target in targets.items():
        got = [r for r in rows_out if of[r["doc_id"]] == source]
        words = sum(t["words"] * t["copies"] for r in got for t in r["takes"])
        assert all(abs(r["target"] - target) < 1e-6 * target and r["source_size"] == sizes[source] for r in got)
        assert abs(words - target) <= 0.01 * target + 24, (source, words, target, weights[source])
    assert all(sum(t["words"] * t["copies"] for t in r["takes"]) <= 3 * r["size"] for r in rows_out)
    again = mixed(documents.repartition(5), ["doc_id", "mix"], block_words=8).select("doc_id", "mix_.*").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows_out))


def test_texts_of_the_mix(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"d{i}w{j}" for j in range(40)), None) for i in range(40)]
    documents = spark.createDataFrame(rows, SCHEMA)
    pieces = mixed_texts(documents, weights=(1.0, 3.0), block_words=10).collect()
    words = [w for p in pieces for w in p["text"].split()]
    assert all(w.startswith(f"d{p['doc_id']}w") for p in pieces for w in p["text"].split())
    assert len(words) == 1600 and sum(p["source"] == "b" for p in pieces for _ in p["text"].split()) == 1200


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed(empty, ["doc_id"]).collect() == []
    blank = spark.createDataFrame([(1, None, None, None), (2, "a", " ", None)], SCHEMA)
    assert mixed(blank, ["doc_id"]).select(F.size("mix.takes"), "mix.target").collect() == [(0, 0.0), (0, 0.0)]
