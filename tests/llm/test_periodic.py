"""Periodic runs against a plain search on small sequences."""

import random
import time

import pytest

from tidings.llm import periodic


def sequences():
    rng = random.Random(7)
    for _ in range(400):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 14))
        if rng.random() < 0.6:
            words += rng.choices("abcd", k=rng.randint(1, 4)) * rng.randint(2, 6) + rng.choices("abc", k=rng.randint(0, 5))
        yield words


def plain_runs(words, min_length, min_repeats):
    found = []
    for q in range(1, len(words)):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            inner = words[start:start + length]
            smaller = any(inner[p:] == inner[:-p] for p in range(1, q))
            if length >= max(min_length, min_repeats * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_arrays_under_both_orders():
    for words in sequences():
        ranks = [sorted(set(words)).index(w) for w in words]
        for order in (ranks, [max(ranks) - r for r in ranks] if ranks else []):
            next_smaller = [next((j for j in range(i + 1, len(order)) if order[j:] < order[i:]), len(order)) - i for i in range(len(order))]
            assert periodic.lyndon_array(order) == next_smaller


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (2, 2), (9, 3), (4, 2)])
def test_runs_equal_a_plain_search(min_length, min_repeats):
    found = 0
    for words in sequences():
        runs = periodic.find_runs(words, min_length, min_repeats)
        assert runs == plain_runs(words, min_length, min_repeats)
        found += len(runs)
    assert found > 100


def test_long_periodic_texts_take_little_time():
    short, long = ["a", "b"], ["a"]
    while len(long) < 100_000:
        short, long = long, long + short
    began = time.perf_counter()
    assert periodic.find_runs(["same"] * 200_000) == [(0, 200_000, 1)]
    assert len(periodic.find_runs([f"w{n % 50_000}" for n in range(200_000)])) == 1
    assert periodic.find_runs(long) == []
    assert time.perf_counter() - began < 30


def test_collapsed_texts(spark):
    texts = ["x " * 7 + "y", "a b\n" * 4 + "a c", "a b a b a b", None, "", " \t", "ünï " * 6, "a b\n" * 4 + "a c"]
    df = spark.createDataFrame([(n if n else None, t, "z") for n, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in periodic.collapse_runs(df).collect()}
    assert got == {None: ([(0, 7, 1)], "x y"), 1: ([(0, 9, 2)], "a b c"), 2: ([], "a b a b a b"), 3: ([], ""), 4: ([], ""), 5: ([], ""),
                   6: ([(0, 6, 1)], "ünï"), 7: ([(0, 9, 2)], "a b c")}
    assert periodic.collapse_runs(df.limit(0)).count() == 0
