"""Association measures and telling words against plain counts on made-up articles."""

import math
import random
from collections import Counter

import pytest

from tidings.plans import association


@pytest.fixture(scope="module")
def articles():
    rng = random.Random(2)
    return [rng.choices(["a", "b", "c", "d", ",", "1"], [6, 4, 2, 1, 3, 1], k=rng.randint(0, 30)) for _ in range(30)] + [["a"], []]


def plain_measures(articles, n):
    words = Counter(w for a in articles for w in a)
    total = sum(words.values())
    phrases = Counter(tuple(a[i:i + n]) for a in articles for i in range(len(a) - n + 1))
    for phrase, count in phrases.items():
        if count < 3:
            continue
        cells = Counter()
        for a in articles:
            for start in range(1 - n, len(a)):
                cells[tuple(0 <= start + i < len(a) and a[start + i] == w for i, w in enumerate(phrase))] += 1
        cells[(False,) * n] = total - sum(k for c, k in cells.items() if any(c))
        chance = lambda c: total * math.prod(words[w] / total if hit else 1 - words[w] / total for w, hit in zip(phrase, c))
        every = [tuple(bool(m >> i & 1) for i in range(n)) for m in range(2 ** n)]
        e1 = chance((True,) * n)
        yield (n, " ".join(phrase)), (
            count, (count - e1) / math.sqrt(count), sum((cells[c] - chance(c)) ** 2 / chance(c) for c in every),
            n * sum(cells[c] * math.log(cells[c] / chance(c)) for c in every if cells[c] > 0),
            count * (math.log2(count / e1) - 1), count / sum(k for c, k in cells.items() if any(c)))


def test_measures_equal_counts_by_hand(spark, articles):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(articles)], "article_id int, tokens array<string>")
    got = {(r.n, r.phrase): tuple(r)[2:] for r in association.associate_phrases(df).collect()}
    want = dict(plain_measures(articles, 3)) | dict(plain_measures(articles, 4))
    assert got.keys() == want.keys() and len(want) > 30
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9) for k in want)
    assert association.associate_phrases(df.limit(0)).count() == 0


def test_telling_words(spark, articles):
    df = spark.createDataFrame([(str(i), a) for i, a in enumerate(articles)], "article_id string, tokens array<string>")
    spread = Counter(w for a in articles for w in set(a))
    some = sum(map(bool, articles))
    want = {}
    for i, a in enumerate(articles):
        scores = {w: a.count(w) / len(a) * math.log(some / spread[w]) for w in set(a) if w.isalpha()}
        best = sorted((w for w in scores if scores[w] > 0), key=lambda w: (-float(f"{scores[w]:.8e}"), w))[:2]
        want |= {(str(i), n): (w, pytest.approx(scores[w])) for n, w in enumerate(best, 1)}
    assert {(r.article_id, r["rank"]): (r.keyword, r.score) for r in association.telling_words(df, 2).collect()} == want


def test_phrases_are_merged_with_their_counts(spark):
    articles = spark.createDataFrame([(["a", "b", "c", "d"],)] * 3, "tokens array<string>")
    measured = association.associate_phrases(articles)
    assert sorted(r.phrase for r in measured.collect()) == ["a b c", "a b c d", "b c d"]
    assert "Broadcast" not in measured._jdf.queryExecution().executedPlan().toString()
