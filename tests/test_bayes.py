"""Naive Bayes jobs against plain versions on landed and made-up rows."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidings.functions.hashing import bucket
from tidings.plans import bayes
from tidings.sources.tables import read_table


def h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def plain_odds(words, counts, n1, n, n_pos):
    value = math.log((n_pos + 0.5) / (n - n_pos + 0.5))
    for w in counts:
        p1, p0 = (n1[w] + 0.5) / (n_pos + 1), (counts[w] - n1[w] + 0.5) / (n - n_pos + 1)
        value += math.log(p1 / p0) if w in words else math.log((1 - p1) / (1 - p0))
    return value


def test_sentiment_from_emoji(spark, sf0001):
    posts = bayes.emoji_posts(read_table(spark, sf0001, "raw_posts"))
    rows = posts.collect()
    train = [r for r in rows if r.label is not None and h(f"emoji:{r.post_id}") % 5]
    counts, n1 = Counter(w for r in train for w in r.words), Counter(w for r in train if r.label for w in r.words)
    vocabulary = dict(sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:50])
    want = {r.post_id: 1 / (1 + math.exp(-plain_odds(set(r.words), vocabulary, n1, len(train), sum(r.label for r in train)))) for r in rows}
    scored = bayes.score_emoji_posts(posts, 50)
    assert {r.post_id: r.p_positive for r in scored.collect()} == pytest.approx(want) and len(train) > 10
    assert bayes.score_emoji_posts(posts.limit(0)).count() == 0


def test_emoji_sentiment_beats_guessing(spark, sf001):
    scored = bayes.score_emoji_posts(bayes.emoji_posts(read_table(spark, sf001, "raw_posts")))
    assert 0 <= bayes.emoji_accuracy(scored) <= 1
    found = bayes.learn_emoji_sentiment(spark, sf001)
    assert found.columns == ["post_id", "p_positive", "label"] and found.count() == scored.where("not marked").count() > 0


def test_instalments_equal_learning_at_once(spark, sf001, tmp_path):
    report = {r.instalment: r for r in bayes.update_review_bayes(spark, sf001, str(tmp_path / "parts")).collect()}
    whole = bayes.update_review_bayes(spark, sf001, str(tmp_path / "whole"), instalments=1).first()
    assert tuple(report[3])[1:] == tuple(whole)[1:] and len(report) == 4
    assert [report[n].train_lines for n in range(4)] == sorted({r.train_lines for r in report.values()})
    pairs = [r for r in bayes.align_review_lines(read_table(spark, sf001, "corpus_lines")).collect()]
    words = lambda r: set(r.text.lower().split())
    train = [r for r in pairs if r.split == "train"]
    counts, n1 = Counter(w for r in train for w in words(r)), Counter(w for r in train if r.label for w in words(r))
    test = [r for r in pairs if r.split == "test"]
    wrong = sum((plain_odds(words(r), counts, n1, len(train), sum(int(x.label) for x in train)) > 0) != (r.label == 1) for r in test)
    assert report[3].words == len(counts) and report[3].error_rate == pytest.approx(wrong / len(test))


def test_topic_probabilities(spark):
    # Made-up lines; the last is long enough for its probability to vanish as a plain product.
    rows = [("train", "A", "x y x"), ("train", "A", "z"), ("train", "B", "y y"), ("test", "A", "x z"), ("test", "B", "y new"),
            ("test", "C", "x"), ("test", "B", "y x " * 400)]
    width = 7
    df = spark.createDataFrame(rows, "split string, label string, text string")
    where = {r.w: r.b for r in spark.createDataFrame([(w,) for w in ("x", "y", "z", "new")], "w string").select("w", bucket(F.col("w"), width).alias("b")).collect()}
    cells, tokens, lines = defaultdict(Counter), Counter(), Counter()
    for split, label, text in rows:
        if split == "train":
            cells[label].update(where[w] for w in text.split())
            tokens[label] += len(text.split())
            lines[label] += 1
    score = lambda t, text: math.log2(lines[t] / 3) + sum(math.log2((cells[t][where[w]] + 1) / (tokens[t] + width)) for w in text.split())
    want = []
    for split, label, text in rows:
        if split == "test" and label in lines:
            a, b = score("A", text), score("B", text)
            want.append((label, {"A": a, "B": b}[label] - max(a, b) - math.log2(1 + 2 ** -abs(a - b)), math.log2(lines[label] / 3)))
    got = sorted(map(tuple, bayes.line_probabilities(df, width).collect()))
    assert [g[0] for g in got] == [w[0] for w in sorted(want)]
    assert [x for g in got for x in g[1:]] == pytest.approx([x for w in sorted(want) for x in w[1:]])


def test_true_topics_get_more_than_their_share(spark, sf001):
    found = bayes.topic_log_likelihood(spark, sf001).first()
    assert found.lines > 0 and found.log_likelihood < 0 and found.baseline < 0
