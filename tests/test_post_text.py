"""Post text jobs: valence rules against a plain-Python reference, annotation stages."""

import math
import re
import string

import duckdb
import pytest
from pyspark.sql import functions as F

from tidings.plans import post_text as PT

PUNCT = re.escape(string.punctuation)


def lists(folder):
    rows = duckdb.sql(f"SELECT list_name, lower(entry), score FROM "
                      f"'{folder}/word_lists.parquet'").fetchall()
    val = {e: (s or 0.0) for n, e, s in rows if n == "valence"}
    boost = {e: (s or 0.0) for n, e, s in rows if n == "booster"}
    neg = {e for n, e, _ in rows if n == "negation"}
    return val, boost, neg


def reference(text, val, boost, neg):
    def strip(t):
        s = re.sub(rf"^[{PUNCT}]+|[{PUNCT}]+$", "", t)
        return t if len(s) <= 2 else s

    tk = [t for t in (strip(x) for x in re.split(r"\s+", text.strip())) if len(t) > 1]
    low = [t.lower() for t in tk]
    up = [t == t.upper() and any(c.isupper() for c in t) for t in tk]
    cap_diff = 0 < sum(up) < len(tk)
    but_at = low.index("but") if "but" in low else -1

    def negated(w):
        return w in neg or w.endswith("n't")

    sents = []
    for i, w in enumerate(low):
        if w in boost or w not in val:
            v = 0.0
        else:
            v = val[w]
            if up[i] and cap_diff:
                v += 0.733 if v > 0 else -0.733
            for back in range(3):
                j = i - back - 1
                if j < 0 or low[j] in val:
                    continue
                s = 0.0
                if low[j] in boost:
                    s = -boost[low[j]] if v < 0 else boost[low[j]]
                    if up[j] and cap_diff:
                        s += 0.733 if v > 0 else -0.733
                    s *= [1.0, 0.95, 0.9][back]
                v += s
                if back == 0:
                    if negated(low[i - 1]):
                        v *= -0.74
                else:
                    between = low[i - back:i]
                    if low[j] == "never" and any(x in ("so", "this") for x in between):
                        v *= 1.25
                    elif negated(low[j]):
                        v *= -0.74
        if but_at >= 0:
            v *= 0.5 if i < but_at else 1.5 if i > but_at else 1.0
        sents.append(v)
    amp = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    amp += 0.0 if q <= 1 else q * 0.18 if q <= 3 else 0.96
    if not sents:
        return (0.0, 0.0, 0.0, 0.0)
    total = sum(sents)
    s = total + amp if total > 0 else total - amp if total < 0 else total
    comp = max(-1.0, min(1.0, s / math.sqrt(s * s + 15)))
    pos = sum(x + 1 for x in sents if x > 0)
    ng = sum(x - 1 for x in sents if x < 0)
    neu = sum(1 for x in sents if x == 0)
    if pos > abs(ng):
        pos += amp
    elif pos < abs(ng):
        ng -= amp
    tot = pos + abs(ng) + neu
    return (round(abs(ng / tot), 3), round(abs(neu / tot), 3), round(abs(pos / tot), 3),
            round(comp, 4))


# Made-up texts for the test, with boosters, capitals, negation, "but" and emphasis.
MADE_UP = ["The food was VERY good but the service was not great!!",
           "never so happy, this is extremely wonderful :)",
           "I don't love it?? not bad at all", "", "   ", "BAD BAD sad"]


def test_valence_matches_reference(spark, sf001):
    val, boost, neg = lists(sf001)
    got = {r["post_id"]: (r["neg"], r["neu"], r["pos"], r["compound"])
           for r in PT.valence_sentiment(spark, sf001).collect()}
    texts = dict(duckdb.sql(f"SELECT DISTINCT ON (id) id, text FROM "
                            f"'{sf001}/raw_posts.parquet' WHERE text IS NOT NULL").fetchall())
    assert set(got) == set(texts)
    for pid, text in texts.items():
        assert got[pid] == pytest.approx(reference(text, val, boost, neg), abs=1.5e-3), text


def test_valence_rules_on_made_up_texts(spark, sf001):
    val, boost, neg = lists(sf001)
    lists_df = spark.read.parquet(f"{sf001}/word_lists.parquet")
    df = spark.createDataFrame([(t,) for t in MADE_UP], "text string").select(
        "text", PT._list_map(lists_df, "valence").alias("v"),
        PT._list_map(lists_df, "booster").alias("b"),
        F.array(*[F.lit(x) for x in sorted(neg)]).alias("n"))
    rows = df.select("text", PT.valence_scores(F.col("text"), F.col("v"), F.col("b"),
                                               F.col("n")).alias("s")).collect()
    for r in rows:
        s = r["s"]
        assert (s["neg"], s["neu"], s["pos"], s["compound"]) == pytest.approx(
            reference(r["text"], val, boost, neg), abs=1.5e-3), r["text"]


def test_annotation_chain_stages(spark, sf001):
    from tidings.plans import posts

    out = PT.text_annotation_chain(spark, sf001)
    rows = out.collect()
    assert all(len(r["tokens"]) == len(r["tags"]) for r in rows)
    sent = {r["post_id"]: r["sentiment"] for r in posts.post_sentiment(spark, sf001).collect()}
    assert {r["post_id"]: r["sentiment"] for r in rows} == sent
    custom = PT.text_annotation_chain(spark, sf001, stages=[PT.word_tokenizer()])
    assert custom.columns == ["post_id", "tokens"]


def test_merged_features_are_the_union_of_extractors(spark, sf001):
    from tidings.functions.text import whitespace_tokens
    from tidings.operators import extractors as X
    from tidings.plans import reviews as R

    merged = {(r["split"], r["line_no"]): r["features"]
              for r in R.merged_feature_extractors(spark, sf001).collect()}
    lines = R.reviews(spark, sf001).withColumn("t", whitespace_tokens(F.col("text")))
    uni = {(r["split"], r["line_no"]): r["m"] for r in lines.select(
        "split", "line_no", X.unigram_presence()(F.col("t")).alias("m")).collect()}
    for key, feats in merged.items():
        assert {k[len("unigram:"):] for k in feats if k.startswith("unigram:")} == set(uni[key])
        assert feats["length:tokens"] == float(sum(1 for k in uni[key])) or feats[
            "length:tokens"] >= len(uni[key])
