"""News-corpus models against plain-Python references and their stated properties."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.functions.porter import stem
from tidings.plans import news as N
from tidings.plans import news_models as NM


def h(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def test_clusters_cover_articles_and_sit_at_nearest_centre(spark, sf001):
    from tidings.operators.features import with_ml_features
    from pyspark.ml.functions import vector_to_array

    got = NM.cluster_vectors(spark, sf001).toPandas()
    corpus = N.news_corpus(spark, sf001).select("article_id", "text")
    assert sorted(got.article_id) == sorted(r[0] for r in corpus.select("article_id").collect())
    assert set(got.cluster) <= set(range(19)) and got.cluster.nunique() == 19
    vec = with_ml_features(corpus, "text", "v").select(
        "article_id", vector_to_array("v").alias("v")).toPandas()
    x = np.stack(vec.v.to_numpy())
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    lab = got.set_index("article_id").loc[vec.article_id, "cluster"].to_numpy()
    centres = np.stack([x[lab == c].mean(axis=0) for c in range(19)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert (own <= d.min(axis=1) + 1e-9).mean() >= 0.99


def test_kneser_ney_matches_reference(spark, sf001):
    toks = {r["article_id"]: [t.lower() for t in r["tokens"]]
            for r in N.article_tokens(spark, sf001).collect()}
    counts, every = Counter(), set()
    for aid, t in toks.items():
        for i in range(len(t) - 2):
            g = tuple(t[i:i + 3])
            every.add(g)
            if h(f"kn:{aid}") % 5 != 0:
                counts[g] += 1
    c01, after, before, around = Counter(), Counter(), Counter(), Counter()
    for (a, b, c), n in counts.items():
        c01[(a, b)] += n
        after[(a, b)] += 1
        before[(b, c)] += 1
        around[b] += 1
    want = {}
    for g in every:
        a, b, c = g
        if g in counts:
            p = (counts[g] - 0.75) / c01[(a, b)]
        elif (a, b) in c01 and (b, c) in before:
            denom = around[b] - after[(a, b)]
            p = 0.75 * after[(a, b)] / c01[(a, b)] * before[(b, c)] / denom if denom else 0.0
        else:
            p = 0.0
        want[g] = p
    got = {(r["w0"], r["w1"], r["w2"]): r["prob"]
           for r in NM.trigram_kneser_ney(spark, sf001).collect()}
    assert set(got) == set(want)
    for g, p in want.items():
        assert got[g] == pytest.approx(p)


def test_segments_tile_each_text(spark, sf001):
    segs = NM.segment_topics(spark, sf001).toPandas()
    tokens = NM.long_texts(spark, sf001).groupBy("text_id").agg(
        (F.max("pos") + 1).alias("n")).toPandas().set_index("text_id").n
    for tid, g in segs.groupby("text_id"):
        g = g.sort_values("segment")
        assert g.start.iloc[0] == 0 and g.end.iloc[-1] == tokens[tid]
        assert (g.start.iloc[1:].to_numpy() == g.end.iloc[:-1].to_numpy()).all()
        assert list(g.segment) == list(range(len(g)))


def test_window_diff_and_pk_match_reference(spark, sf001):
    tokens = NM.long_texts(spark, sf001)
    stop = spark.read.parquet(f"{sf001}/word_lists.parquet").where("list_name = 'stopword'")
    cuts = NM.tile_boundaries(tokens, stopwords=stop).toPandas()
    toks = tokens.toPandas().sort_values(["text_id", "pos"])
    got = NM.segmentation_error(spark, sf001).toPandas().set_index("text_id")
    for tid, g in toks.groupby("text_id"):
        arts = g.article_id.to_list()
        ref = [1 if i + 1 < len(arts) and arts[i + 1] != arts[i] else 0
               for i in range(len(arts))]
        hyp = [0] * len(arts)
        for p in cuts[cuts.text_id == tid].pos:
            if 0 < p <= len(arts):
                hyp[p - 1] = 1
        n = len(ref)
        k = max(2, int(np.floor(n / (max(sum(ref), 1) * 2) + 0.5)))
        wd = sum(sum(ref[i:i + k]) != sum(hyp[i:i + k]) for i in range(n - k + 1)) / (n - k + 1)
        pk = sum((sum(ref[i:i + k]) > 0) != (sum(hyp[i:i + k]) > 0)
                 for i in range(n - k + 1)) / (n - k + 1)
        assert got.loc[tid, "k"] == k
        assert got.loc[tid, "window_diff"] == pytest.approx(wd)
        assert got.loc[tid, "pk"] == pytest.approx(pk)


def test_paice_indexes_on_a_small_table(spark):
    # Made-up words and lemma groups for the test.
    pairs = [("connect", "connect"), ("connected", "connect"), ("connecting", "connect"),
             ("connection", "connection"), ("general", "general"), ("generally", "general"),
             ("generate", "generate"), ("university", "university"), ("universe", "universe")]
    df = spark.createDataFrame(pairs, "word string, lemma string")
    got = {r["stemmer"]: r for r in NM.paice_indexes(df).collect()}

    def reference(stemmer):
        lem, st = dict(pairs), {w: stemmer(w) for w, _ in pairs}
        words = [w for w, _ in pairs]
        gdmt = gumt = gdnt = gwmt = 0
        for i, a in enumerate(words):
            for b in words[i + 1:]:
                same_l, same_s = lem[a] == lem[b], st[a] == st[b]
                gdmt += same_l
                gumt += same_l and not same_s
                gdnt += not same_l
                gwmt += same_s and not same_l
        return gdmt, gumt, gdnt, gwmt

    for name, fn in [("porter", stem), ("truncate_5", lambda w: w[:5])]:
        gdmt, gumt, gdnt, gwmt = reference(fn)
        r = got[name]
        assert (r["gdmt"], r["gumt"], r["gdnt"], r["gwmt"]) == (gdmt, gumt, gdnt, gwmt)
        assert r["ui"] == pytest.approx(gumt / gdmt) and r["oi"] == pytest.approx(gwmt / gdnt)


def test_mixture_clusters_after_projection(spark, sf001):
    got = NM.cluster_vectors(spark, sf001, k=5, method="gmm", reduce_to=8).toPandas()
    assert got.article_id.is_unique and set(got.cluster) <= set(range(5))
    assert len(got) == N.news_corpus(spark, sf001).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kneser_ney_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(NM.trigram_kneser_ney(spark, folder), duckdb_views(folder),
                     NM.TRIGRAM_KNESER_NEY_SQL)
