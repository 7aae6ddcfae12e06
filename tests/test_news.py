import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.plans import news as N

ORACLES = [
    (N.corpus_summary, N.CORPUS_SUMMARY_SQL),
    (N.build_news_corpus, N.BUILD_NEWS_CORPUS_SQL),
    (N.news_category_counts, N.NEWS_CATEGORY_COUNTS_SQL),
    (N.sample_news_page, N.SAMPLE_NEWS_PAGE_SQL),
    (N.token_table, N.TOKEN_TABLE_SQL),
    (N.ngram_counts, N.NGRAM_COUNTS_SQL),
    (N.collocations, N.COLLOCATIONS_SQL),
    (N.similar_words, N.SIMILAR_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)


@pytest.mark.parametrize("mode", ["whitespace", "treebank", "social"])
def test_token_modes_cover_every_article(spark, sf001, mode):
    from pyspark.sql import functions as F

    toks = N.token_table(spark, sf001, mode=mode)
    per = toks.groupBy("article_id").agg(F.count("*").alias("n"), F.max("pos").alias("m"))
    assert per.where(F.col("n") != F.col("m") + 1).count() == 0
    assert per.count() == N.news_corpus(spark, sf001).where(F.trim("text") != "").count()


def test_read_corpus_formats(spark, tmp_path):
    from tidings.sources.labelled import read_corpus

    # Made-up corpus files for the test.
    (tmp_path / "c.csv").write_text('text,label\n"a, b",pos\nc,neg\n')
    (tmp_path / "c.json").write_text('[{"text": "x", "label": "pos"}]')
    for lab in ("pos", "neg"):
        (tmp_path / "txt" / lab).mkdir(parents=True)
        (tmp_path / "txt" / lab / "1.txt").write_text(f"one {lab} doc\nsecond line")
    rows = read_corpus(spark, str(tmp_path / "c.csv")).collect()
    assert {(r["text"], r["label"]) for r in rows} == {("a, b", "pos"), ("c", "neg")}
    rows = read_corpus(spark, str(tmp_path / "c.json"), "json").collect()
    assert [(r["text"], r["label"]) for r in rows] == [("x", "pos")]
    rows = read_corpus(spark, str(tmp_path / "txt"), "text").collect()
    assert {r["label"] for r in rows} == {"pos", "neg"}
    assert all("second line" in r["text"] for r in rows)


def test_collocation_measures_match_counts(spark, sf001):
    import math
    from collections import Counter

    toks = [[t.lower() for t in r["tokens"]] for r in N.article_tokens(spark, sf001).collect()]
    words = Counter(w for t in toks for w in t)
    pairs = Counter((a, b) for t in toks for a, b in zip(t, t[1:]))
    n = sum(len(t) for t in toks)
    got = {(r["w1"], r["w2"]): r for r in N.collocation_measures(spark, sf001).collect()}
    assert set(got) == {p for p, c in pairs.items() if c >= 3}
    for (a, b), r in got.items():
        c = pairs[(a, b)]
        assert r["pmi"] == pytest.approx(math.log2(c * n / (words[a] * words[b])))
        assert r["dice"] == pytest.approx(2 * c / (words[a] + words[b]))
        assert r["jaccard"] == pytest.approx(c / (words[a] + words[b] - c))
    pmi = {(r["w1"], r["w2"]): r["pmi"] for r in N.collocations(spark, sf001).collect()}
    for p, v in pmi.items():
        assert got[p]["pmi"] == pytest.approx(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collocation_measures_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(N.collocation_measures(spark, folder), duckdb_views(folder),
                     N.COLLOCATION_MEASURES_SQL)


def test_skipgrams_and_padding(spark):
    from itertools import combinations

    from pyspark.sql import functions as F

    from tidings.operators.corpus import padded, skipgrams

    toks = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame([(toks,), (["x"],), ([],)], "t array<string>")
    got = df.select(skipgrams(F.col("t"), 2, 2).alias("g")).collect()
    want = sorted(" ".join(toks[i] for i in c) for c in combinations(range(5), 2)
                  if c[1] - c[0] <= 3)
    assert sorted(got[0]["g"]) == want and got[1]["g"] == [] and got[2]["g"] == []
    tri = df.select(skipgrams(F.col("t"), 3, 1).alias("g")).collect()[0]["g"]
    want3 = sorted(" ".join(toks[i] for i in c) for c in combinations(range(5), 3)
                   if c[2] - c[0] <= 3)
    assert sorted(tri) == want3
    pad = df.select(padded(F.col("t"), 3).alias("p")).collect()[1]["p"]
    assert pad == ["<s>", "<s>", "x", "</s>", "</s>"]


def test_mention_relations_on_made_up_texts(spark):
    # Made-up texts and names for the test.
    texts = spark.createDataFrame(
        [("a1", "Ann Lee met the board of Acme Corp in Old Town today".split()),
         ("a2", "Acme Corp and Ann Lee".split()),
         ("a3", ("Ann Lee " + "x " * 12 + "of Acme Corp").split())],
        "article_id string, t array<string>")
    names = spark.createDataFrame([("Ann Lee",), ("Acme Corp",), ("Old Town",), ("Acme",)],
                                  "entry string")
    pattern = r"^(?:\S+ )*(?:in|of)(?: (?!\S*ing)\S+)*$"
    got = sorted(tuple(r) for r in N.mention_relations(texts, names, pattern).collect())
    assert got == [("a1", 0, "Ann Lee", "met the board of", "Acme Corp"),
                   ("a1", 6, "Acme Corp", "in", "Old Town")]


def test_entity_mentions_match_reference(spark, sf001):
    import duckdb

    names = {r[0] for r in duckdb.sql(
        f"SELECT entry FROM '{sf001}/word_lists.parquet' WHERE list_name = 'gazetteer' "
        f"AND entry <> ''").fetchall()}
    longest = max(len(n.split(" ")) for n in names)
    want = set()
    for r in N.news_corpus(spark, sf001).collect():
        toks = r["text"].split()
        i = 0
        while i < len(toks):
            hit = next((n for n in range(longest, 0, -1)
                        if i + n <= len(toks) and " ".join(toks[i:i + n]) in names), None)
            if hit:
                want.add((r["article_id"], i, " ".join(toks[i:i + hit])))
                i += hit
            else:
                i += 1
    got = {(r["article_id"], r["start"], r["entity"])
           for r in N.entity_mentions(spark, sf001).collect()}
    assert got == want and got
