"""Tagging, translation-pair and agreement jobs against plain-Python references."""

import hashlib
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from tidings.plans import language as LG


def h(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def sentences(folder):
    rows = duckdb.sql(f"SELECT DISTINCT ON (doc_id, sent_id, pos) doc_id, sent_id, pos, token, "
                      f"tag FROM '{folder}/tagged_tokens.parquet'").fetchall()
    sents = defaultdict(list)
    for d, s, p, tok, tag in rows:
        sents[(d, s)].append((p, tok, tag))
    return {k: sorted(v) for k, v in sents.items()}


def best(counter):
    return min(counter.items(), key=lambda kv: (-kv[1], kv[0]))[0]


def test_backoff_tagger_matches_reference(spark, sf001):
    sents = sentences(sf001)
    big, uni = defaultdict(Counter), defaultdict(Counter)
    for (d, _), toks in sents.items():
        if h(f"tag:{d}") % 5 == 0:
            continue
        prev = ""
        for _, tok, tag in toks:
            big[(prev, tok)][tag] += 1
            uni[tok][tag] += 1
            prev = tag
    want = {}
    for (d, s), toks in sents.items():
        if h(f"tag:{d}") % 5 != 0:
            continue
        prev = ""
        for p, tok, _ in toks:
            if (prev, tok) in big:
                prev = best(big[(prev, tok)])
            elif tok in uni:
                prev = best(uni[tok])
            else:
                prev = "NN"
            want[(d, s, p)] = prev
    got = {(r["doc_id"], r["sent_id"], r["pos"]): r["predicted"]
           for r in LG.tag_corpus(spark, sf001).collect()}
    assert got == want and got


def test_hmm_tags_every_held_out_token(spark, sf001):
    got = LG.hmm_tagger(spark, sf001).collect()
    sents = sentences(sf001)
    n = sum(len(v) for (d, _), v in sents.items() if h(f"tag:{d}") % 5 == 0)
    assert len(got) == n
    # A seen, unambiguous token is tagged as in training most of the time.
    gold = {(d, s, p): tag for (d, s), v in sents.items() for p, _, tag in v}
    acc = sum(gold[(r["doc_id"], r["sent_id"], r["pos"])] == r["predicted"] for r in got) / n
    assert acc > 0.5


def test_phrase_counts_match_reference(spark, sf001):
    want = Counter()
    for toks in sentences(sf001).values():
        i = 0
        while i < len(toks):
            j = i
            words = []
            if toks[j][2] == "DT":
                j += 1
            while j < len(toks) and toks[j][2] == "JJ":
                words.append(toks[j][1])
                j += 1
            k = j
            while k < len(toks) and toks[k][2] in ("NN", "NNS", "NNP"):
                words.append(toks[k][1])
                k += 1
            if k > j:
                want[" ".join(w.lower() for w in words)] += 1
                i = k
            else:
                i += 1
    got = {r["phrase"]: r["count"] for r in LG.phrase_counts(spark, sf001).collect()}
    assert got == dict(want)


def pairs(folder):
    return duckdb.sql(f"SELECT pair_id, source, target, hypothesis FROM "
                      f"'{folder}/sentence_pairs.parquet'").fetchall()


def edit(a, b):
    d = list(range(len(b) + 1))
    for i in range(1, len(a) + 1):
        prev, d[0] = d[0], i
        for j in range(1, len(b) + 1):
            cur = min(d[j] + 1, d[j - 1] + 1, prev + (a[i - 1] != b[j - 1]))
            prev, d[j] = d[j], cur
    return d[len(b)]


def test_pair_distances_and_overlap(spark, sf001):
    want = {}
    over = {}
    for pid, _, tgt, hyp in pairs(sf001):
        if hyp is None:
            continue
        a, b = set(tgt), set(hyp)
        inter, union = len(a & b), len(a | b)
        ratio = 1.0 if not union else inter / union
        m = 1 if a == b else 0.67 if (a <= b or b <= a) else 0.33 if inter else 0
        want[pid] = (edit(tgt, hyp), 0.0 if a == b else 1.0, 1 - ratio,
                     0.0 if not union else 1 - ratio * m)
        la, lb = {t.lower() for t in tgt}, {t.lower() for t in hyp}
        over[pid] = (len(la & lb), len(lb - la), len(la - lb))
    got = {r["pair_id"]: (r["edit"], r["binary"], r["jaccard"], r["masi"])
           for r in LG.pair_distances(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0]
        assert got[k][1:] == pytest.approx(v[1:])
    got_o = {r["pair_id"]: (r["overlap"], r["hyp_extra"], r["text_extra"])
             for r in LG.overlap_match(spark, sf001).collect()}
    assert got_o == over


def test_bleu_matches_reference(spark, sf001):
    want = {}
    for pid, _, ref, hyp in pairs(sf001):
        if hyp is None:
            continue
        ps = []
        for n in range(1, 5):
            hg = Counter(tuple(hyp[i:i + n]) for i in range(len(hyp) - n + 1))
            rg = Counter(tuple(ref[i:i + n]) for i in range(len(ref) - n + 1))
            tot = sum(hg.values())
            ps.append(sum(min(c, rg[g]) for g, c in hg.items()) / tot if tot else 0.0)
        c, r = len(hyp), len(ref)
        bp = 0.0 if c == 0 else 1.0 if c > r else math.exp(1 - r / c)
        bleu = 0.0 if min(ps) == 0 else bp * math.exp(sum(0.25 * math.log(p) for p in ps))
        want[pid] = (*ps, bp, bleu)
    got = {r["pair_id"]: (r["p1"], r["p2"], r["p3"], r["p4"], r["bp"], r["bleu"])
           for r in LG.bleu_scores(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_ibm1_matches_reference(spark, sf0001):
    data = [(["<null>", *s], t) for _, s, t, _ in pairs(sf0001)]
    targets = {f for _, t in data for f in t}
    t = {(e, f): 1.0 / len(targets) for s, tg in data for e in s for f in tg}
    for _ in range(5):
        count = defaultdict(float)
        for s, tg in data:
            for f in tg:
                z = sum(t[(e, f)] for e in s)
                for e in s:
                    count[(e, f)] += t[(e, f)] / z
        tot = defaultdict(float)
        for (e, f), c in count.items():
            tot[e] += c
        t = {(e, f): c / tot[e] for (e, f), c in count.items()}
    got = {(r["source_word"], r["target_word"]): r["prob"]
           for r in LG.word_alignment_ibm1(spark, sf0001).collect()}
    assert set(got) == set(t)
    for k, v in t.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_agreement_matches_reference(spark, sf001):
    rows = duckdb.sql(f"SELECT DISTINCT ON (coder, item) coder, item, label FROM "
                      f"'{sf001}/annotations.parquet'").fetchall()
    by = defaultdict(dict)
    for c, i, lab in rows:
        by[c][i] = lab
    coders = sorted(by)
    aos, ks, pis = [], [], []
    for x in range(len(coders)):
        for y in range(x + 1, len(coders)):
            a, b = by[coders[x]], by[coders[y]]
            common = sorted(set(a) & set(b))
            if not common:
                continue
            n = len(common)
            ao = sum(a[i] == b[i] for i in common) / n
            ca, cb = Counter(a[i] for i in common), Counter(b[i] for i in common)
            labels = set(ca) | set(cb)
            ae = sum(ca[lab] / n * cb[lab] / n for lab in labels)
            ap = sum(((ca[lab] + cb[lab]) / (2 * n)) ** 2 for lab in labels)
            aos.append(ao)
            ks.append((ao - ae) / (1 - ae))
            pis.append((ao - ap) / (1 - ap))
    items = defaultdict(list)
    for c, i, lab in rows:
        items[i].append(lab)
    multi = {i: v for i, v in items.items() if len(v) >= 2}
    n = sum(len(v) for v in multi.values())
    do = sum((len(v) ** 2 - sum(c * c for c in Counter(v).values())) / (len(v) - 1)
             for v in multi.values()) / n
    tot = Counter(lab for v in multi.values() for lab in v)
    de = (n * n - sum(c * c for c in tot.values())) / (n * (n - 1))
    got = LG.annotator_agreement(spark, sf001).collect()[0]
    assert got["ao"] == pytest.approx(sum(aos) / len(aos))
    assert got["kappa"] == pytest.approx(sum(ks) / len(ks))
    assert got["pi"] == pytest.approx(sum(pis) / len(pis))
    assert got["alpha"] == pytest.approx(1 - do / de)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlap_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.overlap_match(spark, folder), duckdb_views(folder),
                     LG.OVERLAP_MATCH_SQL)


def test_pairwise_agreement_means_equal_the_summary(spark, sf001):
    pairs = LG.agreement_by_pair(spark, sf001).collect()
    per = [r for r in pairs if r["coder_a"] != "*"]
    summary = LG.annotator_agreement(spark, sf001).collect()[0]
    assert summary["ao"] == pytest.approx(sum(r["ao"] for r in per) / len(per))
    assert summary["kappa"] == pytest.approx(sum(r["kappa"] for r in per) / len(per))
    assert all(r["s"] <= 1 for r in per)
    assert [r for r in pairs if r["coder_a"] == "*"]


def test_backoff_affix_pattern_and_tag_map_stages(spark):
    # Made-up tagged sentences for the test.
    train = spark.createDataFrame(
        [(1, 0, 0, "The", "DT"), (1, 0, 1, "dog", "NN"), (1, 0, 2, "walked", "VBD"),
         (1, 0, 3, "quickly", "RB"), (1, 1, 0, "A", "DT"), (1, 1, 1, "cat", "NN"),
         (1, 1, 2, "jumped", "VBD")],
        "doc_id long, sent_id int, pos int, token string, tag string")
    test = spark.createDataFrame(
        [(2, 0, 0, "The", "DT"), (2, 0, 1, "bird", "NN"), (2, 0, 2, "talked", "VBD"),
         (2, 0, 3, "slowly", "RB"), (2, 0, 4, "42", "CD")],
        "doc_id long, sent_id int, pos int, token string, tag string")
    plain = {r["pos"]: r["predicted"] for r in LG.backoff_tagger(train, test).collect()}
    assert plain == {0: "DT", 1: "NN", 2: "NN", 3: "NN", 4: "NN"}
    staged = {r["pos"]: r["predicted"] for r in LG.backoff_tagger(
        train, test, affix=2, patterns=[(r"^[0-9]+$", "CD")]).collect()}
    assert staged == {0: "DT", 1: "NN", 2: "VBD", 3: "RB", 4: "CD"}
    mapped = {r["pos"]: r["predicted"] for r in LG.backoff_tagger(
        train, test, tag_map={"VBD": "VERB", "NN": "NOUN"}, default="NOUN").collect()}
    assert mapped[0] == "DT" and mapped[1] == "NOUN"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrase_counts_match_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.phrase_counts(spark, folder), duckdb_views(folder),
                     LG.PHRASE_COUNTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bleu_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.bleu_scores(spark, folder), duckdb_views(folder), LG.BLEU_SCORES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_agreement_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.annotator_agreement(spark, folder), duckdb_views(folder),
                     LG.ANNOTATOR_AGREEMENT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ibm1_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.word_alignment_ibm1(spark, folder), duckdb_views(folder),
                     LG.WORD_ALIGNMENT_IBM1_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tagger_matches_sql(spark, data_root, scale):
    from comparing import assert_same_rows, duckdb_views

    folder = f"{data_root}/{scale}"
    assert_same_rows(LG.tag_corpus(spark, folder), duckdb_views(folder), LG.TAG_CORPUS_SQL)


def joins_of(df):
    """Run the query; its final plan as text."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_alignment_step_sends_no_table_whole_to_the_tasks(spark):
    links = LG._link_table(spark.createDataFrame([(1, ["a", "b"], ["x", "y"]), (2, ["a"], ["x"])],
                                                 "pair_id long, source array<string>, target array<string>")).checkpoint()
    t = links.select("e", "f").distinct().selectExpr("e", "f", "0.5D AS t").checkpoint()
    assert "Broadcast" not in joins_of(LG.reestimate(links, t))


def test_best_links_send_no_table_whole_to_the_tasks(spark):
    pairs = spark.createDataFrame([(1, ["a"], ["x"]), (2, ["b", "a"], ["x"])],
                                  "pair_id long, source array<string>, target array<string>").checkpoint()
    t = spark.createDataFrame([("a", "x", 0.9), ("b", "x", 0.1)], "e string, f string, t double").checkpoint()
    links = LG.viterbi_links(pairs, t, "source", "target")
    assert "Broadcast" not in joins_of(links)
    assert sorted(map(tuple, links.collect())) == [(1, 0, 0), (2, 0, 1)]
