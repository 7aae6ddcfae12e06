"""Phrases, lemmas, corrections, agreement and landed lines against SQL or plain Python."""

import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.functions.porter import stem
from tidings.plans import labelled, language, news, news_models, phrases, treebank

BOTH = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
WITH_SQL = [
    (phrases.phrase_collocations, phrases.PHRASE_COLLOCATIONS_SQL),
    (phrases.common_contexts, phrases.COMMON_CONTEXTS_SQL),
    (labelled.topic_by_overlap, labelled.TOPIC_BY_OVERLAP_SQL),
    (treebank.lemmatize_corpus, treebank.LEMMATIZE_CORPUS_SQL),
]


@BOTH
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)


def test_lemma_counts_are_written(spark, sf0001, tmp_path):
    path = str(tmp_path / "counts")
    lemmas = treebank.lemmatize_corpus(spark, sf0001, path).collect()
    assert dict(spark.read.parquet(path).collect()) == Counter(r.predicted for r in lemmas)


@BOTH
def test_token_patterns_match_a_scan(spark, data_root, scale):
    folder, want = f"{data_root}/{scale}", set()
    for r in labelled.align_review_lines(spark, folder).collect():
        t, i, j = r.text.split(), 0, 0
        while i < len(t):
            end = i
            while end < len(t) and t[end].startswith("th"):
                end += 1
            if end - i >= 3:
                want.add(("th_run", r.split, r.line_no, i, " ".join(t[max(i - 5, 0):i]), " ".join(t[i:end]),
                          " ".join(t[end:end + 5])))
            i = max(end, i + 1)
        while j < len(t) - 2:
            hit = t[j] == "a" and t[j + 2] == "good"
            if hit:
                want.add(("a_good", r.split, r.line_no, j, " ".join(t[max(j - 5, 0):j]), " ".join(t[j:j + 3]),
                          " ".join(t[j + 3:j + 8])))
            j += 3 if hit else 1
    got = [tuple(r) for r in phrases.token_pattern_search(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_weighted_agreement_matches_all_pairs(spark, sf001):
    def apart(a, b):
        x, y = (set(language.FEELINGS.get(label, [label])) for label in (a, b))
        if x == y:
            return 0.0
        return 1 - len(x & y) / len(x | y) * (0.67 if x <= y or y <= x else 0.33)

    labels = {(c, i): v for c, i, v in duckdb_views(sf001).execute("SELECT coder, item, label FROM annotations").fetchall()}
    coders, items = sorted({c for c, _ in labels}), sorted({i for _, i in labels})
    kappas = []
    for a, b in combinations(coders, 2):
        both = [(labels[a, i], labels[b, i]) for i in items if (a, i) in labels and (b, i) in labels]
        chance = sum(apart(x, y) for x, _ in both for _, y in both) / max(len(both), 1) ** 2
        if chance:
            kappas.append(1 - sum(apart(*p) for p in both) / len(both) / chance)
    by_item = [v for i in items if len(v := [labels[c, i] for c in coders if (c, i) in labels]) > 1]
    every = Counter(x for v in by_item for x in v)
    n = sum(every.values())
    seen = sum(apart(x, y) / (len(v) - 1) for v in by_item for x in v for y in v) / n
    chance = sum(every[x] * every[y] * apart(x, y) for x in every for y in every) / (n * (n - 1))
    got = language.weighted_agreement(spark, sf001).first()
    assert got.weighted_kappa == pytest.approx(sum(kappas) / len(kappas)) and got.alpha == pytest.approx(1 - seen / chance)


def test_relations_name_an_organisation_and_its_place(spark, sf001):
    rows = news.entity_relations(spark, sf001).collect()
    assert rows
    for r in rows:
        gap = r.gap.split()
        after = gap[len(gap) - gap[::-1].index("in"):]
        assert r.place.endswith(" City") and not r.organisation.endswith(" City")
        assert len(gap) <= 10 and not any("ing" in t for t in after)


def test_alignment_error_on_made_up_links(spark):
    # Made-up links for the test.
    gold = spark.createDataFrame([(1, 0, 0, True), (1, 1, 1, True), (1, 2, 1, False)],
                                 "pair_id long, source_pos int, target_pos int, sure boolean")
    found = spark.createDataFrame([(1, 0, 0), (1, 2, 1), (1, 3, 3)], "pair_id long, source_pos int, target_pos int")
    assert tuple(language.alignment_error(gold, found).first()) == (3, 2, 3, pytest.approx(1 - 3 / 5))


def test_conflation_error_counts_annotated_lemmas(spark, sf001):
    lemma = {r.word: r.lemma for r in treebank.word_lemmas(spark, sf001).collect()}
    got = {r.stemmer: r for r in news_models.conflation_error(spark, sf001).collect()}
    for name, cut in (("porter", stem), ("truncate_5", lambda w: w[:5])):
        totals = defaultdict(int)
        for a, b in combinations(lemma, 2):
            totals[lemma[a] == lemma[b], cut(a) == cut(b)] += 1
        r = got[name]
        assert (r.gdmt, r.gumt) == (totals[True, True] + totals[True, False], totals[True, False])
        assert (r.gdnt, r.gwmt) == (totals[False, True] + totals[False, False], totals[False, True])
