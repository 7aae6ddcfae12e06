"""Reports over posts and messages against SQL and plain versions."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.plans import posts, reports
from tidings.sources.tables import read_table
from tidings.streaming import hashtags

ORACLES = [
    (reports.repost_reach, reports.REPOST_REACH_SQL),
    (reports.audit_message_log, reports.AUDIT_MESSAGE_LOG_SQL),
    (hashtags.trending_hashtags, hashtags.TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)


def test_json_kind_of_made_up_texts(spark):
    texts = {'{"a":1}': "OBJECT", "[]": "ARRAY", '[{"a":1}]': "ARRAY", '{"a":1} x': None, '{"a":1}} {': None, "[1]] [": None,
             '{"a":1},{"b":2}': None, '{"a":': None, "": None, '"a"': "STRING"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.k for r in rows.select("t", reports.json_kind(rows["t"]).alias("k")).collect()} == texts


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    """English posts by id, with the sentiments and topics that the single jobs give."""
    raw = {r.id: r for r in read_table(spark, sf001, "raw_posts").collect() if r.lang == "en" and r.text is not None}
    return (raw, {r.post_id: r.sentiment for r in posts.post_sentiment(spark, sf001).collect()},
            {r.post_id: r for r in posts.predict_topics(spark, sf001).collect()})


def test_sentiment_map_adds_up_single_posts(spark, sf001, labelled):
    raw, sentiment, _ = labelled
    cells = defaultdict(list)
    for r in raw.values():
        rings = r.place and r.place.bounding_box and r.place.bounding_box.coordinates
        if rings and len(rings[0]) >= 3:
            (west, south), _, (east, north) = rings[0][:3]
            cells[math.floor((south + north) / 2), math.floor((west + east) / 2)].append(r)
    want = {c: (len(rs), len({r.user.id for r in rs if r.user} - {None}), *(sum(sentiment[r.id] == s for r in rs) for s in ("Positive", "Negative")))
            for c, rs in cells.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in reports.sentiment_map(spark, sf001).collect()} == want and want


def test_daily_report_adds_up_single_posts(spark, sf001, labelled):
    raw, sentiment, topics = labelled
    total, counts = Counter(), defaultdict(lambda: [0, 0, 0])
    for r in raw.values():
        if (r.timestamp_ms or "").strip().isdigit():
            day = datetime.fromtimestamp(int(r.timestamp_ms) / 1000, timezone.utc).date()
            total[day] += 1
            for topic in topics[r.id].topics:
                for i, x in enumerate((True, topics[r.id].preference == "like", sentiment[r.id] == "Positive")):
                    counts[day, topic][i] += x
    want = {k: (*v, v[0] / total[k[0]]) for k, v in counts.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in reports.daily_topic_report(spark, sf001).collect()} == want and want


def test_model_versions_against_scores_of_single_posts(spark, sf001, labelled):
    from hashlib import md5
    versions = defaultdict(dict)
    for m in read_table(spark, sf001, "models").collect():
        versions[m.model_key][m.version] = m
    names = {r.category for r in read_table(spark, sf001, "taxonomy").collect()}
    words = [[int(md5(t.encode()).hexdigest()[:8], 16) % 2000 for t in r.text.lower().split()] for r in labelled[0].values()]
    want = {}
    for name in names & {k for k, v in versions.items() if len(v) > 1}:
        old, new = sorted(versions[name])[-2:]
        pairs = Counter(tuple(sum(versions[name][v].w[b] for b in bs) + versions[name][v].b > 0 for v in (old, new)) for bs in words)
        want[name] = (old, new, pairs[True, True], pairs[False, True], pairs[True, False], pairs[False, False])
    assert {r.category: tuple(r)[1:] for r in reports.compare_model_versions(spark, sf001).collect()} == want and want
