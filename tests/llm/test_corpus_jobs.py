"""Corpus jobs against brute-force versions on small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm import (common, decontaminate, meeting, mixing, personal_data,
                         quality, simhash, substrings, token_counts, urls)

SCHEMA = "doc_id long, text string, source string, n_words int, value string, target string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = sentence(45)
    rows = []
    for i in range(60):
        text = "\n".join(sentence(rng.randint(4, 40)) for _ in range(rng.randint(1, 5)))
        if i % 5 == 0:
            text += " " + passage + " " + sentence(9)
        rows.append((i, text))
    rows += [(100, rows[3][1]), (101, rows[3][1] + " also"), (102, rows[4][1].upper()), (103, None), (104, ""), (105, " \t\n "),
             (106, "word"), (107, "ünï   ← <|endoftext|> 数字١٢ \U0001fae8"), (108, sentence(6000)), (109, "same " * 90), (3, rows[3][1]), (None, sentence(30))]
    return [(i, t, [None, "a", "b"][n % 3], 1, "x", "y") for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def smallest_reachable(links):
    low = {}

    def find(x):
        while low.setdefault(x, x) != x:
            x = low[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        low[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(low)}


def test_components_of_chains_stars_and_empty_graphs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (1, 2), (2, 1)]
    df = spark.createDataFrame(links, "a long, b long")
    assert dict(map(tuple, common.connected_components(df).collect())) == {
        k: v for k, v in smallest_reachable(links).items() if k != v}
    assert common.connected_components(df.limit(0)).count() == 0


def test_token_counts_equal_the_library(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    want = Counter((i, len((t or "").encode()), count(t), count(t) > 512) for i, t, *_ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, TOKENIZER).collect())) == want
    assert token_counts.count_tokens(no_docs, TOKENIZER).count() == 0


def test_every_settled_character_splits_as_in_the_library():
    split = Tokenizer.from_file(TOKENIZER).pre_tokenizer.pre_tokenize_str
    for code in range(0x3000):
        text = f"a{chr(code)}1{chr(code)}!{chr(code)}"
        if not token_counts.UNSETTLED.search(text):
            assert [m.span() for m in token_counts.PRETOKEN.finditer(text)] == [span for _, span in split(text)], hex(code)


def test_url_rules_and_host_trust(spark):
    link = '<a href="https://{}/x">'
    pages = [(1, "https://A.org/x?q", None), (2, "http://m.example.org/es/1", ""), (3, "http://example.org/en/12", ""),
             (4, "http://s.com/de/", ""), (5, "http://bad.net/", link.format("s.com")), (6, "http://fine.net/", ""),
             (7, "http://a.org/y#z", link.format("good.net")), (8, "http://good.net", link.format("s.com")), (9, None, None),
             (10, "no address", "x"), (11, "http://a.org", ""), (1, "https://A.org/x?q", None)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: tuple(r)[1:5] for r in urls.judge_pages(df).collect()}
    assert found[1] == ("a.org", "/x", "org/", "allow") and found[2][2:] == ("example.org/es/", "block")
    assert found[3][2:] == ("example.org/en/1", "block") and found[4][2:] == ("com/de/", "block")
    assert found[5][2:] == (None, "block") and found[6][2:] == (None, "allow")
    assert found[9] == found[10] == ("", "", None, "allow") and found[11][:3] == ("a.org", "", None)
    assert urls.judge_pages(df.limit(0)).count() == 0


def test_each_close_pair_shares_the_home_anchor_of_one():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**32, 300, np.uint64).astype(np.uint32)
    homes = simhash.anchors(values)[:, 0]
    assert np.bitwise_count(homes ^ values).max() == 1
    for bit in range(32):
        assert all(h in near for h, near in zip(homes, simhash.anchors(values ^ np.uint32(1 << bit))))


def test_near_copies_equal_all_pairs(docs, no_docs, rows):
    prints = [simhash.simhash(t or "") for _, t, *_ in rows]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = smallest_reachable(links)
    lowest = {}
    for n, (i, *_) in enumerate(rows):
        lowest.setdefault(root.get(n, n), []).append(i)
    want = Counter((i, f"{prints[n]:016x}", min((x for x in lowest[root.get(n, n)] if x is not None), default=None))
                   for n, (i, *_) in enumerate(rows))
    assert Counter(map(tuple, simhash.near_copy_groups(docs).collect())) == want
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert 100 not in kept and {3, 103, None} <= set(kept) and 104 not in kept
    assert simhash.near_copy_groups(no_docs).count() == 0


@pytest.mark.parametrize("block", [4096, 7])
def test_close_values_meet_in_large_groups(spark, block):
    rng = random.Random(1)
    rows = list({(rng.randrange(9), rng.randrange(512), rng.random() < 0.5) for _ in range(900)})
    links = meeting.link_close(spark.createDataFrame(rows, "key long, value long, home boolean"), 1, block).collect()
    pairs = [(a[1], b[1]) for a, b in itertools.combinations(rows, 2)
             if a[0] == b[0] and (a[2] or b[2]) and (a[1] ^ b[1]).bit_count() == 1]
    assert smallest_reachable([tuple(x) for x in links if x.a != x.b]) == smallest_reachable(pairs)


def test_contaminated_documents_equal_exact_containment(spark, docs, no_docs, rows):
    picked = [words(rows[n][1])[2:40] for n in (0, 7, 30)]
    items = [(n, b" ".join(w).decode()) for n, w in enumerate(picked)] + [(8, None), (9, "too short"), (10, b" ".join(words(rows[68][1])[3000:3020]).decode())]
    shingles = lambda t: {tuple(w) for w in zip(*(words((t or "").lower())[k:] for k in range(5)))}
    want = {(i, n) for i, t, *_ in rows for n, item in items
            if shingles(item) and len(shingles(t) & shingles(item)) >= 0.8 * len(shingles(item))}
    table = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_contaminated(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 4
    assert decontaminate.drop_contaminated(docs, table).count() == sum(i not in {d for d, _ in want} for i, *_ in rows)
    assert decontaminate.find_contaminated(no_docs, table).count() == 0
    assert decontaminate.find_contaminated(docs, table.limit(0)).count() == 0


def test_repeated_passages_equal_a_scan_in_order(docs, no_docs, rows):
    seen, want = {}, {}
    for i, text in sorted({(-1 if i is None else i, t) for i, t, *_ in rows}, key=lambda r: r[0]):
        w = words(text)
        drop = set()
        for start in range(len(w) - 19):
            if seen.setdefault(tuple(w[start:start + 20]), (i, start)) != (i, start):
                drop |= set(range(start, start + 20))
        want[None if i < 0 else i] = (len(w), len(drop), hashlib.sha256(b" ".join(x for n, x in enumerate(w) if n not in drop)).hexdigest())
    found = substrings.drop_repeated_passages(docs).withColumn("text", F.sha2("text", 256)).collect()
    assert len(found) == len(rows) and {r.doc_id: tuple(r)[1:] for r in found} == want
    assert substrings.drop_repeated_passages(no_docs).count() == 0


def test_tables_of_large_rows_are_saved_in_small_files(spark):
    table = common.saved(spark.range(0, 5, 1, 1), "large-rows", 2)
    assert len(table.inputFiles()) == 3 and table.count() == 5


def test_personal_data_equals_the_plain_patterns(spark, no_docs):
    rng = random.Random(4)
    bits = ["mail ann.b@mail.example.com now", "a@b.c%x@y.org", "call +1 (988) 555-2485 today", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8",
            "4111 1111 1111 1111", "4111111111111112", "+12", "üé 5500-0000-0000-0004", "7 " * 30, "x@y", "+1 234 567 89 0 ) ("]
    texts = [" ".join(rng.choices(bits, k=rng.randint(0, 6))) for _ in range(150)] + [None, "", "1" * 30000, "a" * 30000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d * 2 - 9 * (d > 4) if n % 2 else d for n, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    model = personal_data.fit_span_model(df)
    for r in personal_data.find_personal_data(df, model).collect():
        want = sorted((m.start(), n, m.end()) for n, (k, p) in enumerate(patterns.items())
                      if len(texts[r.doc_id] or "") < 20000 for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m[0]))
        assert [tuple(s) for s in r.certain] == want and set(want) <= {tuple(s) for s in r.spans}
    assert personal_data.fit_span_model(no_docs) is None and personal_data.find_personal_data(no_docs, None).count() == 0


def test_line_chain_decodes_the_best_path_and_separates_made_up_lines():
    rng = np.random.default_rng(0)
    model = quality.LineModel(rng.normal(size=(quality.FEATURES, 2)), rng.normal(size=(2, 2)))
    x = rng.normal(size=(7, quality.FEATURES))
    value = lambda path: sum(x[i] @ model.emission[:, s] for i, s in enumerate(path)) + sum(
        model.transition[a, b] for a, b in zip(path, path[1:]))
    assert tuple(model.decode(x)) == max(itertools.product((0, 1), repeat=7), key=value)


def test_quality_statistics_and_verdicts(spark, docs, no_docs, rows):
    good = [(i, t) for i, t, *_ in rows[:50]]
    bad = [(1000 + i, "\n".join(" | ".join(line.split()) + " &&&" for line in t.split("\n"))) for i, t in good]
    both = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[::2] + bad[::2]] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_line_model(both, labels)
    report = {r.doc_id: r for r in quality.quality_report(both, model).collect()}
    judged = [r for r in report.values() if not r.base_failed and r.doc_id % 2]
    assert sum(r.kept == (r.doc_id < 1000) for r in judged) >= 0.95 * len(judged)
    assert {r.doc_id for r in quality.keep_quality(both, model).collect()} == {i for i, r in report.items() if r.kept}
    for r in quality.quality_report(docs, None).collect():
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
        w = [x.decode() for x in words(text)]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {n + k for n, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.kept == (len(w) >= 50 and 2 * len(covered) <= len(w))
    assert quality.fit_line_model(no_docs, labels) is None and quality.quality_report(no_docs, None).count() == 0


def test_mix_meets_its_targets(docs, no_docs, rows):
    documents, stream = mixing.mix_sources(docs, block_words=64)
    sizes = Counter()
    for i, t, source, *_ in rows:
        sizes[source] += len(words(t))
    taken = Counter()
    source_of = {i: s for i, _, s, *_ in rows}
    for r in stream.collect():
        taken[r.doc_id] += r.to_word - r.from_word
    targets = {r.source: r.target for r in documents.collect()}
    weights = dict(zip(["a", "b", None], (5, 2, 1)))
    left, weight, want = sum(sizes.values()), 8, {}
    for s in sorted(weights, key=lambda s: 3 * sizes[s] / weights[s]):
        want[s] = min(3 * sizes[s], left * weights[s] / weight)
        left, weight = left - want[s], weight - weights[s]
    assert targets == pytest.approx(want)
    size_of = Counter()
    for i, t, *_ in rows:
        size_of[i] += len(words(t))
    assert all(taken[i] <= 3 * size_of[i] for i in taken) and sum(taken.values()) == pytest.approx(sum(want.values()), abs=3)
    assert sorted(map(str, stream.collect())) == sorted(map(str, mixing.mix_sources(docs, block_words=64)[1].collect()))
    assert mixing.mix_sources(no_docs)[0].count() == 0 and mixing.mix_sources(no_docs)[1].count() == 0


def test_a_long_labelled_document_does_not_fill_the_driver(spark):
    made_up = [(i, "a made up line\nBUY | NOW !!" if i % 2 else "some plain words here") for i in range(800)]
    made_up.append((800, "\n".join(f"line {i} of a long made up text" for i in range(1000))))
    docs = spark.createDataFrame(made_up, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 - doc_id % 2 as quality")
    tracemalloc.start()
    try:
        assert quality.fit_line_model(docs, labels) is not None
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()


def test_rejected_pairs_are_compared_once():
    asked = []
    assert not meeting.spanning_links(np.zeros(5, np.uint64), np.arange(5), 3, lambda i, j: asked.append({i, j}))
    assert len(asked) == 10


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = lambda: str(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" "))
    shuffled = lambda: {b.split("_")[1] for b in blocks().split() if b.startswith("shuffle_")}
    before = shuffled()
    counts = common.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and counts.count() == 7


def test_personal_data_model_learns_from_every_document(spark, monkeypatch):
    # Addresses made up for the test.
    rows = [(n, f"write to reader{n}@example.org or ask @desk{n}") for n in range(10_500)]
    learnt = []
    save = personal_data.saved
    monkeypatch.setattr(personal_data, "saved", lambda df, name: learnt.append(save(df, name)) or learnt[-1])
    assert personal_data.fit_span_model(spark.createDataFrame(rows, "doc_id long, text string"))
    assert learnt[0].selectExpr("sum(weight)").first()[0] == 2 * len(rows)
