"""Spelling variants against all pairs of made-up words."""

import random
import re
from collections import Counter

from tidings.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        found[w] = (best if best and words[best] >= 2 * n else None, n, len(near))
    want = set()
    for w, (form, n, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        want.add((w, form, root, n, n_near, words.get(form)))
    return want


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aabÀé", k=rng.randint(4, 7))) for _ in range(500)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Zebra", "zebras", "ZEBRA" * 3000]
    weights = [1 / (n + 1) for n in range(len(words))]
    texts = [rng.choice([" ", "-", "1", "\n"]).join(rng.choices(words, weights, k=40)) for _ in range(150)]
    texts += ["zebra " * 40 + "zebras " * 9 + "zebrass " * 3, None, "", "x", texts[0]]
    df = spark.createDataFrame([(n % 7, t, "w", 1) for n, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(6)
    got = spelling.group_spellings(df).collect()
    want = plain_groups(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    assert ("zebrass", "zebras", "zebra", 3, 1, 9) in want
    assert spelling.group_spellings(df.limit(0)).count() == 0


def test_trie_numbers_tell_beginnings_apart():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abÿ", k=rng.randint(1, 8))) for _ in range(400)})
    trie, numbers = spelling.TrieNumbers(), {}
    for word in words:
        for n, node in enumerate(trie.path(word)):
            assert numbers.setdefault(word[:n], node) == node
    assert len(set(numbers.values())) == len(numbers)
