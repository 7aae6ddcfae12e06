"""Phrases of annotated sentences against a plain walk over their tokens."""

import re
from collections import Counter, defaultdict

import pytest

from tidings.plans import treebank


def plain_phrases(sentence):
    """Phrases of ``(letter, word)`` tokens; letters of taken tokens become bars."""
    letters = "".join(x for x, _ in sentence)
    for kind, pattern in treebank.PHRASES.items():
        for m in list(re.finditer(pattern, letters)):
            start, end = m.span()
            while letters[start] == "C":
                start += 1
            while kind == "NP" and letters[start] == "R" and letters[start + 1] != "J":
                yield "ADVP", sentence[start][1]
                start += 1
            yield kind, " ".join(w for _, w in sentence[start:end])
        letters = re.sub(pattern, lambda m: "|" * len(m[0]), letters)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chunk_counts(spark, data_root, scale):
    letter = {tag: x for x, tags in treebank.TAG_LETTERS.items() for tag in tags}
    sentences = defaultdict(list)
    for r in treebank.treebank_tokens(spark, f"{data_root}/{scale}").orderBy("doc_id", "sent_id", "pos").collect():
        sentences[r.doc_id, r.sent_id].append((letter.get(r.tag, "-"), r.word))
    want = Counter(p for s in sentences.values() for p in plain_phrases(s))
    assert {(r.kind, r.phrase): r["count"] for r in treebank.chunk_counts(spark, f"{data_root}/{scale}").collect()} == want and want


def test_made_up_sentences_and_another_pattern(spark):
    words = [("perhaps", "RB"), ("you", "PRP"), ("could", "MD"), ("go", "VB"), ("to", "TO"), ("and", "CC"), ("very", "RB"),
             ("old", "JJ"), ("towns", "NNS"), (".", ".")]
    tokens = spark.createDataFrame([(1, 1, i, w, t) for i, (w, t) in enumerate(words)], "doc_id long, sent_id int, pos int, word string, tag string")
    assert sorted(map(tuple, treebank.sentence_phrases(tokens).collect())) == [
        ("ADVP", "perhaps"), ("NP", "very old towns"), ("NP", "you"), ("PP", "to"), ("VP", "could go")]
    assert [tuple(r) for r in treebank.sentence_phrases(tokens, {"JN": "J+N"}).collect()] == [("JN", "old towns")]
