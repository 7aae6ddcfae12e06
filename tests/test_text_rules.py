"""Small exact cases of text rules and model checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.functions.porter import stem
from tidings.functions.text import regexp_tokens, social_tokens, treebank_tokens, WORD_OR_AMOUNT
from tidings.operators.posts import normalize_created_at
from tidings.operators.scoring import check_featurizer
from tidings.plans import news as N
from tidings.plans.news_models import gap_depths
from tidings.session import ship_package
from tidings.sources.labelled import align_review_lines


def tokens(spark, text, tokenizer):
    ship_package(spark)
    return spark.createDataFrame([(text,)], "t string").select(tokenizer(F.col("t"))).first()[0]


@pytest.mark.parametrize("text, want", [
    ('He said, "I can\'t pay $3,000."', ["He", "said", ",", "``", "I", "ca", "n't", "pay", "$", "3,000", ".", "''"]),
    ("The dogs' owner cannot come at 10:30 to the U.S. office.",
     ["The", "dogs", "'", "owner", "can", "not", "come", "at", "10:30", "to", "the", "U.S.", "office", "."]),
    ("We're gonna wait... it's--well [late]", ["We", "'re", "gon", "na", "wait", "...", "it", "'s", "--", "well", "[", "late", "]"]),
    ("", []),
])
def test_treebank_tokens(spark, text, want):
    assert tokens(spark, text, treebank_tokens) == want


def test_treebank_takes_very_long_words(spark):
    assert tokens(spark, "x" * 200_000 + " y", treebank_tokens) == ["x" * 200_000, "y"]


def test_social_tokens(spark):
    text = "@ann don&#39;t miss it :-) #now 3.88 &amp; well-known... https://a.example/x?y=1 <3"
    assert tokens(spark, text, social_tokens) == [
        "@ann", "don't", "miss", "it", ":-)", "#now", "3.88", "&", "well-known", "...", "https://a.example/x?y=1", "<3"]


def test_words_amounts_and_the_rest(spark):
    assert tokens(spark, "It cost $3.50, ok?!", lambda c: regexp_tokens(c, WORD_OR_AMOUNT)) == [
        "It", "cost", "$3.50", ",", "ok", "?!"]


def test_short_words_are_stemmed_too():
    assert [stem(w) for w in ("is", "as", "s", "a", "caresses", "flies", "meeting")] == [
        "i", "a", "", "a", "caress", "fli", "meet"]


def test_abbreviations_with_inner_periods_do_not_end_sentences(spark):
    abbreviations = spark.createDataFrame([("e.g",), ("dr",)], "entry string")
    text = spark.createDataFrame([("Use it, e.g. this one. Ask Dr. No.",)], "t string")
    staged = text.withColumn("p", N.sentence_boundary_pattern(abbreviations))
    found = staged.select(N.sentence_spans(F.col("t"), F.col("p")).alias("s")).first()["s"]
    assert [s["sentence"] for s in found] == ["Use it, e.g. this one.", "Ask Dr. No."]


def test_only_the_first_offset_is_removed(spark):
    row = spark.createDataFrame([("Mon +0000 2026 +0000 x",)], "t string")
    assert row.select(normalize_created_at(F.col("t"))).first()[0] == "Mon 2026 +0000 x"


def test_label_lines_may_end_in_any_white_space(spark):
    # Lines made up for this test.
    lines = spark.createDataFrame([("reviews_train_text", 0, "fine"), ("reviews_train_label", 0, "1\r\t")],
                                  "file string, line_no long, line string")
    assert [tuple(r) for r in align_review_lines(lines).collect()] == [("train", 0, "fine", 1.0)]


def test_models_of_another_featurizer_fail(spark):
    models = spark.createDataFrame([("preference", "other", [1.0])], "model_key string, featurizer string, w array<double>")
    with pytest.raises(Exception, match="featurizer mismatch"):
        check_featurizer(models).select("w").collect()


def test_gap_depths_match_a_plain_climb(spark):
    rng = np.random.default_rng(3)
    texts = {f"t{i}": rng.integers(0, 4, n) / 4 for i, n in enumerate([1, 2, 9, 60])}

    def climb(s, i, step):
        while 0 <= i + step < len(s) and s[i + step] >= s[i]:
            i += step
        return s[i]

    rows = [(t, i, float(v)) for t, s in texts.items() for i, v in enumerate(s)]
    got = {(r["text_id"], r["gap"]): r["depth"]
           for r in gap_depths(spark.createDataFrame(rows, "text_id string, gap int, score double")).collect()}
    assert got == {(t, i): climb(texts[t], i, -1) + climb(texts[t], i, 1) - 2 * v for t, i, v in rows}
