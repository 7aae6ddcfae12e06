"""Jobs over annotated sentences: lemmas and how well a parser attached the words."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.hashing import h
from tidings.functions.text import ascii_letters_only
from tidings.session import ensure_checkpoint_dir, scratch_path
from tidings.sources.tables import read_table

HELD_OUT_ONE_IN = 5
#: Endings that unknown words lose, the longest that fits first.
ENDINGS = ("able", "ing", "s", "e")


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated tokens, each position once, with the lower-cased ``word``."""
    return (read_table(spark, data_dir, "treebank").dropDuplicates(["doc_id", "sent_id", "pos"])
            .withColumn("word", F.lower("token")))


def _commonest_lemma(tokens: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = tokens.groupBy(*keys, "lemma").agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.min_by("lemma", F.struct(-F.col("n"), F.col("lemma"))).alias(name))


def without_ending(word: str) -> F.Column:
    """The word less the longest of :data:`ENDINGS`; words of under four letters stay."""
    return F.when(F.length(word) >= 4, F.regexp_replace(word, rf"(?:{'|'.join(ENDINGS)})\z", "")).otherwise(F.col(word))


def lemmatize_corpus(spark: SparkSession, data_dir: str, counts_path: str | None = None) -> DataFrame:
    """Lemmas of the held-out documents, from a dictionary learnt on the others.

    A token takes the commonest lemma of its word and tag, else of its word,
    else loses an ending; ``source`` tells which.  The held-out word counts
    merged by predicted lemma are written to ``counts_path``, by default a
    fresh folder under the checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    tokens = treebank_tokens(spark, data_dir).withColumn(
        "held_out", h(F.lit("lemma:"), F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0)
    train = tokens.where(~F.col("held_out"))
    lemmas = (tokens.where("held_out")
              .join(_commonest_lemma(train, ["word", "tag"], "tagged"), ["word", "tag"], "left")
              .join(_commonest_lemma(train, ["word"], "by_word"), "word", "left")
              .select("doc_id", "sent_id", "pos", "token", F.col("lemma").alias("gold"),
                      F.coalesce("tagged", "by_word", without_ending("word")).alias("predicted"),
                      F.when(F.col("tagged").isNotNull(), "tagged").when(F.col("by_word").isNotNull(), "word")
                      .otherwise("affix").alias("source"))
              .checkpoint())
    (lemmas.groupBy(F.col("predicted").alias("lemma")).agg(F.count("*").alias("count"))
     .write.parquet(counts_path or scratch_path(spark, "lemma-counts")))
    return lemmas


#: One letter for the tags that phrase patterns speak of; all other tags break a phrase.
TAG_LETTERS = {
    "N": ("NN", "NNS", "NNP", "NNPS", "PRP", "PRP$"), "V": ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ"),
    "J": ("JJ", "JJR", "JJS"), "R": ("RB", "RBR", "RBS"), "D": ("DT",), "K": ("CD",), "C": ("CC",), "I": ("IN", "TO"),
    "M": ("MD",), "W": ("WRB",),
}
#: Patterns over these letters, in the order in which they take their tokens.
PHRASES = {"NP": "N*[DKC]*[RJ]*N+", "PP": "I+", "VP": "(?:[MR]*V+)+|M", "ADJP": "[CRJ]*J", "ADVP": "[RW]+"}


def _over_tokens(pattern: str) -> str:
    """A pattern over letters as one over letters with a token's position each."""
    return re.sub(r"\[[A-Z]+\]|[A-Z]", r"(?:\g<0>\\d{10})", pattern)


def sentence_phrases(tokens: DataFrame, phrases: dict[str, str] = PHRASES,
                     letters: dict[str, tuple[str, ...]] = TAG_LETTERS) -> DataFrame:
    """``kind`` and ``phrase`` of every phrase that the patterns find in the sentences of ``tokens``.

    Each kind takes its matches from left to right among neighbouring tokens
    that no earlier kind took.  A conjunction (C) never starts a phrase, and an
    adverb (R) at the start of an NP is an ADVP unless an adjective (J) follows.
    """
    letter = F.lit("-")
    for sign, tags in letters.items():
        letter = F.when(F.col("tag").isin(*tags), sign).otherwise(letter)
    sentences = tokens.groupBy("doc_id", "sent_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", letter.alias("letter"), "word"))).alias("s"))
    codes = F.array_join(F.transform("s", lambda x, i: F.concat(x["letter"], F.lpad(i.cast("string"), 10, "0"))), "")
    coded = sentences.select("s", codes.alias("left"))
    for kind, pattern in phrases.items():
        pattern = _over_tokens(pattern)
        coded = (coded.withColumn(f"found_{kind}", F.regexp_extract_all("left", F.lit(f"({pattern})"), 1))
                 .withColumn("left", F.regexp_replace("left", pattern, "|")))

    def of_kind(kind: str) -> F.Column:
        return F.transform(f"found_{kind}", lambda c: F.struct(F.lit(kind).alias("kind"), F.regexp_replace(c, r"^(?:C\d{10})+", "").alias("codes")))

    found = coded.select("s", F.explode(F.concat(*map(of_kind, phrases))).alias("f")).select("s", "f.*")
    alone = F.when(F.col("kind") == "NP", F.regexp_extract("codes", r"^((?:R\d{10}(?!J))*)", 1)).otherwise("")
    adverbs = F.transform(F.regexp_extract_all(alone, F.lit(r"(R\d{10})"), 1),
                          lambda c: F.struct(F.lit("ADVP").alias("kind"), c.alias("codes")))
    rest = F.array(F.struct("kind", F.substr("codes", F.length(alone) + 1).alias("codes")))
    word = lambda c: F.get(F.col("s"), F.substring(c, 2, 10).cast("int"))["word"]
    return (found.select("s", F.explode(F.concat(adverbs, rest)).alias("f")).where("f.codes <> ''")
            .select("f.kind", F.array_join(F.transform(F.regexp_extract_all("f.codes", F.lit(r"([A-Z]\d{10})"), 1), word), " ").alias("phrase")))


def chunk_counts(spark: SparkSession, data_dir: str, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """How often each noun, prepositional, verb, adjective and adverb phrase occurs in the annotated sentences.

    Other ``phrases`` may be given as patterns over :data:`TAG_LETTERS`.
    """
    return sentence_phrases(treebank_tokens(spark, data_dir), phrases).groupBy("kind", "phrase").agg(F.count("*").alias("count"))


def word_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest lemma of every lower-cased all-letter word."""
    words = treebank_tokens(spark, data_dir).where(ascii_letters_only(F.col("word")))
    return _commonest_lemma(words.withColumn("lemma", F.lower("lemma")), ["word"], "lemma")


def attachment_scores(tokens: DataFrame) -> DataFrame:
    """``tokens``, and the shares of them with the right head (``uas``) and with its relation too (``las``).

    Tokens the parser gave no head count as wrong.
    """
    head = F.col("parsed_head").eqNullSafe(F.col("head"))
    both = head & F.col("parsed_relation").eqNullSafe(F.col("relation"))
    return tokens.agg(F.count("*").alias("tokens"), F.avg(head.cast("int")).alias("uas"),
                      F.avg(both.cast("int")).alias("las"))


# Reference SQL (DuckDB) of the lemmas.
LEMMATIZE_CORPUS_SQL = r"""
WITH t AS (SELECT DISTINCT ON (doc_id, sent_id, pos) *, lower(token) AS word,
                  ('0x' || substr(md5('lemma:' || doc_id), 1, 8))::BIGINT % 5 = 0 AS held_out FROM treebank),
c AS (SELECT word, tag, lemma, count(*) AS n FROM t WHERE NOT held_out GROUP BY ALL),
a AS (SELECT word, tag, arg_min(lemma, (-n, lemma)) AS best FROM c GROUP BY 1, 2),
d AS (SELECT word, lemma, sum(n) AS n FROM c GROUP BY 1, 2),
b AS (SELECT word, arg_min(lemma, (-n, lemma)) AS best FROM d GROUP BY 1)
SELECT doc_id, sent_id, pos, token, lemma AS gold,
       coalesce(a.best, b.best, CASE WHEN length(t.word) >= 4 THEN regexp_replace(t.word, '(able|ing|s|e)$', '')
                                     ELSE t.word END) AS predicted,
       CASE WHEN a.best IS NOT NULL THEN 'tagged' WHEN b.best IS NOT NULL THEN 'word' ELSE 'affix' END AS source
FROM t LEFT JOIN a ON a.word = t.word AND a.tag = t.tag LEFT JOIN b ON b.word = t.word WHERE held_out
"""
