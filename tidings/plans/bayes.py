"""Naive Bayes models that are kept as counts: sentiment from emoji, reviews in instalments, topics."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import sentiment as S
from tidings.functions.hashing import DEFAULT_WIDTH, h
from tidings.operators.features import token_buckets
from tidings.operators.labels import split_dataset
from tidings.operators.posts import once_per_id
from tidings.plans.labelled import taxonomy_news
from tidings.session import scratch_path
from tidings.sources.labelled import align_review_lines
from tidings.sources.tables import read_table

LOG = logging.getLogger(__name__)


def distinct_words(text: Column) -> Column:
    """Each word of a text once, lower-cased and split on white space."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""))


def word_odds(counts: DataFrame) -> DataFrame:
    """What a word says for label 1 against label 0, as log odds where it is ``present`` and where it is ``absent``.

    ``counts`` has ``word``, the lines with it (``n``) and those of label 1
    among them (``n1``), and the same for all lines: ``lines`` and ``lines1``.
    """
    p1 = (F.col("n1") + 0.5) / (F.col("lines1") + 1)
    p0 = (F.col("n") - F.col("n1") + 0.5) / (F.col("lines") - F.col("lines1") + 1)
    return counts.select("word", F.ln(p1 / p0).alias("present"), F.ln((1 - p1) / (1 - p0)).alias("absent"))


def prior_odds(lines: Column, lines1: Column) -> Column:
    return F.ln((lines1 + 0.5) / (lines - lines1 + 0.5))


# --- posts -------------------------------------------------------------------

def emoji_posts(raw: DataFrame) -> DataFrame:
    """English posts that aren't reposts, ids once: ``post_id``, ``words``, ``label`` and ``marked`` (has a listed emoji).

    ``label`` is 1 for a positive and no negative emoji, 0 for the reverse and
    otherwise null.  The words are those of the text without listed emoji.
    """
    happy, sad = (F.col("text").rlike(S.emoji_pattern(ranges)) for ranges in (S.POSITIVE_EMOJI, S.NEGATIVE_EMOJI))
    listed = S.emoji_pattern(S.POSITIVE_EMOJI + S.NEGATIVE_EMOJI + S.NEUTRAL_EMOJI + S.CONFUSED_EMOJI)
    posts = once_per_id(raw.where("lang = 'en' and text is not null and retweeted_status.id is null").select("id", "text"))
    return posts.select(
        F.col("id").alias("post_id"), distinct_words(F.regexp_replace("text", listed, "")).alias("words"),
        F.when(happy & ~sad, 1).when(sad & ~happy, 0).alias("label"), F.col("text").rlike(listed).alias("marked"))


def score_emoji_posts(posts: DataFrame, vocabulary: int = 1000) -> DataFrame:
    """``posts`` with ``learned``, for four in five of the labelled ones, and ``p_positive``, learned from those."""
    draw = h(F.lit("emoji:"), F.col("post_id").cast("string")) % 5
    posts = posts.withColumn("learned", F.col("label").isNotNull() & (draw > 0))
    train = posts.where("learned")
    totals = train.select(F.struct(F.count("*").alias("lines"), F.coalesce(F.sum("label"), F.lit(0)).alias("lines1"))).scalar()
    commonest = (train.select(F.explode("words").alias("word"), "label").groupBy("word")
                 .agg(F.count("*").alias("n"), F.sum("label").alias("n1")).orderBy(F.col("n").desc(), "word").limit(vocabulary))
    # One entry per vocabulary word: the model travels with the posts as one bounded value.
    model = word_odds(commonest.withColumn("t", totals).select("*", "t.*")).select(F.struct(
        F.coalesce(F.sum("absent"), F.lit(0.0)).alias("absent"),
        F.map_from_entries(F.collect_list(F.struct("word", F.col("present") - F.col("absent")))).alias("more"))).scalar()
    odds = prior_odds(F.col("t.lines"), F.col("t.lines1")) + F.col("m.absent") + F.aggregate(
        "words", F.lit(0.0), lambda total, w: total + F.coalesce(F.try_element_at("m.more", w), F.lit(0.0)))
    return posts.withColumn("t", totals).withColumn("m", model).withColumn("p_positive", 1 / (1 + F.exp(-odds))).drop("t", "m")


def emoji_accuracy(scored: DataFrame) -> float | None:
    """Share of the labelled posts left out of training that get their own label; null without any."""
    right = (F.col("p_positive") > 0.5) == (F.col("label") == 1)
    return scored.where("label is not null and not learned").agg(F.avg(right.cast("double"))).first()[0]


def learn_emoji_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of the posts without emoji, learned from those with a happy or a sad one; logs its accuracy."""
    scored = score_emoji_posts(emoji_posts(read_table(spark, data_dir, "raw_posts")))
    LOG.info("accuracy on labelled posts left out of training: %s", emoji_accuracy(scored))
    return scored.where("not marked").select("post_id", "p_positive", F.when(F.col("p_positive") > 0.5, 1).otherwise(0).alias("label"))


# --- reviews in instalments ------------------------------------------------------

class ReviewCounts:
    """Stored word counts of labelled lines, one complete set per instalment under ``root``.

    Learning reads the counts of the instalment before and the new lines, never
    earlier lines; learning an instalment again gives the same counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, instalment: int) -> str:
        return os.path.join(self.root, f"instalment-{instalment}")

    def counts(self, instalment: int) -> DataFrame:
        """``word``, ``n`` and ``n1``; the empty word counts all lines."""
        return self.spark.read.schema("word string, n bigint, n1 bigint").parquet(self.path(instalment))

    def learn(self, lines: DataFrame, instalment: int) -> None:
        """Add ``lines`` (``text``, ``label`` 0 or 1) to the counts of the instalment before."""
        words = lines.select(F.explode(F.array_append(distinct_words(F.col("text")), "")).alias("word"),
                             F.lit(1).cast("bigint").alias("n"), F.col("label").cast("bigint").alias("n1"))
        if instalment:
            words = words.unionByName(self.counts(instalment - 1))
        words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1")).write.mode("errorifexists").parquet(self.path(instalment))

    def predict(self, lines: DataFrame, instalment: int) -> DataFrame:
        """``line_no``, ``label`` and ``predicted`` label of every line, by the counts as of an instalment."""
        counts = self.counts(instalment)
        totals = counts.where("word = ''").select(F.struct(F.col("n").alias("lines"), F.col("n1").alias("lines1"))).scalar()
        odds = word_odds(counts.where("word <> ''").withColumn("t", totals).select("*", "t.*"))
        absent = odds.select(F.coalesce(F.sum("absent"), F.lit(0.0))).scalar()
        known = lines.select("line_no", F.explode(distinct_words(F.col("text"))).alias("word")).join(odds, "word")
        sums = known.groupBy("line_no").agg(F.sum(F.col("present") - F.col("absent")).alias("known"))
        weight = prior_odds(F.col("t.lines"), F.col("t.lines1")) + absent + F.coalesce("known", F.lit(0.0))
        return (lines.select("line_no", "label").withColumn("t", totals).join(sums, "line_no", "left")
                .select("line_no", "label", F.when(weight > 0, 1).otherwise(0).alias("predicted")))


def update_review_bayes(spark: SparkSession, data_dir: str, root: str | None = None, instalments: int = 4) -> DataFrame:
    """Test error of a review model after each of four instalments of training lines.

    The counts are stored under ``root``, by default a fresh folder under the checkpoint folder.
    """
    model = ReviewCounts(spark, root or scratch_path(spark, "review-counts"))
    lines = read_table(spark, data_dir, "corpus_lines")
    ids = lines.where("file = 'reviews_train_text'").select("line_no", (h(F.lit("1:chunk:"), F.col("line_id").cast("string")) % instalments).alias("part"))
    pairs = align_review_lines(lines).select("split", "line_no", "text", F.col("label").cast("int").alias("label"))
    train = pairs.where("split = 'train'").join(ids, "line_no")
    test = pairs.where("split = 'test'")
    reports = []
    for n in range(instalments):
        model.learn(train.where(F.col("part") == n), n)
        learned = model.counts(n).agg(F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0)).alias("train_lines"),
                                      F.count(F.when(F.col("word") != "", 1)).alias("words"))
        wrong = model.predict(test, n).agg(F.avg((F.col("label") != F.col("predicted")).cast("double")).alias("error_rate"))
        reports.append(learned.select(F.lit(n).alias("instalment"), "*", wrong.scalar().alias("error_rate")))
    together = reports[0]
    for report in reports[1:]:
        together = together.unionByName(report)
    return together


# --- topics --------------------------------------------------------------------

def line_probabilities(news: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``label``, ``own`` (log2 probability of the line's own topic) and ``prior`` of every test line.

    ``news`` has ``split``, ``label`` and ``text``.  Test lines whose topic has
    no training line are left out.  Weights stay logarithms until one topic's
    share is taken, so long lines don't vanish.
    """
    lines = news.withColumn("buckets", token_buckets(F.col("text"), width))
    train = lines.where("split = 'train'")
    topics = train.groupBy("label").agg(F.count("*").alias("lines"), F.sum(F.size("buckets")).alias("tokens"))
    cells = (train.select("label", F.explode("buckets").alias("bucket")).groupBy("label", "bucket").agg(F.count("*").alias("n"))
             .groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("cells")))
    # One entry per topic with at most ``width`` buckets: a bounded value that travels with the lines.
    weights = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda b: F.ln(
        (F.coalesce(F.try_element_at("cells", b), F.lit(0)) + 1) / (F.col("tokens") + width)))
    total = train.select(F.count("*")).scalar()
    model = (topics.join(cells, "label", "left").withColumn("cells", F.coalesce("cells", F.create_map().cast("map<int,bigint>")))
             .select("label", F.ln(F.col("lines") / total).alias("prior"), weights.alias("w"))
             .select(F.collect_list(F.struct("label", "prior", "w"))).scalar())
    scored = lines.where("split = 'test'").withColumn("m", model).select("label", F.transform("m", lambda t: F.struct(
        t["label"].alias("label"), t["prior"].alias("prior"),
        F.aggregate("buckets", t["prior"], lambda s, b: s + F.get(t["w"], b)).alias("score"))).alias("topics"))
    top = F.array_max(F.transform("topics", lambda t: t["score"]))
    return (scored.withColumn("top", top)
            .withColumn("all", F.aggregate("topics", F.lit(0.0), lambda s, t: s + F.exp(t["score"] - F.col("top"))))
            .withColumn("own", F.get(F.filter("topics", lambda t: t["label"] == F.col("label")), F.lit(0))).where("own is not null")
            .select("label", ((F.col("own.score") - F.col("top") - F.ln("all")) / F.ln(F.lit(2.0))).alias("own"),
                    (F.col("own.prior") / F.ln(F.lit(2.0))).alias("prior")))


def topic_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log2 probability that a naive Bayes model gives the true topics of held-out news lines."""
    found = line_probabilities(split_dataset(taxonomy_news(spark, data_dir)))
    return found.agg(F.count("*").alias("lines"), F.avg("own").alias("log_likelihood"), F.avg("prior").alias("baseline"))
