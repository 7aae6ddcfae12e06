"""Trending hashtags, counted as posts stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators import posts as P
from tidings.operators.ranking import top_k
from tidings.session import scratch_path
from tidings.sources.tables import stream_table
from tidings.streaming.live import run_stream

COUNTS = "day date, hashtag string, accounts bigint, batch_id bigint"


def hashtag_uses(posts: DataFrame) -> DataFrame:
    """``day`` (UTC), lower-cased ``hashtag`` and ``account`` wherever all three are known."""
    return (posts.select(P.utc_day(F.col("timestamp_ms")).alias("day"), F.col("user.id").alias("account"),
                         F.explode("entities.hashtags").alias("tag"))
            .select("day", F.lower("tag.text").alias("hashtag"), "account")
            .where("day is not null and account is not null and hashtag <> ''"))


class CountAccounts:
    """Per micro-batch: how many accounts used a hashtag for the first time on a day.

    A repeated batch writes its own folder again.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "hashtag").agg(F.count("*").alias("accounts")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))


def rising_hashtags(counts: DataFrame, k: int) -> DataFrame:
    """Per day the ``k`` hashtags that gained the most accounts over the day before."""
    daily = counts.groupBy("day", "hashtag").agg(F.sum("accounts").alias("accounts"))
    days = Window.partitionBy("hashtag").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("accounts").over(days))
    rising = daily.withColumn("rise", F.col("accounts") - F.coalesce(before, F.lit(0))).where("rise > 0")
    return (top_k(rising, ["day"], [F.col("rise").desc(), F.col("accounts").desc(), F.col("hashtag")], k)
            .select("day", "rank", "hashtag", "accounts", "rise"))


def trending_hashtags(spark: SparkSession, data_dir: str, root: str | None = None, k: int = 10) -> DataFrame:
    """The ranking of every day once the stream is drained.

    The stream remembers which account used which hashtag on which day, so
    copies and busy accounts count once and a late post corrects its own day
    and the next.  Counts and checkpoint lie under ``root``, by default in a
    fresh folder under the checkpoint folder.
    """
    root = root or scratch_path(spark, "hashtags")
    counts = os.path.join(root, "counts")
    once = hashtag_uses(stream_table(spark, data_dir, "raw_posts")).dropDuplicates(["day", "hashtag", "account"])
    run_stream(once, CountAccounts(counts), os.path.join(root, "checkpoint"))
    return rising_hashtags(spark.read.schema(COUNTS).parquet(counts), k)


TRENDING_HASHTAGS_SQL = r"""
WITH u AS (SELECT DISTINCT make_timestamp(TRY_CAST(trim(timestamp_ms) AS BIGINT) * 1000)::DATE AS d, "user".id AS a,
                  unnest(entities.hashtags) AS t
           FROM raw_posts WHERE regexp_full_match(timestamp_ms, '\s*-?[0-9]+\s*')),
c AS (SELECT d, lower(t.text) AS h, count(DISTINCT a) AS n FROM u WHERE t.text <> '' AND a IS NOT NULL GROUP BY ALL),
r AS (SELECT c.d, c.h, c.n, c.n - coalesce(b.n, 0) AS rise FROM c LEFT JOIN c b ON b.h = c.h AND b.d = c.d - 1)
SELECT d, row_number() OVER (PARTITION BY d ORDER BY rise DESC, n DESC, h)::INT AS k, h, n, rise FROM r WHERE rise > 0 QUALIFY k <= 10
"""
