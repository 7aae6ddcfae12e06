"""Reports over landed posts and messages for the people who run the reader application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions import sentiment as S
from tidings.operators import feedback as FB
from tidings.operators import posts as P
from tidings.operators.features import token_buckets
from tidings.operators.ranking import top_k
from tidings.operators.scoring import check_featurizer, linear_score, model_bundle, with_scores
from tidings.sources.tables import read_table


def english_posts(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """``id``, ``text`` and the given columns of English posts with text, one row per id."""
    raw = read_table(spark, data_dir, "raw_posts").where((F.col("lang") == "en") & F.col("text").isNotNull())
    return P.once_per_id(raw.select("id", "text", *columns))


def repost_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reposted post spread: reposts, accounts, countries and the time span.

    ``author`` is null where the reposted post itself hasn't landed.
    """
    posts = P.once_per_id(read_table(spark, data_dir, "raw_posts").select(
        "id", F.col("user.screen_name").alias("author"), F.col("user.id").alias("account"),
        F.col("place.country_code").alias("country"), P.numeric_millis(F.col("timestamp_ms")).alias("ms"),
        F.col("retweeted_status.id").alias("post_id")))
    reach = posts.where("post_id is not null").groupBy("post_id").agg(
        F.count("*").alias("reposts"), F.count_distinct("account").alias("accounts"), F.count_distinct("country").alias("countries"),
        F.timestamp_millis(F.min("ms")).alias("first_repost"), F.timestamp_millis(F.max("ms")).alias("last_repost"))
    return (reach.join(posts.select(F.col("id").alias("post_id"), "author"), "post_id", "left")
            .select("post_id", "author", "reposts", "accounts", "countries", "first_repost", "last_repost"))


def sentiment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood of located English posts per cell of one degree."""
    lexicon = S.lexicon_map(S.prepare_lexicon(read_table(spark, data_dir, "lexicon")))
    place = P.bbox_centroid(P.bbox_ring(F.col("place")))
    located = (english_posts(spark, data_dir, F.col("user.id").alias("account"), place.alias("at"))
               .where("at.lat is not null and at.lon is not null").withColumn("lexicon", lexicon)
               .withColumn("sentiment", S.post_sentiment(F.col("text"), F.col("lexicon"))))
    return (located.groupBy(F.floor("at.lat").cast("int").alias("lat_cell"), F.floor("at.lon").cast("int").alias("lon_cell"))
            .agg(F.count("*").alias("posts"), F.count_distinct("account").alias("accounts"),
                 F.count_if(F.col("sentiment") == "Positive").alias("positive"),
                 F.count_if(F.col("sentiment") == "Negative").alias("negative")))


def daily_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day and topic, how many of them readers would like and how many are positive.

    ``share`` is the topic's part of the day's posts; a post counts under each of its topics.
    """
    lexicon = S.lexicon_map(S.prepare_lexicon(read_table(spark, data_dir, "lexicon")))
    models = model_bundle(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "taxonomy"))
    posts = english_posts(spark, data_dir, P.utc_day(F.col("timestamp_ms")).alias("day")).where("day is not null")
    labelled = (with_scores(posts, "text", models).withColumn("lexicon", lexicon)
                .withColumn("positive", S.post_sentiment(F.col("text"), F.col("lexicon")) == "Positive"))
    # The row without a topic counts the day's posts.
    none = F.array(F.lit(None).cast("string"))
    counts = (labelled.select("day", "preference", "positive", F.explode(F.concat(none, "topics")).alias("topic"))
              .groupBy("day", "topic").agg(F.count("*").alias("posts"), F.count_if(F.col("preference") == "like").alias("liked"),
                                           F.count_if("positive").alias("positive")))
    total = F.max(F.when(F.col("topic").isNull(), F.col("posts"))).over(Window.partitionBy("day"))
    return (counts.withColumn("share", F.col("posts") / total).where("topic is not null")
            .select("day", "topic", "posts", "liked", "positive", "share"))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how many English posts the newest model version gains, keeps and loses against the one before."""
    models = read_table(spark, data_dir, "models").select("model_key", "version", "featurizer", "w", "b")
    topics = read_table(spark, data_dir, "taxonomy").select(F.col("category").alias("model_key"))
    newest = top_k(models.dropDuplicates(["model_key", "version"]).join(topics, "model_key", "left_semi"),
                   ["model_key"], [F.col("version").desc()], 2)
    model = F.struct("version", "w", "b")
    pairs = (check_featurizer(newest).groupBy(F.col("model_key").alias("category"))
             .agg(F.min_by(model, "version").alias("old"), F.max_by(model, "version").alias("new"), F.count("*").alias("n"))
             .where("n = 2").drop("n"))
    scored = (english_posts(spark, data_dir).select(token_buckets(F.col("text")).alias("buckets"))
              .withColumn("pairs", pairs.select(F.collect_list(F.struct("category", "old", "new"))).scalar()))
    given = lambda m: linear_score(m, F.col("buckets")) > 0
    verdicts = scored.select(F.explode(F.transform("pairs", lambda p: F.struct(
        p["category"].alias("category"), given(p["old"]).alias("before"), given(p["new"]).alias("after")))).alias("v")).select("v.*")
    counts = verdicts.groupBy("category").agg(
        F.count_if(F.expr("before and after")).alias("kept"), F.count_if(F.expr("after and not before")).alias("gained"),
        F.count_if(F.expr("before and not after")).alias("lost"), F.count_if(F.expr("not before and not after")).alias("neither"))
    return (pairs.select("category", F.col("old.version").alias("old_version"), F.col("new.version").alias("new_version"))
            .join(counts, "category", "left").na.fill(0, ["kept", "gained", "lost", "neither"]))


def json_kind(text: F.Column) -> F.Column:
    """OBJECT, ARRAY or another type of a complete JSON text; null if it is none.

    The parser stops after the first value.  Text behind it breaks at least one
    of two wrappings.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.regexp_extract(F.schema_of_variant(F.try_variant_get(inside, "$.v", "variant")), "^[A-Z]+", 0)
    return F.when(inside.isNotNull() & listed.isNotNull(), kind)


def audit_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, gaps, republished and malformed values and the longest delay per topic and partition.

    Values are compared by their SHA-256, so the texts aren't shuffled.
    """
    topic, value = F.col("topic"), F.col("value")
    wanted = F.when(topic == FB.POSTS_TOPIC, "OBJECT").when(topic.isin(FB.TOPIC_TOPIC, FB.PREFERENCE_TOPIC), "ARRAY")
    fits = json_kind(value).eqNullSafe(wanted)
    event = F.when((topic == FB.POSTS_TOPIC) & fits, P.numeric_millis(F.get_json_object(value, "$.timestamp")))
    facts = read_table(spark, data_dir, "messages").select(
        "topic", "partition", "offset", F.sha2(value, 256).alias("digest"), (wanted.isNotNull() & ~fits).alias("malformed"),
        ((F.unix_micros("timestamp") / 1000 - event) / 1000).alias("delay"))
    offsets = facts.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("rows"), *[F.first(c).alias(c) for c in ("digest", "malformed", "delay")])
    values = offsets.groupBy("topic", "partition", "digest").agg(
        F.count("*").alias("messages"), F.sum("rows").alias("rows"), F.min("offset").alias("low"), F.max("offset").alias("high"),
        F.count_if("malformed").alias("malformed"), F.max("delay").alias("delay"))
    return values.groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"), (F.sum("rows") - F.sum("messages")).alias("copies"),
        (F.max("high") - F.min("low") + 1 - F.sum("messages")).alias("missing"),
        F.sum(F.col("messages") - 1).alias("republished"), F.sum("malformed").alias("malformed"),
        F.max("delay").alias("longest_delay"))


REPOST_REACH_SQL = r"""
WITH p AS (SELECT DISTINCT ON (id) id, "user" u, place, retweeted_status.id AS post_id,
                  CASE WHEN regexp_full_match(timestamp_ms, '\s*-?[0-9]+\s*') THEN TRY_CAST(trim(timestamp_ms) AS BIGINT) END ms
           FROM raw_posts)
SELECT r.post_id, any_value(a.u.screen_name), count(*), count(DISTINCT r.u.id), count(DISTINCT r.place.country_code),
       make_timestamp(min(r.ms) * 1000), make_timestamp(max(r.ms) * 1000)
FROM p r LEFT JOIN p a ON a.id = r.post_id WHERE r.post_id IS NOT NULL GROUP BY r.post_id
"""

AUDIT_MESSAGE_LOG_SQL = r"""
WITH m AS (SELECT topic, "partition" p, "offset" o, any_value(value) v, any_value("timestamp") t, count(*) n FROM messages GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY topic, p, v ORDER BY o) > 1 AS again,
             CASE WHEN json_valid(v) THEN json_type(v) ELSE 'none' END AS kind,
             CASE topic WHEN 'posts' THEN 'OBJECT' WHEN 'topic_feedback' THEN 'ARRAY' WHEN 'preference_feedback' THEN 'ARRAY' END AS wanted
      FROM m),
e AS (SELECT *, CASE WHEN topic = 'posts' AND kind = 'OBJECT' AND regexp_full_match(v ->> '$.timestamp', '\s*-?[0-9]+\s*')
                     THEN TRY_CAST(trim(v ->> '$.timestamp') AS BIGINT) END AS ms FROM k)
SELECT topic, p, count(*), sum(n)::BIGINT - count(*), max(o) - min(o) + 1 - count(*), count(*) FILTER (again),
       count(*) FILTER (kind <> wanted), max((epoch_us(t) / 1000.0 - ms) / 1000.0)
FROM e GROUP BY topic, p
"""
