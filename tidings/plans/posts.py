"""Jobs over landed social posts: features, sentiment, topics, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions import sentiment as S
from tidings.functions.hashing import h
from tidings.functions.text import collapse_spaces, whitespace_tokens
from tidings.operators import posts as P
from tidings.operators.features import hashed_tf
from tidings.operators.ranking import row_positions, top_k
from tidings.operators.scoring import (check_featurizer, latest_models, model_bundle,
                                       with_scores)
from tidings.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts with text, one row per id."""
    raw = _posts(spark, data_dir).where((F.col("lang") == "en") & F.col("text").isNotNull())
    return P.once_per_id(raw.select("id", "text"))


def hashed_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (2,000 MD5 buckets) of every English post text."""
    posts = english_posts(spark, data_dir).withColumnRenamed("id", "post_id")
    return hashed_tf(posts, "text", ["post_id"])


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every English post with all newest topic models and the preference model."""
    bundle = model_bundle(read_table(spark, data_dir, "models"),
                          read_table(spark, data_dir, "taxonomy"))
    posts = english_posts(spark, data_dir).withColumnRenamed("id", "post_id")
    return with_scores(posts, "text", bundle).select("post_id", "topics", "preference")


def load_latest_model(spark: SparkSession, data_dir: str, history: bool = False) -> DataFrame:
    """Newest stored version of every model; without history the averaging state is reset.

    Fails if a model was trained with another featurizer.
    """
    newest = check_featurizer(latest_models(read_table(spark, data_dir, "models"), history=history))
    return newest.select(
        "model_key", "version", "w", "b", "u_avg", "beta_avg", "count_avg")


def filter_bbox(spark: SparkSession, data_dir: str, west: float = -30.0, south: float = 0.0,
                east: float = 60.0, north: float = 70.0) -> DataFrame:
    """Located posts whose place centroid lies inside the box."""
    raw = P.once_per_id(_posts(spark, data_dir).select("id", "place"))
    located = raw.select(F.col("id").alias("post_id"),
                         P.bbox_centroid(P.bbox_ring(F.col("place"))).alias("loc"),
                         F.col("place.full_name").alias("place"))
    kept = P.filter_bbox(located.where(F.col("loc").isNotNull()), west, south, east, north,
                         loc_col="loc")
    return kept.select("post_id", F.col("loc.lat").alias("lat"),
                       F.col("loc.lon").alias("lon"), "place")


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag entity, with the post's flattened user and place fields."""
    raw = P.once_per_id(_posts(spark, data_dir).select("id", "entities", "user", "place"))
    return raw.select(
        F.col("id").alias("post_id"),
        F.posexplode("entities.hashtags").alias("position", "tag"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.col("place.full_name").alias("place_name"),
    ).select("post_id", "position", F.col("tag.text").alias("hashtag"),
             "user_screen_name", "place_name")


def write_flat_posts(df: DataFrame, path: str) -> None:
    """Export flattened post rows as CSV files with a header line."""
    df.write.mode("errorifexists").option("header", True).csv(path)


# Faces that mark a post as happy or sad for sentiment training.
HAPPY_FACES = [":)", ":-)", ":D", ";)", "<3"]
SAD_FACES = [":(", ":-(", ":/", ":'("]
TONGUE_FACE = ":P"


def clean_posts(spark: SparkSession, data_dir: str, since: str = "2026-03-08 00:00:00",
                until: str = "2026-03-22 00:00:00") -> DataFrame:
    """Posts prepared for sentiment training.

    Drops reposts, posts with a tongue face, and posts holding both a happy
    and a sad face; strips every listed face; keeps each cleaned text once
    (the earliest post by event time, then id) within ``[since, until)``.
    """
    raw = _posts(spark, data_dir)
    ms = P.numeric_millis(F.col("timestamp_ms"))
    base = P.once_per_id(raw.where(F.col("text").isNotNull() & ms.isNotNull()))
    base = base.select("id", F.timestamp_millis(ms).alias("ts"), "text", "retweeted_status")
    base = base.where((F.col("ts") >= F.lit(since).cast("timestamp"))
                      & (F.col("ts") < F.lit(until).cast("timestamp")))

    def contains_any(faces):
        cond = F.lit(False)
        for f in faces:
            cond = cond | F.contains(F.col("text"), F.lit(f))
        return cond

    kept = base.where(F.col("retweeted_status").isNull()
                      & ~F.contains(F.col("text"), F.lit(TONGUE_FACE))
                      & ~(contains_any(HAPPY_FACES) & contains_any(SAD_FACES)))
    faces = sorted(HAPPY_FACES + SAD_FACES + [TONGUE_FACE], key=len, reverse=True)
    pattern = "|".join("".join("\\" + c if not c.isalnum() else c for c in f) for f in faces)
    cleaned = kept.select("id", "ts", collapse_spaces(
        F.regexp_replace("text", pattern, "")).alias("text")).where(F.col("text") != "")
    first = (cleaned.groupBy("text")
             .agg(F.min_by(F.struct("id", "ts"), F.struct("ts", "id")).alias("p")))
    return first.select(F.col("p.id").alias("post_id"), F.col("p.ts").alias("ts"), "text")


def _lang_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _posts(spark, data_dir).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    posts = P.once_per_id(raw.select("id", "lang", "text"))
    return posts.select("lang", F.explode(whitespace_tokens(F.col("text"))).alias("token"))


def _lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _lang_tokens(spark, data_dir).groupBy("lang", "token").agg(
        F.count("*").alias("count"))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "lang")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, shares and ranks of post texts per language."""
    counts = _lang_counts(spark, data_dir).withColumn(
        "share", F.col("count") / F.col("_total"))
    ranked = row_positions(counts, ["lang"], [F.col("count").desc(), F.col("token")])
    return ranked.select("lang", "token", "count", "share", "rank")


def vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, hapaxes and entropy (bits) of the post vocabulary per language."""
    counts = _lang_counts(spark, data_dir)
    share = F.col("count") / F.col("_total")
    return counts.groupBy("lang").agg(
        F.sum("count").alias("tokens"), F.count("*").alias("types"),
        F.count_if(F.col("count") == 1).alias("hapaxes"),
        (-F.sum(share * F.log2(share))).alias("entropy"))


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of counts per language: how many word types occur exactly ``r`` times."""
    counts = _lang_tokens(spark, data_dir).groupBy("lang", "token").agg(
        F.count("*").alias("r"))
    return counts.groupBy("lang", "r").agg(F.count("*").alias("types"))


def prepare_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentiment score per word, with derived -ly adverbs."""
    return S.prepare_lexicon(read_table(spark, data_dir, "lexicon"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity, subjectivity and label of each English post text."""
    lex = S.lexicon_map(prepare_lexicon(spark, data_dir))
    posts = english_posts(spark, data_dir).withColumn("_lex", lex)
    scored = posts.select(F.col("id").alias("post_id"),
                          S.lexicon_scores(F.col("text"), F.col("_lex")).alias("sc"))
    return scored.select("post_id", F.col("sc.polarity").alias("polarity"),
                         F.col("sc.subjectivity").alias("subjectivity"),
                         S.polarity_label(F.col("sc.polarity")).alias("label"))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of each post: emoji first, lexicon text polarity otherwise."""
    lex = S.lexicon_map(prepare_lexicon(spark, data_dir))
    raw = P.once_per_id(_posts(spark, data_dir).where(F.col("text").isNotNull())
                        .select("id", "text")).withColumn("_lex", lex)
    return raw.select(F.col("id").alias("post_id"),
                      S.post_sentiment(F.col("text"), F.col("_lex")).alias("sentiment"))


# Languages with a trigram profile, and the profile length.
PROFILE_LANGS = ["en", "es", "fr", "pt", "de", "ja"]
PROFILE_SIZE = 300


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess each held-out post's language by character-trigram rank distance.

    Language profiles are the 300 most frequent trigrams (ties by trigram) of
    their training posts; a post's profile is all its trigrams ranked the
    same way.  Distance sums rank differences, 300 for a trigram missing
    from the language profile; the least distance wins, ties by language.
    """
    raw = _posts(spark, data_dir).where(
        F.col("text").isNotNull() & F.col("lang").isin(PROFILE_LANGS))
    posts = P.once_per_id(raw.select("id", "lang", "text")).withColumn(
        "is_test", h(F.lit("lang:"), F.col("id").cast("string")) % 5 == 0)
    grams = posts.select(
        "id", "lang", "is_test",
        F.explode(F.transform(whitespace_tokens(F.col("text")),
                              lambda t: F.concat(F.lit("<"), t, F.lit(">")))).alias("w"))
    grams = grams.select("id", "lang", "is_test", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.length("w") - 3, F.lit(-1))),
        lambda i: F.substring(F.col("w"), i + 1, 3))).alias("g")).where(F.length("g") == 3)
    train = grams.where(~F.col("is_test")).groupBy("lang", "g").agg(F.count("*").alias("n"))
    profiles = top_k(train, ["lang"], [F.col("n").desc(), F.col("g")], PROFILE_SIZE,
                     name="lrank").select("lang", "g", (F.col("lrank") - 1).alias("lrank"))
    test = grams.where(F.col("is_test")).groupBy("id", "lang", "g").agg(F.count("*").alias("n"))
    test = test.withColumn("prank", F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("n").desc(), F.col("g"))) - 1)
    # Each test trigram is compared with every profile language.
    pairs = test.withColumn("guess", F.explode(F.array(*[F.lit(x) for x in PROFILE_LANGS])))
    prof = profiles.withColumnRenamed("lang", "guess")
    dist = (pairs.join(F.broadcast(prof), ["guess", "g"], "left")
            .groupBy("id", "lang", "guess")
            .agg(F.sum(F.coalesce(F.abs(F.col("prank") - F.col("lrank")),
                                  F.lit(PROFILE_SIZE))).cast("bigint").alias("distance")))
    best = dist.groupBy("id").agg(
        F.min_by(F.struct("guess", "distance"), F.struct("distance", "guess")).alias("b"))
    # A post without trigrams is at distance 0 from every language.
    return posts.where("is_test").select("id", "lang").join(best, "id", "left").select(
        F.col("id").alias("post_id"), "lang",
        F.coalesce("b.guess", F.lit(min(PROFILE_LANGS))).alias("guessed"),
        F.coalesce("b.distance", F.lit(0).cast("bigint")).alias("distance"))


# --- Reference SQL (DuckDB) stating what the jobs above return ------------

HASHED_TERM_FEATURES_SQL = r"""
WITH p AS (SELECT DISTINCT id, text FROM raw_posts WHERE lang = 'en' AND text IS NOT NULL),
tok AS (SELECT id, unnest(regexp_split_to_array(lower(text), '\s+')) AS t FROM p)
SELECT id AS post_id, CAST(('0x' || substr(md5(t), 1, 8))::BIGINT % 2000 AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS count
FROM tok WHERE t <> '' GROUP BY 1, 2
"""

PREDICT_TOPICS_SQL = r"""
WITH p AS (SELECT DISTINCT id, text FROM raw_posts WHERE lang = 'en' AND text IS NOT NULL),
tok AS (SELECT id, unnest(regexp_split_to_array(lower(text), '\s+')) AS t FROM p),
bk AS (SELECT id, CAST(('0x' || substr(md5(t), 1, 8))::BIGINT % 2000 AS INTEGER) AS k
       FROM tok WHERE t <> ''),
m AS (SELECT model_key, arg_max(w, version) AS w, arg_max(b, version) AS b
      FROM models GROUP BY model_key),
s AS (SELECT p.id, m.model_key, m.b + coalesce(sum(m.w[bk.k + 1]), 0) AS score
      FROM p CROSS JOIN m LEFT JOIN bk ON bk.id = p.id
      GROUP BY p.id, m.model_key, m.b)
SELECT p.id AS post_id,
       coalesce((SELECT list(t.category ORDER BY t.idx) FROM s JOIN taxonomy t
                 ON t.category = s.model_key WHERE s.id = p.id AND s.score > 0), ['Others'])
         AS topics,
       CASE WHEN (SELECT score FROM s WHERE s.id = p.id AND s.model_key = 'preference') > 0
            THEN 'like' ELSE 'dislike' END AS preference
FROM p
"""

LOAD_LATEST_MODEL_SQL = r"""
SELECT model_key, max(version) AS version, arg_max(w, version) AS w, arg_max(b, version) AS b,
       list_transform(arg_max(w, version), lambda x: 0.0) AS u_avg,
       0.0 AS beta_avg, 1.0 AS count_avg
FROM models GROUP BY model_key
"""

FILTER_BBOX_SQL = r"""
WITH p AS (SELECT DISTINCT id, place.full_name AS place,
                  place.bounding_box.coordinates[1] AS ring FROM raw_posts),
c AS (SELECT id, place, (ring[1][2] + ring[3][2]) / 2 AS lat, (ring[1][1] + ring[3][1]) / 2 AS lon
      FROM p WHERE len(ring) >= 3)
SELECT id AS post_id, lat, lon, place FROM c
WHERE lon BETWEEN -30 AND 60 AND lat BETWEEN 0 AND 70
"""

FLATTEN_POSTS_SQL = r"""
WITH p AS (SELECT DISTINCT id, entities, "user" AS u, place FROM raw_posts),
e AS (SELECT id, u, place, unnest(generate_series(0, len(entities.hashtags) - 1)) AS i,
             entities.hashtags AS tags FROM p WHERE len(entities.hashtags) > 0)
SELECT id AS post_id, CAST(i AS INTEGER) AS position, tags[i + 1].text AS hashtag,
       u.screen_name AS user_screen_name, place.full_name AS place_name
FROM e
"""

TERM_FREQUENCIES_SQL = r"""
WITH p AS (SELECT DISTINCT id, lang, text FROM raw_posts
           WHERE text IS NOT NULL AND lang IS NOT NULL),
tok AS (SELECT lang, unnest(regexp_split_to_array(lower(text), '\s+')) AS token FROM p),
c AS (SELECT lang, token, count(*) AS n FROM tok WHERE token <> '' GROUP BY 1, 2)
SELECT lang, token, CAST(n AS BIGINT) AS count, n / sum(n) OVER (PARTITION BY lang) AS share,
       CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, token) AS INTEGER) AS rank
FROM c
"""

FREQUENCY_SPECTRUM_SQL = r"""
WITH p AS (SELECT DISTINCT id, lang, text FROM raw_posts
           WHERE text IS NOT NULL AND lang IS NOT NULL),
tok AS (SELECT lang, unnest(regexp_split_to_array(lower(text), '\s+')) AS token FROM p),
c AS (SELECT lang, token, count(*) AS r FROM tok WHERE token <> '' GROUP BY 1, 2)
SELECT lang, r, count(*) AS types FROM c GROUP BY 1, 2
"""

VOCABULARY_PROFILE_SQL = r"""
WITH p AS (SELECT DISTINCT id, lang, text FROM raw_posts
           WHERE text IS NOT NULL AND lang IS NOT NULL),
tok AS (SELECT lang, unnest(regexp_split_to_array(lower(text), '\s+')) AS token FROM p),
c AS (SELECT lang, token, count(*) AS n FROM tok WHERE token <> '' GROUP BY 1, 2),
s AS (SELECT lang, n, n / sum(n) OVER (PARTITION BY lang) AS share FROM c)
SELECT lang, CAST(sum(n) AS BIGINT) AS tokens, count(*) AS types,
       count(*) FILTER (WHERE n = 1) AS hapaxes, -sum(share * log2(share)) AS entropy
FROM s GROUP BY lang
"""

PREPARE_LEXICON_SQL = r"""
WITH t AS (SELECT word, tag, avg(polarity) AS p, avg(subjectivity) AS s,
                  avg(coalesce(intensity, 1.0)) AS i FROM lexicon GROUP BY 1, 2),
w AS (SELECT word, avg(p) AS p, avg(s) AS s, avg(i) AS i, bool_or(tag = 'RB') AS m
      FROM t GROUP BY word),
a AS (SELECT regexp_replace(regexp_replace(word, 'y$', 'i'), 'le$', '') || 'ly' AS word,
             arg_min(p, word) AS p, arg_min(s, word) AS s, arg_min(i, word) AS i
      FROM t WHERE tag = 'JJ' GROUP BY 1)
SELECT word, p AS polarity, s AS subjectivity, i AS intensity, m AS is_modifier
FROM w WHERE word NOT IN (SELECT word FROM a)
UNION ALL
SELECT word, p, s, i, true FROM a
"""

CLEAN_POSTS_SQL = r"""
WITH p AS (SELECT DISTINCT id, text, retweeted_status,
                  make_timestamp(CAST(trim(timestamp_ms) AS BIGINT) * 1000) AS ts
           FROM raw_posts
           WHERE text IS NOT NULL AND regexp_full_match(timestamp_ms, '\s*-?[0-9]+\s*')),
k AS (SELECT * FROM p
      WHERE ts >= TIMESTAMP '2026-03-08 00:00:00' AND ts < TIMESTAMP '2026-03-22 00:00:00'
        AND retweeted_status IS NULL AND NOT contains(text, ':P')
        AND NOT ((contains(text, ':)') OR contains(text, ':-)') OR contains(text, ':D')
                  OR contains(text, ';)') OR contains(text, '<3'))
             AND (contains(text, ':(') OR contains(text, ':-(') OR contains(text, ':/')
                  OR contains(text, ':''('))) ),
c AS (SELECT id, ts, trim(regexp_replace(
          regexp_replace(text, ':-\)|:-\(|:''\(|:\)|:D|;\)|<3|:\(|:/|:P', '', 'g'),
          '\s+', ' ', 'g')) AS text FROM k)
SELECT arg_min(id, (ts, id)) AS post_id, min(ts) AS ts, text
FROM c WHERE text <> '' GROUP BY text
"""
