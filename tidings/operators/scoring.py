"""Stored perceptron models: loading, shipping to rows, and scoring.

The model table holds one row per ``(model_key, version)``.  Scoring uses
the newest version of every key.  Only the taxonomy's topics and the reader
preference have models that score, so these travel to the rows as one
scalar-subquery value and scoring is a map-only stage: no join, no shuffle,
no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.hashing import DEFAULT_WIDTH, FEATURIZER
from tidings.operators.features import token_buckets

PREFERENCE_KEY = "preference"
OTHERS = "Others"


def latest_models(models: DataFrame, history: bool = True,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """The newest version of every model key.

    With ``history=False`` the averaging history is reset: ``u_avg`` becomes
    zeros, ``beta_avg`` 0 and ``count_avg`` 1.
    """
    newest = (models.groupBy("model_key")
              .agg(F.max_by(F.struct(*[c for c in models.columns if c != "model_key"]),
                            "version").alias("m"))
              .select("model_key", "m.*"))
    if not history:
        newest = (newest
                  .withColumn("u_avg", F.array_repeat(F.lit(0.0), F.size("w")))
                  .withColumn("beta_avg", F.lit(0.0))
                  .withColumn("count_avg", F.lit(1.0)))
    return newest


def check_featurizer(models: DataFrame, featurizer: str = FEATURIZER) -> DataFrame:
    """Fail at run time if any model was trained with another featurizer.

    The check guards the weights, which every use of a model reads.
    """
    return models.withColumn(
        "w",
        F.when(F.col("featurizer") == featurizer, F.col("w")).otherwise(
            F.raise_error(F.concat(F.lit("model featurizer mismatch: "),
                                   F.coalesce(F.col("featurizer"), F.lit("null"))))))


def model_bundle(models: DataFrame, taxonomy: DataFrame,
                 featurizer: str = FEATURIZER) -> Column:
    """All newest topic models (in taxonomy order) and the preference model,
    as one scalar value ``struct<topics: array<struct<idx, category, w, b>>,
    pref: struct<w, b>>``.  A topic without a stored model is absent from
    ``topics``; a missing preference model gives NULL ``pref``.
    """
    # Only what scoring needs is read: the averaging history stays in the files.
    newest = check_featurizer(
        latest_models(models.select("model_key", "version", "featurizer", "w", "b")),
        featurizer)
    is_pref = F.col("model_key") == PREFERENCE_KEY
    joined = newest.join(taxonomy, newest["model_key"] == taxonomy["category"], "left").where(
        F.col("idx").isNotNull() | is_pref)
    topic = F.when(F.col("idx").isNotNull(), F.struct("idx", "category", "w", "b"))
    return joined.select(
        F.struct(F.array_sort(F.collect_list(topic)).alias("topics"),
                 F.first(F.when(is_pref, F.struct("w", "b")), ignorenulls=True).alias("pref"))
    ).scalar()


def linear_score(model: Column, buckets: Column) -> Column:
    """``w . x + b`` for the term counts given as an array of token buckets."""
    return F.aggregate(buckets, model["b"], lambda acc, k: acc + model["w"][k])


def score_buckets(bundle: Column, buckets: Column) -> tuple[Column, Column]:
    """``(topics, preference)`` for one text.

    ``topics`` holds every topic whose model scores above 0, in taxonomy
    order, or ``['Others']``; ``preference`` is ``like`` when the preference
    model scores above 0, else ``dislike``.
    """
    hits = F.transform(
        F.filter(bundle["topics"], lambda m: linear_score(m, buckets) > 0),
        lambda m: m["category"])
    topics = F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(OTHERS)))
    pref_score = linear_score(bundle["pref"], buckets)
    preference = F.when(F.coalesce(pref_score > 0, F.lit(False)), "like").otherwise("dislike")
    return topics, preference


def with_scores(df: DataFrame, text_col: str, bundle: Column,
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``topics`` and ``preference`` columns scored from ``text_col``."""
    staged = df.withColumn("_bundle", bundle).withColumn(
        "_buckets", token_buckets(F.col(text_col), width))
    topics, preference = score_buckets(F.col("_bundle"), F.col("_buckets"))
    return (staged.withColumn("topics", topics).withColumn("preference", preference)
            .drop("_bundle", "_buckets"))
