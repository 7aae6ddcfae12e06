"""Operators on landed social posts: cleaning, projecting, locating, sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.hashing import h

# Sampling rate of the ingest throttle: one post in this many is kept.
THROTTLE_ONE_IN = 30


def once_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one row per id (redelivered posts are exact copies)."""
    return df.dropDuplicates([id_col])


def numeric_millis(col: Column) -> Column:
    """Epoch milliseconds held as text, or NULL when the text is not a whole number."""
    return F.when(col.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(col).try_cast("bigint"))


def utc_day(millis: Column) -> Column:
    """UTC date of epoch milliseconds held as text, or NULL when the text is not a whole number."""
    return F.date_from_unix_date(F.floor(numeric_millis(millis) / 86_400_000).try_cast("int"))


def bbox_ring(df_place: Column) -> Column:
    """Ring 0 of the place's bounding box, or NULL."""
    return F.get(df_place["bounding_box"]["coordinates"], 0)


def bbox_centroid(ring: Column) -> Column:
    """Midpoint of corners 0 and 2 of a ``[lon, lat]`` ring as ``struct<lat, lon>``.

    NULL when the ring has fewer than three corners.
    """
    c0, c2 = F.get(ring, 0), F.get(ring, 2)
    ok = F.coalesce(F.size(ring) >= 3, F.lit(False))
    lat = (F.get(c0, 1) + F.get(c2, 1)) / 2
    lon = (F.get(c0, 0) + F.get(c2, 0)) / 2
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def normalize_created_at(col: Column) -> Column:
    """Remove the first ``+0000 `` from the API's ``created_at`` text."""
    return F.regexp_replace(col, r"(?s)^(.*?)\+0000 ", "$1")


def drop_malformed(raw: DataFrame) -> DataFrame:
    """Keep posts that carry everything the ingest needs: text, user, language,
    numeric timestamp, place with a bounding box ring of at least 3 corners."""
    ring = bbox_ring(F.col("place"))
    return raw.where(
        F.col("text").isNotNull() & F.col("user").isNotNull() & F.col("lang").isNotNull()
        & numeric_millis(F.col("timestamp_ms")).isNotNull()
        & F.col("place").isNotNull() & F.col("place.bounding_box").isNotNull()
        & F.coalesce(F.size(ring) >= 3, F.lit(False)))


def filter_located(df: DataFrame, lang: str = "en") -> DataFrame:
    return df.where(F.col("place").isNotNull() & (F.col("lang") == lang))


def project_posts(raw: DataFrame) -> DataFrame:
    """Flatten a raw post into the enriched message layout (without sentiment)."""
    return raw.select(
        F.col("id").alias("post_id"),
        F.timestamp_millis(numeric_millis(F.col("timestamp_ms"))).alias("ts"),
        F.col("user.name").alias("username"),
        normalize_created_at(F.col("created_at")).alias("created_at"),
        bbox_centroid(bbox_ring(F.col("place"))).alias("geo_location"),
        F.col("place.full_name").alias("place"),
        F.col("text"))


def filter_bbox(df: DataFrame, west: float = -180.0, south: float = -90.0,
                east: float = 180.0, north: float = 90.0,
                loc_col: str = "geo_location") -> DataFrame:
    """Keep rows whose location lies inside the box (edges included)."""
    loc = F.col(loc_col)
    return df.where(loc["lon"].between(west, east) & loc["lat"].between(south, north))


def throttle(df: DataFrame, one_in: int = THROTTLE_ONE_IN, seed: int = 0,
             id_col: str = "post_id") -> DataFrame:
    """Keep a post when ``h(seed:id) mod one_in = 0`` -- a reproducible 1-in-n sample."""
    return df.where(h(F.lit(f"{seed}:"), F.col(id_col).cast("string")) % one_in == 0)


def filter_sentiment(df: DataFrame, keep=("Positive",), col: str = "sentiment") -> DataFrame:
    return df.where(F.col(col).isin(list(keep)))
