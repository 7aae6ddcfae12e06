"""Hashed term features.

Texts are lower-cased, split on white space and each token is hashed to one
of ``width`` buckets with :func:`tidings.functions.hashing.bucket`.  The
in-row form (an array of buckets per text) feeds scoring without a shuffle;
the long form ``(id, bucket, count)`` is the sparse feature table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.hashing import DEFAULT_WIDTH, bucket
from tidings.functions.text import whitespace_tokens


def token_buckets(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Array with the bucket of every token of ``text`` (repeats kept)."""
    return F.transform(whitespace_tokens(text), lambda t: bucket(t, width))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share common subexpressions inside higher-order
    functions, so a column used inside a lambda is otherwise recomputed for
    every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def run_lengths(sorted_values: Column) -> Column:
    """``array<struct<value, count>>`` of the runs of equal values in a sorted array.

    Linear in the array length: run starts are found with one pass, and
    each run's length is the distance to the next start.
    """
    def runs(b):
        n = F.size(b)

        def starts_of(st):
            return F.transform(st, lambda s, j: F.struct(
                F.element_at(b, s).alias("value"),
                (F.coalesce(F.try_element_at(st, j + 2), n + 1) - s).cast("int").alias("count")))

        starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: (i == 1) | (F.element_at(b, i) != F.element_at(b, i - 1)))
        return F.when(n > 0, _bind(starts, starts_of)).otherwise(
            F.array().cast("array<struct<value:int,count:int>>"))

    return _bind(sorted_values, runs)


def bucket_counts(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Sparse term counts of ``text``: ``array<struct<bucket:int, count:int>>`` sorted by bucket."""
    return F.transform(run_lengths(F.array_sort(token_buckets(text, width))),
                       lambda r: F.struct(r["value"].alias("bucket"), r["count"].alias("count")))


def hashed_tf(df: DataFrame, text_col: str, keys: list[str],
              width: int = DEFAULT_WIDTH) -> DataFrame:
    """Long-form term counts: one row per key and bucket with ``count``.

    Counting happens inside each row (no shuffle): a row's tokens are bucketed,
    sorted and run-length counted, then exploded.
    """
    return (df.select(*keys, F.explode(bucket_counts(F.col(text_col), width)).alias("f"))
            .select(*keys, F.col("f.bucket").alias("bucket"),
                    F.col("f.count").cast("bigint").alias("count")))


def with_ml_features(df: DataFrame, text_col: str, out_col: str = "features",
                     width: int = DEFAULT_WIDTH, binary: bool = False) -> DataFrame:
    """Add an MLlib sparse vector of hashed term counts (index = bucket).

    The vector is built JVM-side by a count vectorizer whose fixed vocabulary
    is the bucket numbers ``0 .. width-1``, so index ``i`` is bucket ``i``.
    """
    from pyspark.ml.feature import CountVectorizerModel

    tmp = f"_{out_col}_buckets"
    staged = df.withColumn(tmp, F.transform(token_buckets(F.col(text_col), width),
                                            lambda k: k.cast("string")))
    cv = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(width)], inputCol=tmp, outputCol=out_col, binary=binary)
    return cv.transform(staged).drop(tmp)
