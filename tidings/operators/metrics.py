"""Evaluation over result tables: accuracy, confusion counts, reports.

Every metric is a single aggregation pass (partial aggregates per task,
merged after the shuffle), so it scales with the rows and never gathers
them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.labels import taxonomy_array


def accuracy(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """``lines, matches, accuracy`` (NULL accuracy without lines)."""
    return df.agg(F.count("*").alias("lines"),
                  F.count_if(F.col(truth) == F.col(prediction)).alias("matches")).select(
        "lines", "matches", F.try_divide(F.col("matches"), F.col("lines")).alias("accuracy"))


def error_rate(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction differs from the truth."""
    return df.agg(F.avg(F.when(F.col(truth) != F.col(prediction), 1.0).otherwise(0.0))
                  .alias("error_rate"))


def binary_confusion(df: DataFrame, truth: str, prediction: str,
                     by: list[str] | None = None) -> DataFrame:
    """``tp, tn, fp, fn, error_rate`` of 0/1 predictions, optionally per group."""
    t, p = F.col(truth), F.col(prediction)
    aggs = [F.count_if((t == 1) & (p == 1)).alias("tp"),
            F.count_if((t == 0) & (p == 0)).alias("tn"),
            F.count_if((t == 0) & (p == 1)).alias("fp"),
            F.count_if((t == 1) & (p == 0)).alias("fn")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return out.withColumn("error_rate", F.try_divide(F.col("fp") + F.col("fn"), total))


def per_class_confusion(df: DataFrame, taxonomy: DataFrame, index_col: str,
                        topics_col: str) -> DataFrame:
    """One-vs-rest counts per taxonomy topic from true indexes and predicted topic arrays."""
    tax = taxonomy_array(taxonomy)
    ex = df.select(index_col, topics_col, F.explode(tax).alias("c"))
    actual = F.col(index_col) == F.col("c.idx")
    pred = F.array_contains(F.col(topics_col), F.col("c.category"))
    out = ex.groupBy(F.col("c.category").alias("category")).agg(
        F.count_if(actual & pred).alias("tp"), F.count_if(~actual & ~pred).alias("tn"),
        F.count_if(~actual & pred).alias("fp"), F.count_if(actual & ~pred).alias("fn"),
        F.count("*").alias("_n"))
    return out.select("category", "tp", "tn", "fp", "fn",
                      ((F.col("fp") + F.col("fn")) / F.col("_n")).alias("error_rate"))


def confusion_matrix(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    return df.groupBy(F.col(truth).alias("truth"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("n"))


def classification_report(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Per label of truth or prediction: tp, fp, fn, precision, recall and F (alpha 0.5)."""
    t, p = F.col(truth), F.col(prediction)
    tagged = df.select(F.explode(F.array(
        F.struct(t.alias("label"), (t == p).alias("hit"), F.lit("truth").alias("side")),
        F.struct(p.alias("label"), (t == p).alias("hit"), F.lit("pred").alias("side")))).alias("x"))
    counts = tagged.groupBy(F.col("x.label").alias("label")).agg(
        F.count_if((F.col("x.side") == "truth") & F.col("x.hit")).alias("tp"),
        F.count_if((F.col("x.side") == "pred") & ~F.col("x.hit")).alias("fp"),
        F.count_if((F.col("x.side") == "truth") & ~F.col("x.hit")).alias("fn"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", prec).withColumn("recall", rec)
    f = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
         .when((F.col("precision") == 0) | (F.col("recall") == 0), F.lit(0.0))
         .otherwise(1.0 / (0.5 / F.col("precision") + 0.5 / F.col("recall"))))
    return out.withColumn("f", f.cast("double")).where(F.col("label").isNotNull())


def side_by_side(df: DataFrame, key: str, source_col: str, value_col: str,
                 sources: list[str], text_col: str | None = None) -> DataFrame:
    """One row per key with one column per source (conditional aggregation pivot)."""
    aggs = [F.first(F.when(F.col(source_col) == s, F.col(value_col)), ignorenulls=True).alias(s)
            for s in sources]
    if text_col:
        aggs.append(F.first(F.when(F.col(source_col) == sources[0], F.col(text_col)),
                            ignorenulls=True).alias(text_col))
    return df.groupBy(key).agg(*aggs)
