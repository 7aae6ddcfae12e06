"""Saving and loading perceptron models, with or without their averaging history.

Models are rows ``model_key, w, b, u_avg, beta_avg, count_avg`` (plus
``version`` and ``featurizer`` in the model table).  Parquet keeps the table
layout; the JSON layout writes one object per model, as other tools read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_JSON = ("model_key string, version bigint, featurizer string, w array<double>, b double, "
              "u_avg array<double>, beta_avg double, count_avg double")


def save_models(models: DataFrame, path: str, history: bool = True, fmt: str = "parquet") -> None:
    """Write models; without ``history`` only ``w`` and ``b`` are kept."""
    cols = [c for c in ("model_key", "version", "featurizer", "w", "b") if c in models.columns]
    if history:
        cols += ["u_avg", "beta_avg", "count_avg"]
    models.select(*cols).write.mode("errorifexists").format(fmt).save(path)


def load_models(spark: SparkSession, path: str, history: bool = True,
                fmt: str = "parquet") -> DataFrame:
    """Read models; without ``history`` (or when it was not saved) the averaging
    state restarts: ``u_avg`` zeros, ``beta_avg`` 0, ``count_avg`` 1."""
    df = (spark.read.schema(MODEL_JSON).json(path) if fmt == "json"
          else spark.read.parquet(path))
    zeros = F.array_repeat(F.lit(0.0), F.size("w"))
    if history and "u_avg" in df.columns:
        # A JSON file saved without history reads its averaging fields as NULL.
        return (df.withColumn("u_avg", F.coalesce("u_avg", zeros))
                .withColumn("beta_avg", F.coalesce("beta_avg", F.lit(0.0)))
                .withColumn("count_avg", F.coalesce("count_avg", F.lit(1.0))))
    return (df.drop("u_avg", "beta_avg", "count_avg").withColumn("u_avg", zeros)
            .withColumn("beta_avg", F.lit(0.0)).withColumn("count_avg", F.lit(1.0)))
