"""Label handling: taxonomy encoding, one-vs-rest expansion, splits, balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.hashing import h, unit_draw

OTHERS = "Others"
OTHERS_INDEX = -1
# Upper bound on taxonomy size shipped to every row.
MAX_TAXONOMY = 10_000


def taxonomy_array(taxonomy: DataFrame) -> Column:
    """The taxonomy as one ordered ``array<struct<idx, category>>`` value."""
    return taxonomy.select(
        F.when(F.count("*") <= MAX_TAXONOMY,
               F.array_sort(F.collect_list(F.struct("idx", "category"))))
        .otherwise(F.raise_error(F.lit("taxonomy too large")))).scalar()


def encode_labels(df: DataFrame, taxonomy: DataFrame, label_col: str = "label",
                  out_col: str = "label_index") -> DataFrame:
    """Topic name to index (``Others`` is -1); whole integers pass through; others drop."""
    names = F.broadcast(taxonomy.select(F.col("category").alias(label_col),
                                        F.col("idx").alias("_idx")))
    joined = df.join(names, label_col, "left")
    numeric = F.when(F.col(label_col).rlike(r"^-?[0-9]+$"),
                     F.col(label_col).try_cast("int"))
    code = F.coalesce(F.col("_idx"),
                      F.when(F.col(label_col) == OTHERS, F.lit(OTHERS_INDEX)), numeric)
    return joined.withColumn(out_col, code).drop("_idx").where(F.col(out_col).isNotNull())


def decode_labels(df: DataFrame, taxonomy: DataFrame, index_col: str,
                  out_col: str) -> DataFrame:
    """Index to topic name; -1 is ``Others``; unknown indexes give NULL."""
    names = F.broadcast(taxonomy.select(F.col("idx").alias(index_col),
                                        F.col("category").alias("_name")))
    return (df.join(names, index_col, "left")
            .withColumn(out_col, F.when(F.col(index_col) == OTHERS_INDEX, F.lit(OTHERS))
                        .otherwise(F.col("_name")))
            .drop("_name"))


def signed_label(col: Column) -> Column:
    """0 and -1 give -1, 1 gives +1, anything else 0."""
    return F.when(col.isin(0, -1), -1).when(col == 1, 1).otherwise(0)


def one_vs_rest(df: DataFrame, taxonomy: DataFrame, index_col: str = "label_index") -> DataFrame:
    """One row per input row and topic with ``y`` = +1 for its own topic, else -1."""
    tax = taxonomy_array(taxonomy)
    return (df.withColumn("_t", F.explode(tax))
            .withColumn("category", F.col("_t.category"))
            .withColumn("y", F.when(F.col(index_col) == F.col("_t.idx"), 1).otherwise(-1))
            .drop("_t"))


def split_dataset(df: DataFrame, id_col: str = "line_id", seed: int = 1,
                  train_percent: int = 80, chunks: int = 4) -> DataFrame:
    """Reproducible train/test split by hash, with nested training chunks.

    A row is ``train`` when ``h(seed:id) mod 100 < train_percent``; train rows
    get ``chunk = h(seed:chunk:id) mod chunks``.
    """
    ident = F.col(id_col).cast("string")
    is_train = h(F.lit(f"{seed}:"), ident) % 100 < train_percent
    return (df.withColumn("split", F.when(is_train, "train").otherwise("test"))
            .withColumn("chunk", F.when(is_train, (h(F.lit(f"{seed}:chunk:"), ident)
                                                   % chunks).cast("int"))))


def balance_classes(labelled: DataFrame, taxonomy: DataFrame, seed: int = 1,
                    label_col: str = "label", id_col: str = "line_id") -> DataFrame:
    """Per topic: all its lines with y=+1, and other lines with y=-1 sampled at
    rate ``min(1, pos / (n - pos))`` by ``h(seed:topic:id) / 2^32``."""
    known = labelled.join(F.broadcast(taxonomy.select(F.col("category").alias(label_col))),
                          label_col, "left_semi")
    # One row per topic: a table bounded by the taxonomy.
    pos = known.groupBy(label_col).agg(F.count("*").alias("pos"))
    rates = (pos.withColumn("n", F.sum("pos").over(Window.partitionBy()))
             .select(F.col(label_col).alias("category"),
                     F.least(F.lit(1.0), F.try_divide(F.col("pos"), F.col("n") - F.col("pos")))
                     .alias("rate")))
    rate_arr = rates.select(F.collect_list(F.struct("category", "rate"))).scalar()
    expanded = known.withColumn("_c", F.explode(rate_arr))
    cat = F.col("_c.category")
    draw = unit_draw(F.lit(f"{seed}:"), cat, F.lit(":"), F.col(id_col).cast("string"))
    keep = (F.col(label_col) == cat) | (draw < F.coalesce(F.col("_c.rate"), F.lit(1.0)))
    return (expanded.where(keep)
            .select(cat.alias("category"), *[c for c in labelled.columns],
                    F.when(F.col(label_col) == cat, 1).otherwise(-1).alias("y")))
