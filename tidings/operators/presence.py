"""Word-presence features and the naive Bayes models built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import whitespace_tokens
from tidings.operators.ranking import top_k


def line_words(df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """Distinct lower-cased white-space words of each line."""
    return df.select(*keys, F.explode(F.array_distinct(whitespace_tokens(F.col(text_col))))
                     .alias("word"))


def presence_vocabulary(train: DataFrame, text_col: str = "text", top_n: int = 200,
                        min_freq: int = 1) -> DataFrame:
    """The ``top_n`` most frequent words (count above ``min_freq``), ties by word."""
    counts = (train.select(F.explode(whitespace_tokens(F.col(text_col))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") > min_freq))
    return top_k(counts, [], [F.col("n").desc(), F.col("word")], top_n).select("word", "rank")


def presence_rows(df: DataFrame, vocab: DataFrame, keys: list[str],
                  text_col: str = "text") -> DataFrame:
    """One row per line and vocabulary word present in it (broadcast: the vocabulary is top-n)."""
    return line_words(df, keys, text_col).join(F.broadcast(vocab.select("word")), "word")


def bernoulli_tables(present: DataFrame, lines: DataFrame, vocab: DataFrame, keys: list[str],
                     label_col: str = "label") -> DataFrame:
    """Per (word, label): lines of the label and lines of it containing the word."""
    per_label = lines.groupBy(label_col).agg(F.count("*").alias("n_label"))
    hits = (present.join(lines.select(*keys, label_col), keys)
            .groupBy("word", label_col).agg(F.count("*").alias("n_true")))
    labels = per_label.select(F.collect_list(F.struct(label_col, "n_label")).alias("l")).scalar()
    grid = vocab.select("word").withColumn("_l", F.explode(labels)).select(
        "word", F.col(f"_l.{label_col}").alias(label_col), F.col("_l.n_label").alias("n_label"))
    return (grid.join(hits, ["word", label_col], "left")
            .withColumn("n_true", F.coalesce("n_true", F.lit(0))))
