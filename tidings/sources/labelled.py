"""Labelled text files: one example per line, label first.

The landed ``corpus_lines`` table holds each line with its file name and
exact line number.  :func:`number_lines` produces the same layout straight
from text files, with exact numbers however the files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import strip_space

# Separator between label and text, per labelled file.
NEWS_SEP = "  "
POST_SEP = "    "
SEPARATORS = {
    "news_labelled": NEWS_SEP,
    "posts_by_index": POST_SEP,
    "posts_by_name": POST_SEP,
    "posts_predicted": POST_SEP,
}

REVIEW_FILES = {
    "train": ("reviews_train_text", "reviews_train_label"),
    "test": ("reviews_test_text", "reviews_test_label"),
}


def parse_labelled(lines: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Split each line on every occurrence of ``sep``: the first field is the
    label, the rest rejoined with one space is the text ('' without ``sep``)."""
    import re

    parts = F.split(F.col(line_col), re.escape(sep), -1)
    return (lines.withColumn("_parts", parts)
            .withColumn("label", F.col("_parts")[0])
            .withColumn("text", F.array_join(
                F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0))), " "))
            .drop("_parts"))


def read_labelled_text(corpus_lines: DataFrame, files: dict[str, str] | None = None) -> DataFrame:
    """``file, line_id, line_no, label, text`` for the labelled files, each with its separator."""
    files = files or SEPARATORS
    out = None
    for name, sep in files.items():
        part = parse_labelled(corpus_lines.where(F.col("file") == name), sep)
        out = part if out is None else out.unionByName(part)
    return out.select("file", "line_id", "line_no", "label", "text")


def align_lines(left: DataFrame, right: DataFrame, on: str = "line_no") -> DataFrame:
    """Pair line i of one file with line i of another (lines in only one file drop)."""
    return left.join(right, on, "inner")


def align_review_lines(corpus_lines: DataFrame) -> DataFrame:
    """``split, line_no, text, label`` for review texts paired with their labels.

    A label line, trimmed, must be ``0`` or ``1``; other pairs are dropped.
    """
    out = None
    for split, (text_file, label_file) in REVIEW_FILES.items():
        texts = corpus_lines.where(F.col("file") == text_file).select(
            "line_no", F.col("line").alias("text"))
        labels = corpus_lines.where(F.col("file") == label_file).select(
            "line_no", strip_space(F.col("line")).alias("raw"))
        labels = labels.where(F.col("raw").isin("0", "1")).select(
            "line_no", F.col("raw").cast("double").alias("label"))
        part = align_lines(texts, labels).select(F.lit(split).alias("split"), "line_no",
                                                 "text", "label")
        out = part if out is None else out.unionByName(part)
    return out


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file, line_no, line`` with exact 0-based line numbers.

    Each file split is numbered locally (rows keep their read order inside
    a split), then offset by the line counts of the earlier splits of the
    same file -- a small table of one row per split.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    local = raw.withColumn("_local", F.row_number().over(
        Window.partitionBy("file", "block").orderBy("_seq")) - 1)
    sizes = local.groupBy("file", "block").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy("file").orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return (local.join(offsets, ["file", "block"])
            .select("file", (F.col("_off") + F.col("_local")).alias("line_no"), "line"))


def read_corpus(spark: SparkSession, path: str, fmt: str = "csv",
                text_col: str = "text", label_col: str = "label") -> DataFrame:
    """A ``(text, label)`` corpus from CSV or TSV with a header, a JSON array of
    objects, or plain-text files whose parent folder names the label."""
    if fmt in ("csv", "tsv"):
        df = (spark.read.option("header", True).option("sep", "," if fmt == "csv" else "\t")
              .option("multiLine", True).option("escape", '"').csv(path))
        return df.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    if fmt == "json":
        df = spark.read.option("multiLine", True).json(path)
        return df.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    if fmt == "text":
        df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return df.select(F.col("value").alias("text"), folder.alias("label"))
    raise ValueError(f"unknown corpus format {fmt!r}")
