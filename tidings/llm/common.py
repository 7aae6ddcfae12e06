"""What the corpus operators share: words, reliable intermediate tables, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import scratch_path, ship_package

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    pieces = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.size(F.filter(pieces, lambda w: w != "")).cast("long")


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and leave every other character as it is."""
    return text.translate(_LOWER) if not text.isascii() else text.lower()


_LOWER = {c: c + 32 for c in range(65, 91)}


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts_of(batch: pa.RecordBatch, name: str = "text") -> Iterator[str]:
    """The texts of an Arrow batch one by one; null reads as empty."""
    for value in batch.column(name):
        yield value.as_py() or ""


#: With this setting Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, so the shuffle
    files behind the table are deleted at once and don't add up over the steps.
    Very large rows need a limit of ``rows_a_file``, as a reader holds thousands of a file's rows at once.
    """
    return saved_for_now(df, name, rows_a_file)[0]


def saved_for_now(df: DataFrame, name: str, rows_a_file: int = 0) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`saved`, with a function that deletes the table's files once no later step reads them."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.options(compression="zstd", maxRecordsPerFile=rows_a_file).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def prepare_workers(spark: SparkSession) -> None:
    ship_package(spark)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``component`` for every linked node but the smallest of each
    component, which is its own label.
    Each round sends every node's neighbours to the smallest of them (large
    star, then small star), so long chains shrink in logarithmically many
    rounds and no neighbour list is ever gathered.  A hub only adds rows to
    aggregates and to joins that Spark may split.
    """
    pairs = saved(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    spark = links.sparkSession
    if pairs.isEmpty():
        kind = links.schema["a"].dataType
        return spark.createDataFrame([], f"node {kind.simpleString()}, component {kind.simpleString()}")
    before = _fingerprint(pairs)
    for _ in range(max_rounds):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = saved(large.join(small_low, "a")
                      .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"),
                                                         F.col("low").alias("b")))).alias("p"))
                      .select("p.*").where("a <> b").distinct(), "links")
        after = _fingerprint(pairs)
        if after == before:
            return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _fingerprint(pairs: DataFrame) -> tuple:
    """Count and order-free checksum that tell whether a round changed anything."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
