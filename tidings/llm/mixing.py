"""Mix sources to target weights by a low-discrepancy schedule.

The training stream is a row of slots.  Multiples of the golden ratio, modulo
one, spread evenly over the unit interval; laid on the cumulative target
shares they give each slot a source, so every stretch of the stream holds the
sources in their proportions.  A source's slots are ranked and each takes the
next of equally long blocks from the source's shuffled documents, starting
over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import free_name, saved, word_count
from tidings.sources.tables import read_table

GOLDEN = 0.6180339887498949
CELLS = 1024
CHUNK = 65536


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words per source and how many of them the mix should take.

    Sources in code-point order (null last) carry ``weights`` in turn and
    share the words of all documents.  A source stops at ``max_repeats`` times
    its words; what it can't take goes to the others by weight.  One row per
    source, so the single ordered window here is small.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("level",
                    (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")),
                                      F.when(F.col("open"), F.col("cap") / F.col("weight"))).over(everything))
        .select("source", "source_size",
                F.least(F.col("cap").cast("double"),
                        F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def running_total(rows: DataFrame, size: str, order: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over earlier rows of the same source.

    ``order`` is a hash; its upper bits cut a source into many chunks whose
    sums are added up first, so no task sees a whole source.
    """
    rows = rows.withColumn("chunk", F.shiftright(order, 48))
    sums = rows.groupBy("source", "chunk").agg(F.sum(size).alias("before"))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                       F.coalesce(F.sum("before").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source", "chunk").orderBy(order, "doc_id", size)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
            .withColumn("start", F.col("before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("s", "c", "chunk", "before"))


def slot_schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """Columns ``slot``, ``source`` and ``rank`` (the slot's number within its source)."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("target").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    upto = F.sum("target").over(order) / total
    shares = (targets.where("target > 0")
              .select("source", (upto - F.col("target") / total).alias("low"), upto.alias("high"),
                      F.row_number().over(Window.orderBy(F.col("source").desc_nulls_first())).alias("last"))
              .withColumn("high", F.when(F.col("last") == 1, 2.0).otherwise(F.col("high")))
              .withColumn("cell", F.explode(F.sequence(
                  F.floor(F.col("low") * CELLS),
                  F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") + 1) * F.lit(GOLDEN) % 1)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    placed = (points.join(shares, "cell").where("point >= low and point < high")
              .select("slot", "source", F.floor(F.col("slot") / CHUNK).alias("chunk")))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy("source", "chunk").agg(F.count("*").alias("n"))
              .select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("source", "chunk").orderBy("slot")
    return (placed.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
            .select("slot", "source", (F.col("before") + F.row_number().over(inside) - 1).alias("rank")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 512) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns two tables.  The first has a row per document: ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target`` and its
    ``start`` among the source's shuffled words.  The second is the stream:
    ``slot``, ``doc_id``, ``from_word`` and ``to_word`` of each piece.  A
    source's blocks have about ``block_words`` words and add up to its target;
    ``slot`` is null for a source too small to be given one.
    Null texts have size zero and, like empty ones, are never taken; a null
    source is a source.  Repeated rows are separate documents.  Runs over the
    same rows give the same plan.
    """
    spark = docs.sparkSession
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = saved(source_targets(sized, weights, max_repeats), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    schedule = saved(slot_schedule(spark, targets, -(-total // block_words)), "schedule")
    used = schedule.groupBy("source").agg(F.count("*").alias("n"))
    plan = (targets.alias("t").join(used.alias("u"), F.expr("t.source <=> u.source"), "left")
            .select(F.col("t.source").alias("s"), "source_size", "target",
                    (F.col("target") / F.greatest(F.col("n"), F.lit(1))).alias("block")))
    placed = (running_total(sized.withColumn("order", F.xxhash64("doc_id")), "size", "order")
              .join(plan, F.col("source").eqNullSafe(F.col("s"))))
    takes = F.floor(F.col("target")).cast("long")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    pieces = (
        placed.where("size > 0").withColumn("round", rounds)
        .withColumn("low", F.col("round") * F.col("source_size") + F.col("start"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), takes)).where("low < high")
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("low") / F.col("block")),
                                                 F.floor((F.col("high") - 1) / F.col("block")))))
        .withColumn("first", F.greatest("low", F.ceil(F.col("rank") * F.col("block"))))
        .withColumn("end", F.least("high", F.ceil((F.col("rank") + 1) * F.col("block"))))
        .where("first < end")
        .select(F.col("source").alias("s"), F.col("rank").alias("r"), "doc_id",
                (F.col("first") - F.col("low")).alias("from_word"), (F.col("end") - F.col("low")).alias("to_word")))
    stream = (pieces.join(schedule, F.col("s").eqNullSafe(F.col("source")) & (F.col("r") == F.col("rank")), "left")
              .select("slot", "doc_id", "from_word", "to_word"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "start"), stream


def keep_mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes words of, with all their columns.

    ``taken`` is the number of words, repeats counted, and ``first_slot`` the
    document's first place in the stream; where ``docs`` has such a column, the
    new one's name gets an underscore.  Rows that share a ``doc_id`` count
    as one document here.
    """
    mixed_id, words, slot = (free_name(docs, name) for name in ("mixed_id", "taken", "first_slot"))
    taken = (mix_sources(docs)[1].groupBy(F.col("doc_id").alias(mixed_id))
             .agg(F.sum(F.expr("to_word - from_word")).alias(words), F.min("slot").alias(slot)).hint("shuffle_hash"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(mixed_id))).drop(mixed_id)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the 5:2:1 mix of all sources takes."""
    documents, stream = mix_sources(read_table(spark, data_dir, "documents"))
    taken = stream.groupBy(F.col("doc_id").alias("id")).agg(F.sum(F.expr("to_word - from_word")).alias("taken"))
    return (documents.join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))
