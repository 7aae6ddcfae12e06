"""Mistake-driven perceptrons, trained per model key on executors.

The perceptron is sequential: every update depends on all earlier ones.
Spark therefore lines the examples up: one row per visit, partitioned by
``(model_key, shard)`` and sorted by *segment* (stream micro-batch), epoch,
hash key and tie-breakers.  A task runs through its rows in that order and
holds nothing but the current weights, so a model can learn from any number of
examples, and different models (the 19 topics, say) train in parallel.  Results
don't depend on partitioning.  Short segments, such as the intervals of a stream,
are sent with one row per example instead and visited in memory.

One model still learns on one core.  :func:`fit_mixed` spreads it over many by
iterative parameter mixing (McDonald, Hall and Mann, 2010): every shard runs
one epoch from the current mixed weights, the shard weights are averaged by
shard size, and the next epoch starts from there.

State per model: ``w, b`` and, for the averaged form, ``u, beta, c``.  A
mistake is ``y (w.x + b) <= 0``; then ``w += y x`` and ``b += y`` (and
``u += c y x``, ``beta += c y``); ``c`` grows by one per visited example and
each segment ends with ``w -= u / c``, ``b -= beta / c`` (history kept).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.hashing import DEFAULT_WIDTH, h
from tidings.operators.features import bucket_counts
from tidings.session import ship_package

MODEL_STATE = ("model_key string, w array<double>, b double, u_avg array<double>, "
               "beta_avg double, count_avg double")

TRAIN_OUTPUT = ("model_key string, shard int, segment bigint, w array<double>, b double, "
                "u_avg array<double>, beta_avg double, count_avg double, items bigint, "
                "mistakes bigint, errors_before bigint, errors_after bigint")


def epoch_keys(epochs: int, *parts_before_epoch, parts_after_epoch=()) -> Column:
    """``array(h(p1..pk || e || q1..qm) for e in 1..epochs)`` -- the visiting order keys."""
    return F.array(*[h(*parts_before_epoch, F.lit(str(e)), *parts_after_epoch)
                     for e in range(1, epochs + 1)])


def example_table(df: DataFrame, text_col: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add sparse features ``idx`` (buckets) and ``val`` (counts) of ``text_col``."""
    fc = bucket_counts(F.col(text_col), width)
    return (df.withColumn("_fc", fc)
            .withColumn("idx", F.transform("_fc", lambda x: x["bucket"]))
            .withColumn("val", F.transform("_fc", lambda x: x["count"].cast("double")))
            .drop("_fc"))


def zero_models(keys: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """A fresh model per key: all zeros, ``count_avg`` 1."""
    zeros = F.array_repeat(F.lit(0.0), width)
    return keys.select("model_key").distinct().select(
        "model_key", zeros.alias("w"), F.lit(0.0).alias("b"), zeros.alias("u_avg"),
        F.lit(0.0).alias("beta_avg"), F.lit(1.0).alias("count_avg"))


class Learner:
    """One model on its way through the visits of its segments."""

    def __init__(self, key: str, shard: int, averaged: bool, width: int):
        self.key, self.shard, self.averaged = key, shard, averaged
        self.w, self.b, self.u, self.beta, self.c = np.zeros(width), 0.0, np.zeros(width), 0.0, 1.0
        self.segment = None

    def start_from(self, state: np.ndarray) -> None:
        """Take over a stored model: ``b``, ``beta_avg`` and ``count_avg``, then ``w`` and ``u_avg``."""
        self.b, self.beta, self.c = state[:3].tolist()
        self.w, self.u = (part.copy() for part in np.split(state[3:], 2))

    def open(self, segment: int) -> None:
        self.segment, self.learning = segment, True
        self.items = self.mistakes = self.before = self.after = 0

    def score(self, idx: np.ndarray, val: np.ndarray) -> float:
        return self.w[idx] @ val + self.b

    def learn(self, idx: np.ndarray, val: np.ndarray, y: float) -> None:
        """Visit one example; its buckets are distinct, so fancy-index updates are exact."""
        if y * self.score(idx, val) <= 0:
            self.mistakes += 1
            self.w[idx] += y * val
            self.b += y
            if self.averaged:
                self.u[idx] += self.c * y * val
                self.beta += self.c * y
        self.c += self.averaged

    def wrong(self, idx: np.ndarray, val: np.ndarray, y: float) -> bool:
        return (1.0 if self.score(idx, val) > 0 else -1.0) != y

    def learn_segment(self, examples: list[tuple], order: np.ndarray, count_errors: bool) -> None:
        """Learn from all ``examples`` of the segment, once for each column of ``order``.

        After an epoch without a mistake the later ones can't make any either; only the average counts them.
        """
        self.items = len(examples)
        if count_errors:
            self.before = sum(self.wrong(*x) for x in examples)
        for left, epoch in zip(range(order.shape[1] - 1, -1, -1), order.T.tolist()):
            known = self.mistakes
            for i in epoch:
                self.learn(*examples[i])
            if self.mistakes == known:
                self.c += self.averaged * left * len(examples)
                break
        self.finish()
        if count_errors:
            self.after = sum(self.wrong(*x) for x in examples)

    def finish(self) -> None:
        """End the learning part of a segment."""
        if self.learning and self.averaged:
            self.w = self.w - self.u / self.c
            self.b -= self.beta / self.c
        self.learning = False

    def row(self) -> tuple:
        return (self.key, self.shard, self.segment, self.w.copy(), self.b, self.u.copy(), self.beta, self.c,
                self.items, self.mistakes, self.before, self.after)


def _run_visits(batches: Iterator[pa.RecordBatch], epochs: int, averaged: bool, width: int,
                emit_unchanged: bool) -> Iterator[pa.RecordBatch]:
    """States after each segment, from visits sorted by model, segment and phase."""
    learner = None

    def close(last: bool) -> Iterator[tuple]:
        if learner and learner.segment is not None:
            learner.finish()
            if last or emit_unchanged or averaged or learner.mistakes:
                yield learner.row()

    for batch in batches:
        done = []
        keys = batch.column("model_key").to_pylist()
        shards, phases, segments = (batch.column(c).to_pylist() for c in ("shard", "phase", "segment"))
        labels = batch.column("y").to_pylist()
        (first, idx), (at, val) = ((c.offsets.to_pylist(), c.values.to_numpy(zero_copy_only=False))
                                   for c in map(batch.column, ("idx", "val")))
        for n, (key, shard, phase, segment, y) in enumerate(zip(keys, shards, phases, segments, labels)):
            if learner is None or (learner.key, learner.shard) != (key, shard):
                done += close(True)
                learner = Learner(key, shard, averaged, width)
            if phase == START:
                learner.start_from(val[at[n]:at[n + 1]])
                continue
            if learner.segment != segment:
                done += close(False)
                learner.open(segment)
            x = idx[first[n]:first[n + 1]], val[at[n]:at[n + 1]]
            if 1 <= phase <= epochs:
                learner.items += phase == 1
                learner.learn(*x, y)
                continue
            if phase:
                learner.finish()
            wrong = learner.wrong(*x, y)
            learner.before += wrong and not phase
            learner.after += wrong and phase > 0
        yield _states(done)
    yield _states(list(close(True)))


def _run_segments(batches: Iterator[pa.RecordBatch], averaged: bool, width: int, emit_unchanged: bool,
                  count_errors: bool) -> Iterator[pa.RecordBatch]:
    """States after each segment, from examples sorted by model, segment and ties."""
    learner, examples, keys = None, [], []

    def close(last: bool) -> Iterator[tuple]:
        if examples:
            learner.learn_segment(examples, np.argsort(np.stack(keys), axis=0, kind="stable"), count_errors)
            examples.clear()
            keys.clear()
            if last or emit_unchanged or averaged or learner.mistakes:
                yield learner.row()

    for batch in batches:
        done = []
        names, shards, phases, segments, labels = (
            batch.column(c).to_pylist() for c in ("model_key", "shard", "phase", "segment", "y"))
        (first, idx), (at, val), (ordered, order) = (
            (c.offsets.to_pylist(), c.values.to_numpy(zero_copy_only=False)) for c in map(batch.column, ("idx", "val", "order_keys")))
        for n, (key, shard, phase, segment, y) in enumerate(zip(names, shards, phases, segments, labels)):
            if learner is None or (learner.key, learner.shard) != (key, shard):
                done += close(True)
                learner = Learner(key, shard, averaged, width)
            if phase == START:
                learner.start_from(val[at[n]:at[n + 1]])
                continue
            if learner.segment != segment:
                done += close(False)
                learner.open(segment)
            examples.append((idx[first[n]:first[n + 1]], val[at[n]:at[n + 1]], y))
            keys.append(order[ordered[n]:ordered[n + 1]])
        yield _states(done)
    yield _states(list(close(True)))


def _states(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(STATE_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STATE_SCHEMA)], schema=STATE_SCHEMA)


#: The phase of the row that brings a model's starting state, in ``val``.
START = -1

STATE_SCHEMA = pa.schema([
    ("model_key", pa.string()), ("shard", pa.int32()), ("segment", pa.int64()), ("w", pa.list_(pa.float64())),
    ("b", pa.float64()), ("u_avg", pa.list_(pa.float64())), ("beta_avg", pa.float64()), ("count_avg", pa.float64()),
    ("items", pa.int64()), ("mistakes", pa.int64()), ("errors_before", pa.int64()), ("errors_after", pa.int64())])


def train(examples: DataFrame, init: DataFrame, epochs: int, averaged: bool,
          width: int = DEFAULT_WIDTH, emit_unchanged: bool = True, count_errors: bool = True,
          short_segments: bool = False) -> DataFrame:
    """Train every ``(model_key, shard)`` through its segments in order.

    With ``emit_unchanged=False`` an online model's segments without a
    mistake (which leave it unchanged) are not emitted, except the last.
    ``count_errors=False`` saves the two extra passes that count the errors
    before and after each segment; they are zero then.
    ``short_segments`` sends every example once instead of once per visit.
    Use it if a task can hold a segment's examples, such as those of a few seconds.

    ``examples`` needs ``model_key, shard, segment, order_keys (array, one per
    epoch), ties (array), idx, val, y``; ``init`` one model row per key (keys
    without one start from zero).  Returns one row per model, shard and segment
    with the state after that segment and its error counts before and after.
    """
    ship_package(examples.sparkSession)
    visit = lambda phase, key: F.struct(F.lit(phase).alias("phase"), key.cast("bigint").alias("order_key"))
    visits = [visit(0, F.lit(0))] if short_segments else [
        *(visit(e + 1, F.get("order_keys", F.lit(e))) for e in range(epochs)),
        *([visit(0, F.lit(0)), visit(epochs + 1, F.lit(0))] if count_errors else [])]
    order_keys = F.slice("order_keys", 1, epochs if short_segments else 0).cast("array<bigint>")
    ex = examples.select("model_key", F.col("shard").cast("int"), F.col("segment").cast("bigint"),
                         F.explode(F.array(*visits)).alias("visit"), F.col("ties").cast("array<bigint>"),
                         F.col("idx").cast("array<int>"), F.col("val").cast("array<double>"), F.col("y").cast("double"),
                         order_keys.alias("order_keys"))
    ex = ex.select("model_key", "shard", "segment", "visit.*", "ties", "idx", "val", "y", "order_keys")
    # Fresh column ids: the starting models must not share lineage with ``ex``.
    shards = examples.select(F.col("model_key").alias("_mk"), F.col("shard").cast("int").alias("_sh")).distinct()
    # Starting states use the features' columns.  Spark takes time with the square of a batch's rows
    # to hand a column of null arrays to Python, so there is none.
    models = init.select(F.col("model_key").alias("_k"), F.concat(F.array("b", "beta_avg", "count_avg"), "w", "u_avg").alias("val"))
    start = shards.join(models, shards["_mk"] == models["_k"]).select(
        F.col("_mk").alias("model_key"), F.col("_sh").alias("shard"), F.lit(START).alias("phase"),
        F.array().cast("array<int>").alias("idx"), "val", F.array().cast("array<bigint>").alias("order_keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if short_segments:
            return _run_segments(batches, averaged, width, emit_unchanged, count_errors)
        return _run_visits(batches, epochs, averaged, width, emit_unchanged)

    order = ["model_key", "shard", "segment", "phase", "order_key", "ties"]
    return (ex.unionByName(start, allowMissingColumns=True)
            .repartition("model_key", "shard").sortWithinPartitions(*order)
            .select("model_key", "shard", "segment", "phase", "idx", "val", "y", *(["order_keys"] if short_segments else []))
            .mapInArrow(run, TRAIN_OUTPUT))


def final_state(trained: DataFrame) -> DataFrame:
    """The state after the last segment of every model key (single shard)."""
    return (trained.groupBy("model_key")
            .agg(F.max_by(F.struct("w", "b", "u_avg", "beta_avg", "count_avg", "mistakes"),
                          "segment").alias("s"))
            .select("model_key", "s.*"))


def mix_shards(trained: DataFrame) -> DataFrame:
    """Average shard weights per model key, weighted by shard size."""
    pos = trained.select("model_key", "items", "b",
                         F.posexplode("w").alias("j", "wj"))
    mixed_w = (pos.groupBy("model_key", "j")
               .agg((F.sum(F.col("wj") * F.col("items")) / F.sum("items")).alias("wj"))
               .groupBy("model_key")
               .agg(F.array_sort(F.collect_list(F.struct("j", "wj"))).alias("ws")))
    mixed_b = trained.groupBy("model_key").agg(
        (F.sum(F.col("b") * F.col("items")) / F.sum("items")).alias("b"),
        F.sum("mistakes").alias("mistakes"))
    zeros = F.transform("ws", lambda x: F.lit(0.0))
    return (mixed_w.join(mixed_b, "model_key")
            .select("model_key", F.transform("ws", lambda x: x["wj"]).alias("w"), "b",
                    zeros.alias("u_avg"), F.lit(0.0).alias("beta_avg"),
                    F.lit(1.0).alias("count_avg"), "mistakes"))


def fit_mixed(examples: DataFrame, init: DataFrame, epochs: int, shards: int,
              order_parts, tie_cols: list[str], id_col: str, seed: int = 0,
              width: int = DEFAULT_WIDTH) -> DataFrame:
    """Iterative parameter mixing over ``shards`` hash shards, one epoch per round.

    ``order_parts(e)`` gives the hash parts of epoch ``e``'s visiting order.
    The mixed model is checkpointed after every round to cut lineage.
    """
    from pyspark import StorageLevel

    from tidings.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(examples.sparkSession)
    base = (examples
            .withColumn("shard", (h(F.lit(f"{seed}:shard:"), F.col(id_col).cast("string"))
                                  % shards).cast("int"))
            .withColumn("segment", F.lit(0).cast("bigint"))
            .withColumn("ties", F.array(*[F.col(c).cast("bigint") for c in tie_cols]))
            .persist(StorageLevel.MEMORY_AND_DISK))
    model = init
    for e in range(1, epochs + 1):
        ex = base.withColumn("order_keys", F.array(h(*order_parts(e))))
        trained = train(ex, model, 1, False, width, count_errors=False)
        model = mix_shards(trained).checkpoint(eager=True)
    base.unpersist()
    return model


def perceptron_step(models: DataFrame, examples: DataFrame, order_col: str) -> DataFrame:
    """One mistake-driven update per model from its first example by ``order_col``.

    ``models``: ``model_key, w, b``; ``examples``: ``model_key, idx, val, y``.
    The update is JVM-side: the first example is picked with ``min_by``, the
    score is a fold over its sparse features, and a mistake adds ``y x`` to
    ``w`` with ``transform`` and ``y`` to ``b``.  Models without an example
    are returned unchanged.
    """
    first = examples.groupBy("model_key").agg(
        F.min_by(F.struct("idx", "val", "y"), order_col).alias("e"))
    joined = models.join(first, "model_key", "left")
    e = F.col("e")
    score = F.aggregate(F.arrays_zip(e["idx"], e["val"]), F.col("b"),
                        lambda acc, z: acc + F.col("w")[z["idx"]] * z["val"])
    mistake = F.coalesce(e["y"] * score <= 0, F.lit(False))
    y = e["y"].cast("double")
    def add(x, j):
        at = F.array_position(e["idx"], j).cast("int")
        return x + F.when(at > 0, y * F.element_at(e["val"], at)).otherwise(0.0)

    # The mistake flag is fixed first, so that no output column sees an updated w.
    staged = joined.withColumn("_mistake", mistake)
    flag = F.col("_mistake")
    return staged.select(
        "model_key", F.when(flag, F.transform("w", add)).otherwise(F.col("w")).alias("w"),
        F.when(flag, F.col("b") + y).otherwise(F.col("b")).alias("b"),
        flag.alias("mistake"))
