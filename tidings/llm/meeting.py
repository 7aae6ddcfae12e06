"""Bring fingerprints with a common key together and link the close ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import saved

#: A key with more members than this is compared in parts.
BLOCK = 4096


def split_large_groups(members: DataFrame, by: str = "value", block: int = BLOCK) -> DataFrame:
    """Add ``part`` so that no part of a ``key`` holds more than about two blocks of members.

    A large key's members are dealt into blocks by the column ``by``, and
    every two blocks share a part, so any two members still meet.
    """
    large = saved(members.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1"), "large-groups")
    if large.isEmpty():
        return members.withColumn("part", F.lit(0).cast("long"))
    own = F.pmod(F.xxhash64(by), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    return (members.join(large, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
            .withColumn("part", F.least("own", "other") * F.coalesce("blocks", F.lit(1)) + F.greatest("own", "other"))
            .drop("blocks", "own", "other"))


def spanning_links(values: np.ndarray, starts: np.ndarray, max_bits: int,
                   accept: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by pairs within ``max_bits``, without listing all pairs.

    ``starts`` are the positions whose neighbours are looked up; ``accept``
    may reject a pair of positions and is asked once for each.  At most ``len(values) - 1`` links result.
    """
    group = np.arange(len(values))
    links = []
    left = np.ones(len(values), bool)
    for i in starts.tolist():
        near = np.flatnonzero((np.bitwise_count(values ^ values[i]) <= max_bits) & (group != group[i]) & left)
        left[i] = False
        for j in near.tolist():
            if group[i] != group[j] and (accept is None or accept(i, j)):
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def link_close(members: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between values of a key that differ in at most ``max_bits`` bits.

    ``members`` has ``key``, ``value`` (long) and ``home``; each pair with at
    least one home member is compared.  Members stream by in key order.  Those
    of a key with more than ``block`` are handed on and compared in parts, so
    a task never holds more than a block of one key.
    """
    names = ["a", "b", "key", "home"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        large = None
        for batch in _then_none(batches):
            if batch is not None:
                new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "value", "home")]
                kept = [np.concatenate(x) for x in zip(kept, new)]
            keys, values, home = kept
            if not len(keys):
                continue
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts = np.concatenate([[0], edges]).astype(np.int64)
            ends = np.concatenate([edges, [len(keys)]]).astype(np.int64)
            rest = len(keys) if batch is None else starts[-1]
            left, right, later = [], [], [np.zeros(0, np.int64)]
            meets = (ends - starts > 1) | (large is not None and keys[starts] == large)
            for a, b in zip(*(x[meets].tolist() for x in (starts, ends))):
                if b - a > block or keys[a] == large:
                    large = keys[a]
                    later.append(np.arange(a, b))
                    rest = max(rest, b)
                elif b <= rest:
                    for i, j in spanning_links(values[a:b], np.flatnonzero(home[a:b]), max_bits):
                        left.append(values[a + i])
                        right.append(values[a + j])
            if large is not None and len(keys) and keys[-1] == large and rest < len(keys):
                later.append(np.arange(rest, len(keys)))
                rest = len(keys)
            handed = np.concatenate(later)
            n = len(left)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*left, *values[handed]], pa.int64()),
                 pa.array([*right, *values[handed]], pa.int64()),
                 pa.array([*[None] * n, *keys[handed].tolist()], pa.int64()),
                 pa.array([*[None] * n, *home[handed].tolist()], pa.bool_())], names=names)
            kept = [x[rest:] for x in kept]

    found = saved(members.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(compare, "a long, b long, key long, home boolean"), "close")
    links, handed = found.where("key is null").select("a", "b"), found.where("key is not null")
    if handed.isEmpty():
        return links
    return links.unionByName(_link_in_parts(handed.select("key", F.col("a").alias("value"), "home"), max_bits, block))


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The non-empty batches, then None as the end mark."""
    yield from (b for b in batches if b.num_rows)
    yield None


def _link_in_parts(members: DataFrame, max_bits: int, block: int) -> DataFrame:
    groups = (split_large_groups(members, block=block).groupBy("key", "part")
              .agg(F.collect_set(F.struct("value", "home")).alias("members"))
              .select(F.col("members.value").alias("value"), F.col("members.home").alias("home")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for values, home in zip(batch.column("value"), batch.column("home")):
                values, home = values.values.to_numpy(), home.values.to_numpy(zero_copy_only=False)
                for i, j in spanning_links(values, np.flatnonzero(home), max_bits):
                    left.append(values[i])
                    right.append(values[j])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")
