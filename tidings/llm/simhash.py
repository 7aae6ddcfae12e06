"""Near copies of documents: SimHash fingerprints compared at the anchors of a covering code.

Two fingerprints within two bits differ by at most one bit in one of their
32-bit halves.  For a half the anchors are the words of the perfect Hamming
code of length 31, with the last bit free: every half lies within one bit of
an anchor (the covering radius).  A fingerprint is at home at its nearest
anchor and is sent to every anchor within covering radius plus one, so it
meets each close fingerprint at that one's home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.common import connected_components, free_name, prepare_workers, saved
from tidings.llm.meeting import link_close
from tidings.sources.tables import read_table

SEED = 42
MAX_BITS = 2


def majority_bits(hashes: np.ndarray) -> int:
    """Bits that are set in over half of the 64-bit hashes; zero without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8),
                              axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of a whole text over its word shingles, repeats included."""
    words = text.encode().lower().split()
    if len(words) > shingle:
        parts = zip(*(words[i:] for i in range(shingle)))
        hashes = [xxh64_intdigest(p, SEED) for p in map(b" ".join, parts)]
    else:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    return majority_bits(np.array(hashes, np.uint64))


def _flips() -> np.ndarray:
    """Per syndrome the bit patterns that lead to the anchors within two bits, nearest first."""
    table = np.zeros((32, 17), np.uint32)
    free = np.uint32(1 << 31)
    bit = lambda position: np.uint32(1 << (position - 1))
    table[0, 1:] = free
    for s in range(1, 32):
        pairs = [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s]
        table[s] = [bit(s), bit(s) | free, *pairs]
    return table


FLIPS = _flips()


def anchors(half: np.ndarray) -> np.ndarray:
    """Anchors within two bits of each 32-bit value, one row each; the first is the nearest.

    A value that is itself an anchor has only two; the second is repeated.
    """
    syndrome = np.zeros(len(half), np.uint32)
    for position in range(1, 32):
        syndrome ^= ((half >> np.uint32(position - 1)) & np.uint32(1)) * np.uint32(position)
    return half[:, None] ^ FLIPS[syndrome]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its fingerprint ``value`` as a signed long."""
    prepare_workers(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py() or "", shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "value"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, value long")


def at_anchors(values: DataFrame) -> DataFrame:
    """Send each distinct ``value`` to its anchors: ``key``, ``value``, ``home``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                value = batch.column("value").slice(at, 8192).to_numpy()
                bits = value.view(np.uint64)
                for side in (0, 1):
                    found = anchors((bits >> np.uint64(32 * side)).astype(np.uint32))
                    keys = found.astype(np.int64) | (side << 32)
                    new = np.ones_like(found, bool)
                    new[:, 2:] = found[:, 2:] != found[:, 1:2]
                    home = np.zeros_like(new)
                    home[:, 0] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[new]), pa.array(np.repeat(value, new.sum(1))), pa.array(home[new])],
                        names=["key", "value", "home"])

    return values.mapInArrow(place, "key long, value long, home boolean")


def near_copy_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that can be reached.  Null,
    empty and blank texts share fingerprint zero and are linked like others.
    Repeated rows give repeated results; other columns are not read.
    """
    hashed = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(hashed.groupBy("value").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = link_close(at_anchors(distinct.select("value")), MAX_BITS)
    groups = connected_components(links)
    placed = (distinct.join(groups, distinct["value"] == groups["node"], "left")
              .select("value", "first", F.coalesce("component", "value").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = placed.join(lowest, "component").select("value", "component_id")
    return (hashed.join(labels, "value")
            .select("doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` count as one document.
    """
    kept_id = free_name(docs, "kept_id")
    kept = (near_copy_groups(docs).where("doc_id <=> component_id")
            .select(F.col("doc_id").alias(kept_id)).distinct())
    return docs.join(kept.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
