"""Find benchmark items inside documents: MinHash containment search, then an exact check.

Items are put into classes by size.  For each class a document is cut into
overlapping windows of about the class's length, so that an item it contains
makes up a good part of one window and shares a MinHash value with it almost
surely, however long the document is.  Documents with a shared value become
candidates, and exact shingle containment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.common import free_name, prepare_workers, saved
from tidings.sources.tables import read_table

SHINGLE = 5
MIN_CONTAINMENT = 0.8
#: An item of at least half its class's length, 80% of it present, shares at
#: least a quarter of its shingles with some window; 32 values miss that once in 10,000.
HASHES = 32
#: Bits of each filter that travels to the documents; its size never changes.
FILTER_BITS = 24

_MIX = (np.random.default_rng(1).integers(1, 2**63, HASHES, np.uint64) << np.uint64(1)) | np.uint64(1)


def shingle_hashes(text: str) -> tuple[list[bytes], np.ndarray]:
    """The lower-cased words of a text and a hash for each run of ``SHINGLE`` of them."""
    words = text.lower().encode().split()
    if len(words) < SHINGLE:
        return words, np.zeros(0, np.uint64)
    hashes = np.array([xxh64_intdigest(w) for w in words], np.uint64)
    n = len(words) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return words, mixed


def size_class(shingles: int) -> int:
    """Exponent of the smallest power of two, 8 at least, that holds so many shingles."""
    return max(3, (shingles - 1).bit_length())


def tagged(minima: np.ndarray, level: int) -> np.ndarray:
    """Make MinHash values of different hash functions and classes distinct."""
    tags = np.arange(HASHES, dtype=np.uint64)[:, None] + np.uint64(HASHES * level)
    return ((minima ^ (tags * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)).view(np.int64)


def item_signature(hashes: np.ndarray) -> np.ndarray:
    return tagged((hashes[None, :] * _MIX[:, None]).min(1, keepdims=True), size_class(len(hashes)))[:, 0]


def window_signatures(hashes: np.ndarray, levels: list[int]) -> Iterator[np.ndarray]:
    """MinHash values of a document's windows for each class: three half-lengths long, a half-length apart."""
    mixed = hashes[None, :] * _MIX[:, None]
    minima, level = np.minimum.reduceat(mixed, np.arange(0, len(hashes), 4), axis=1), 3
    while True:
        if level in levels:
            windows = minima.copy()
            for ahead in (1, 2):
                if minima.shape[1] > ahead:
                    np.minimum(windows[:, :-ahead], minima[:, ahead:], out=windows[:, :-ahead])
            yield tagged(windows, level).ravel()
        if level >= levels[-1]:
            return
        minima, level = np.minimum.reduceat(minima, np.arange(0, minima.shape[1], 2), axis=1), level + 1


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bit map that has the lower bits of every ``value`` set; its size is fixed."""
    words = (values.select(F.col("value").bitwiseAND((1 << FILTER_BITS) - 1).alias("at"))
             .groupBy(F.shiftright("at", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 31 as int))")).alias("bits"))
             .collect())
    found = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for word, bits in words:
        found[word] = bits
    return found


def passes(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & np.int64((1 << FILTER_BITS) - 1)
    return (found[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def find_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents contain which benchmark items.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``
    and ``containment``, the share of the item's distinct five-word shingles
    found in the document, for pairs with at least ``MIN_CONTAINMENT``.  Case is ignored.
    Items of fewer than five words have no shingle and match nothing; null and
    empty texts on either side neither.  Repeated rows give one result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id"), batch.column("text")):
                words, hashes = shingle_hashes(text.as_py() or "")
                if len(hashes):
                    parts = {int(h): b" ".join(words[i:i + SHINGLE]).decode()
                             for i, h in enumerate(hashes.view(np.int64))}
                    distinct = np.array(list(parts), np.int64).view(np.uint64)
                    rows.append({"item_id": item.as_py(), "level": size_class(len(distinct)), "size": len(parts),
                                 "signature": item_signature(distinct).tolist(), "hashes": list(parts),
                                 "shingles": list(parts.values())})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", batch.column("item_id").type), ("level", pa.int32()), ("size", pa.int32()),
                ("signature", pa.list_(pa.int64())), ("hashes", pa.list_(pa.int64())), ("shingles", pa.list_(pa.string()))]))

    item_kind = items.schema["item_id"].dataType.simpleString()
    described = saved(items.select("item_id", "text").distinct().mapInArrow(
        describe, f"item_id {item_kind}, level int, size int, signature array<long>, hashes array<long>, "
                  "shingles array<string>"), "items")
    levels = sorted(r.level for r in described.select("level").distinct().collect())
    shared = spark.sparkContext.broadcast((
        bit_filter(described.select(F.explode("signature").alias("value"))),
        bit_filter(described.select(F.explode("hashes").alias("value")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, known = shared.value
        for batch in batches:
            owners, hits, parts = [], [], []
            for row, text in enumerate(batch.column("text")):
                words, hashes = shingle_hashes(text.as_py() or "") if levels else ([], ())
                if not len(hashes):
                    continue
                at = np.flatnonzero(passes(known, hashes.view(np.int64)))
                if not len(at):
                    continue
                found = [v[passes(signatures, v)] for v in window_signatures(hashes, levels)]
                found = np.unique(np.concatenate(found))
                if len(found):
                    owners.append(row)
                    hits.append(found.tolist())
                    parts.append(list({b" ".join(words[i:i + SHINGLE]).decode() for i in at.tolist()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int32())), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(parts, pa.list_(pa.string()))], names=["doc_id", "signature", "shingles"])

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    found = saved(docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_kind}, signature array<long>, shingles array<string>"), "candidates")
    candidates = (found.select("doc_id", F.explode("signature").alias("value"))
                  .join(described.select("item_id", F.explode("signature").alias("value")), "value")
                  .select(F.col("doc_id").alias("d"), F.col("item_id").alias("i")).distinct())
    common = (found.select("doc_id", F.explode("shingles").alias("shingle"))
              .join(described.select("item_id", "size", F.explode("shingles").alias("shingle")), "shingle")
              .groupBy("doc_id", "item_id", "size").agg(F.countDistinct("shingle").alias("n")))
    return (common.join(candidates, F.expr("doc_id <=> d and item_id <=> i"), "left_semi")
            .withColumn("containment", F.col("n") / F.col("size")).where(F.col("containment") >= MIN_CONTAINMENT)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found_id = free_name(docs, "found_id")
    found = find_contaminated(docs, items).select(F.col("doc_id").alias(found_id)).distinct()
    return docs.join(found.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(found_id)), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
