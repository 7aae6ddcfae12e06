"""Remove passages that already occurred earlier in the corpus.

A repeated window of 20 words shows up wherever it starts, so hashing every
position would move the whole corpus.  Positions that fall into a difference
cover modulo 13 are enough: for any two occurrences of a window some shift
below 13 takes both to cover positions, where the next eight words agree.
Only windows around such a shared anchor are then hashed in full, and all but
the first occurrence of a window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.common import prepare_workers, saved
from tidings.sources.tables import read_table

WINDOW = 20
PERIOD = 13
#: Every difference modulo 13 is one between two of these numbers.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Stands for a null doc_id, which sorts first.
NO_ID = -2**63

OCCURRENCES = "bucket int, known boolean, hash array<long>, id array<long>, pos array<int>"


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in words], np.uint64)


def run_hashes(words: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash for each run of ``length`` words, or for those at ``starts``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    mixed = np.zeros(n if starts is None else len(starts), np.uint64)
    for k in range(length):
        mixed = (mixed ^ (words[k:k + n] if starts is None else words[starts + k])) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def repeats(hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray, only_later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first occurrence of each hash, and of the occurrences that count as repeated.

    With ``only_later`` those are all but the first; otherwise all of a hash
    that occurs more than once.
    """
    order = np.lexsort((positions, ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    if only_later:
        again = ~new
        again[1:] &= (ids[order[1:]] != ids[order[:-1]]) | (positions[order[1:]] != positions[order[:-1]])
    else:
        again = ~new
        again[:-1] |= ~new[1:]
    return order[new], order[again]


def find_repeats(docs: DataFrame, occurrences, only_later: bool) -> DataFrame:
    """``id`` and ``pos`` of the repeated ones among the hashes that ``occurrences`` gives per row.

    Each task settles what repeats within its own batch and sends one witness
    per hash to the hash's bucket, so a passage found everywhere adds a row per
    batch there.  Buckets are as many as four times the shuffle partitions,
    which thus bound what one task holds.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows_by(key: np.ndarray, known: bool, chosen: np.ndarray, columns: tuple) -> Iterator[dict]:
        order = np.argsort(key, kind="stable")
        found, starts = np.unique(key[order], return_index=True)
        for bucket, part in zip(found.tolist(), np.split(chosen[order], starts[1:])):
            yield {"bucket": bucket, "known": known, "hash": None if known else columns[0][part],
                   "id": columns[1][part], "pos": columns[2][part]}

    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("hash", pa.list_(pa.int64())),
                        ("id", pa.list_(pa.int64())), ("pos", pa.list_(pa.int32()))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, p, h) for i, p, h in occurrences(batch) if len(h)]
            if not found:
                continue
            hashes = np.concatenate([h for _, _, h in found])
            positions = np.concatenate([p for _, p, _ in found]).astype(np.int32)
            ids = np.repeat(np.array([i for i, _, _ in found], np.int64), [len(h) for _, _, h in found])
            first, again = repeats(hashes, ids, positions, only_later)
            columns = (hashes, ids, positions)
            rows = [*rows_by((hashes[first].view(np.uint64) % np.uint64(buckets)).astype(np.int32), False, first, columns)]
            if len(again):
                rows += rows_by((ids[again] % buckets).astype(np.int32), True, again, columns)
            yield pa.RecordBatch.from_pylist(rows, schema)

    def settle(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        flat = lambda name, rows: rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        old, new = table.filter(pa.array(known)), table.filter(pa.array(~known))
        ids, positions = flat("id", new), flat("pos", new)
        _, again = repeats(flat("hash", new), ids, positions, only_later)
        return pa.table({"id": np.concatenate([flat("id", old), ids[again]]).astype(np.int64),
                         "pos": np.concatenate([flat("pos", old), positions[again]]).astype(np.int32)})

    return docs.mapInArrow(send, OCCURRENCES).groupBy("bucket").applyInArrow(settle, "id long, pos int")


def by_document(positions: DataFrame, name: str) -> DataFrame:
    return positions.groupBy("id").agg(F.collect_set("pos").alias(name)).hint("shuffle_hash")


def anchors_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per document: id, cover positions and the hashes of the anchors there."""
    for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
        words = (text.as_py() or "").encode().split()
        if len(words) >= WINDOW:
            places = np.arange(len(words) - ANCHOR + 1)
            places = places[np.isin(places % PERIOD, COVER)]
            yield doc, places, run_hashes(word_hashes(words), ANCHOR, places)


def windows_near(anchors: np.ndarray, n_words: int) -> np.ndarray:
    """Starts of the windows that hold one of the anchors whole."""
    marks = np.zeros(n_words + 1, np.int64)
    np.add.at(marks, np.maximum(anchors - (WINDOW - ANCHOR), 0), 1)
    np.add.at(marks, np.minimum(anchors + 1, n_words), -1)
    return np.flatnonzero(np.cumsum(marks)[:max(0, n_words - WINDOW + 1)] > 0)


def windows_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per document: id, starts of its windows with a shared anchor and their hashes."""
    for doc, text, anchors in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("anchors")):
        words = text.as_py().encode().split()
        starts = windows_near(anchors.values.to_numpy(), len(words))
        yield doc, starts, run_hashes(word_hashes(words), WINDOW, starts)



def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take every window of 20 words that occurred earlier out of the texts.

    Earlier means a smaller ``doc_id``, or a smaller start in the same
    document; windows are judged on the texts as given.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``: the kept words joined by single
    spaces.  Null and empty texts have no words.  A null ``doc_id`` comes
    first; rows that share a ``doc_id`` count as one document.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "text")
    shared = by_document(find_repeats(docs, anchors_of, only_later=False), "anchors")
    suspects = saved(docs.join(shared, "id", "left"), "suspects")
    later = by_document(find_repeats(suspects.where("anchors is not null"), windows_of, only_later=True), "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if starts.is_valid:
                    marks = np.zeros(len(words) + 1, np.int64)
                    np.add.at(marks, starts.values.to_numpy(), 1)
                    np.add.at(marks, starts.values.to_numpy() + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(marks)[:-1] == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "text"])

    clean = suspects.where("anchors is null").select("id", "text", F.lit(None).cast("array<int>").alias("starts"))
    judged = suspects.where("anchors is not null").select("id", "text").join(later, "id", "left")
    return (clean.unionByName(judged).mapInArrow(cut, "id long, n_words long, n_removed long, text string")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "text"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed per document, with a digest of the kept text."""
    return (drop_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
