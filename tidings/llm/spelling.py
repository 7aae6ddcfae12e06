"""Spelling variants: words of a corpus that are one inserted, deleted or replaced letter apart.

Every beginning of a word is a node of a trie and every ending a node of the
trie of reversed words.  Leaving out the letter at one position turns a word
into a pair of node numbers, and two words that differ only there have the same
pair; a shorter word has that pair without leaving anything out.  So integer
pairs find all neighbours exactly, and a pair can't have more words than the
alphabet has letters, plus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.common import lower_ascii, prepare_workers, saved, texts_of

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: So many letters say which task numbers a word's nodes.
START = 4
#: So many different words are counted before a task passes them on.
COUNTED = 500_000


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters that occur often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in texts_of(batch):
                counts.update(LETTERS.findall(text))
            if len(counts) > COUNTED:
                yield as_batch(counts)
                counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        found = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([lower_ascii(word) for word, _ in found], pa.string()),
                                           pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class TrieNumbers:
    """Numbers the trie nodes of words that arrive in order.

    The first letters are part of a node's number, so tasks that hold different
    beginnings never give out the same one.
    """

    def __init__(self) -> None:
        self.word, self.nodes, self.used = b"", [], 0

    def path(self, word: str) -> list[int]:
        """The nodes of all beginnings of ``word``, from the empty one to the whole word."""
        letters = word.encode("latin-1")
        start = letters[:START]
        if not self.nodes or start != self.word[:START]:
            self.nodes = [-int.from_bytes(b"\1" + start[:n]) for n in range(len(start) + 1)]
            self.used = 0
        common = len(start)
        most = min(len(letters), len(self.word))
        while common < most and len(self.nodes) > common + 1 and letters[common] == self.word[common]:
            common += 1
        del self.nodes[common + 1:]
        for _ in range(common, len(letters)):
            self.used += 1
            if self.used >> 31:
                raise OverflowError(f"too many words begin with {start.decode('latin-1')}")
            self.nodes.append(int.from_bytes(start) << 31 | self.used)
        self.word = letters
        return self.nodes


def with_trie_nodes(words: DataFrame, name: str, backwards: bool = False) -> DataFrame:
    """Add the array ``name``: the trie nodes of all beginnings, or with ``backwards`` of all endings, from the empty one on."""
    columns = words.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TrieNumbers()
        for batch in batches:
            nodes = [list(trie.path(word.as_py())) for word in batch.column("key")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(nodes, pa.list_(pa.int64()))],
                                             names=[*columns, name])

    key = F.reverse("word") if backwards else F.col("word")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return (words.withColumn("key", key).repartition(F.substring("key", 1, START)).sortWithinPartitions("key")
            .mapInArrow(number, f"{fields}, {name} array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """For every row of ``words`` (``word``, ``n``): ``n_near`` and ``best``, the most frequent near word (``less``: its count, negative; ``word``)."""
    nodes = with_trie_nodes(with_trie_nodes(words, "begins"), "ends", backwards=True)
    length = F.length("word")
    gaps = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("begins", i).alias("begin"), F.get("ends", length - i).alias("end"), F.lit(True).alias("whole"), F.lit(True).alias("first")))
    # In a row of equal letters it makes no difference which one is left out, so only the first one meets shorter words.
    skips = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.get("begins", i).alias("begin"), F.get("ends", length - i - 1).alias("end"), F.lit(False).alias("whole"),
        ((i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))).alias("first")))
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "first")
    met = (nodes.select("word", "n", F.explode(F.concat(gaps, skips)).alias("pair")).select("word", "n", "pair.*")
           .withColumn("members", F.collect_list(member).over(Window.partitionBy("begin", "end"))).where("size(members) > 1"))
    near = F.filter("members", lambda m: (m["word"] != F.col("word")) & F.when(
        m["whole"] == F.col("whole"), ~m["whole"]).otherwise(m["first"] & F.col("first")))
    found = met.select("word", "n", near.alias("near")).select(
        "word", "n", F.size("near").cast("long").alias("n_near"),
        F.array_min(F.transform("near", lambda m: F.struct(m["less"].alias("less"), m["word"].alias("word")))).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return found.unionByName(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``): the last form that is reached.

    Each round doubles the way that is followed.  Forms are always more frequent, so there are no circles.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "forms")
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Near words of every word in the texts of ``docs``, and the form that each probably stands for.

    A word is a run of Latin letters up to U+00FF, with A-Z in lower case; words
    of fewer than ``min_length`` letters or ``min_count`` occurrences are left
    out.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``:
    ``form`` is the most frequent near word (the smallest of equals), if it is
    at least ``times`` as frequent as the word itself; ``root`` follows the
    forms to the last one and is the word itself where it has none.  Null and
    empty texts have no words, repeated rows count again, and no other column
    is read.  Without any word the result is empty.
    """
    if times < 2:
        raise ValueError("a form has to be at least twice as frequent")
    prepare_workers(docs.sparkSession)
    words = saved(count_words(docs, min_length, min_count), "words")
    is_form = -F.col("best.less") >= times * F.col("n")
    near = saved(near_words(words).select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                          F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
