"""Exact token counts per document without moving a single pre-token.

Byte-level BPE encodes each pre-token on its own, so a text's token count is
the sum of its pre-tokens' lengths.  Those lengths come from two tiers inside
the map task: a broadcast table of the pre-tokens that are frequent enough to
own a vocabulary entry (its size is bounded by the vocabulary), then a bounded
cache per Python worker that encodes each unseen pre-token once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidings.llm.common import prepare_workers
from tidings.sources.tables import read_table

#: The split pattern of byte-level BPE vocabularies.
PRETOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Characters outside these ranges may be letters to one Unicode version and
#: symbols to another; texts that hold one are encoded whole by the tokenizer.
UNSETTLED = regex.compile(
    r"[^\u0000-ԯ‐-‧‰-⁞₠-€ぁ-ゖァ-ヺ"
    r"㐀-䶵一-龥가-힣]")

CACHE_ENTRIES = 500_000
LONGEST_CACHED = 64


class PretokenLengths(dict):
    """Token count per pre-token; an absent one is encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pretoken: str) -> int:
        n = len(self.tokenizer.encode(pretoken, add_special_tokens=False).ids)
        if len(pretoken) <= LONGEST_CACHED:
            if len(self) >= len(self.frequent) + CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[pretoken] = n
        return n


class TokenCounter:
    """Counts the tokens of whole texts, special strings included."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths = PretokenLengths(self.tokenizer, frequent)
        names = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def count(self, text: str) -> int:
        if UNSETTLED.search(text) or self.special and self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.lengths.__getitem__, PRETOKEN.findall(text)))


def frequent_pretokens(definition: str) -> dict[str, int]:
    """Lengths of the pre-tokens that have a vocabulary entry of their own."""
    tokenizer = Tokenizer.from_str(definition)
    texts = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    whole = [t for t in texts if "�" not in t and not UNSETTLED.search(t)
             and PRETOKEN.findall(t) == [t]]
    return {t: len(e.ids)
            for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row, repeated rows
    included.  A null or empty text has no bytes and no tokens.  Other columns
    of ``docs`` are not read.  The tokenizer file must describe byte-level BPE
    without a normalizer; anything else raises ``ValueError``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    parsed = json.loads(definition)
    split = parsed["pre_tokenizer"] or {}
    if (parsed["model"]["type"], split.get("type")) != ("BPE", "ByteLevel") or parsed["normalizer"] \
            or split.get("add_prefix_space") or not split.get("use_regex", True) \
            or any(t["normalized"] or t["single_word"] for t in parsed["added_tokens"]):
        raise ValueError(f"{tokenizer_file} is not plain byte-level BPE")
    shared = spark.sparkContext.broadcast((definition, frequent_pretokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(*shared.value)
        counter = _COUNTERS[key]
        for batch in batches:
            texts = batch.column("text")
            tokens = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
