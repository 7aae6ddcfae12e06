"""Periodic runs in texts: stretches where the same words come again and again.

Every run with period q holds a Lyndon word of q words, under the usual order
of words or under the reversed one, and it is the longest Lyndon word that
starts at its place.  The first phase of Baier's suffix sorter groups suffixes
by just that word, so its groups give the Lyndon arrays under both orders
without a suffix array.  Each of those words is then extended to both sides as
far as words q apart agree.

Only stretches that are covered by repeated windows of a few words can hold a
run, so all other words are left out before.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidings.llm.common import prepare_workers, texts_of


class Run(NamedTuple):
    """A maximal stretch of words with its smallest period."""

    start: int
    length: int
    period: int


def lyndon_array(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; ``ranks`` are numbers from 0 without gaps.

    Suffixes start in one group per first element.  Groups are taken from the
    greatest down: the word of each member is appended to that of the nearest
    place before it whose group is smaller.  Within a group, places that took
    up more such words are greater and move to a group of their own above it.
    """
    top = max(ranks, default=-1)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    group, length = list(ranks), [1] * len(ranks)
    before = list(range(-1, len(ranks) - 1))
    current = top
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        for i in taken:
            group[i] = -1
        appended: dict[int, int] = {}
        for i in taken:
            j = before[i]
            while j >= 0 and group[j] < 0:
                j = before[j]
            while i != j and i >= 0:
                before[i], i = j, before[i]
            if j >= 0:
                appended[j] = appended.get(j, 0) + 1
        moved: dict[int, dict[int, list[int]]] = {}
        for j, times in appended.items():
            length[j] += times * length[taken[0]]
            moved.setdefault(group[j], {}).setdefault(times, []).append(j)
        for old, by_times in moved.items():
            upper = above[old]
            for _, places in sorted(by_times.items()):
                for j in places:
                    group[j] = len(members)
                above[old] = len(members)
                below.append(old)
                above.append(upper)
                old = len(members)
                members.append(places)
            below[upper] = old
        current = below[current]
    return length


class Agreement:
    """How far words a fixed distance apart agree, from any place on."""

    def __init__(self, ranks: Sequence[int]) -> None:
        self.size, self.packed = len(ranks), np.array(ranks, np.int32).tobytes()

    def after(self, i: int, j: int) -> int:
        """Number of equal words from the places ``i`` < ``j`` on."""
        return self._count(self.size - j, lambda at, n: self._cut(i + at, n) == self._cut(j + at, n))

    def before(self, i: int, j: int) -> int:
        """Number of equal words before the places ``i`` < ``j``."""
        return self._count(i, lambda at, n: self._cut(i - at - n, n) == self._cut(j - at - n, n))

    def _cut(self, start: int, n: int) -> bytes:
        return self.packed[4 * start:4 * (start + n)]

    @staticmethod
    def _count(most: int, equal: Callable[[int, int], bool]) -> int:
        """Steps double while they agree and halve after that."""
        found, step = 0, 1
        while found + step <= most and equal(found, step):
            found += step
            step *= 2
        while step:
            if found + step <= most and equal(found, step):
                found += step
            step //= 2
        return found


def runs_in(words: Sequence[Hashable], min_length: int, min_repeats: int) -> set[Run]:
    """All runs of ``words`` with at least ``min_length`` words and ``min_repeats`` (two or more) periods."""
    numbers: dict[Hashable, int] = {}
    ranks = [numbers.setdefault(word, len(numbers)) for word in words]
    agreement, found = Agreement(ranks), set()
    for order in (ranks, [len(numbers) - 1 - rank for rank in ranks]):
        reached: dict[int, int] = {}
        for i, period in enumerate(lyndon_array(order)):
            if min_repeats * period > len(words) or i + period <= reached.get(period, 0):
                continue
            start = i - agreement.before(i, i + period)
            end = reached[period] = i + period + agreement.after(i, i + period)
            if end - start >= max(min_length, min_repeats * period):
                found.add(Run(start, end - start, period))
    return found


def repeated_stretches(words: Sequence[Hashable], window: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch covered by windows of ``window`` words that occur more than once."""
    if len(words) <= window:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - window + 1, np.uint64)
    for n in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[n:n + len(windows)]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    steps[starts] += 1
    np.subtract.at(steps, starts + window, 1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False, append=False))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def find_runs(words: Sequence[Hashable], min_length: int = 6, min_repeats: int = 4) -> list[Run]:
    """All runs by start, then period.

    A window of the length used here fits into every such run again one period
    later or earlier, wherever it stands, so words that no repeated window
    covers are in no run.
    """
    window = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))
    return sorted(Run(start + run.start, run.length, run.period) for start, end in repeated_stretches(words, window)
                  if end - start >= min_length for run in runs_in(words[start:end], min_length, min_repeats))


def without_repeats(words: list[bytes], runs: Sequence[Run]) -> list[bytes]:
    """The words that are left when every run keeps its first period only."""
    kept = bytearray(b"\1") * len(words)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = bytes(run.length - run.period)
    return list(compress(words, kept)) if runs else words


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Periodic runs of every text of ``docs`` (``doc_id``, ``text``), and the texts without the repetitions.

    Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words from 0, and
    ``period``; by start, then period) and ``text``: the words that remain when
    each run keeps only its first period, joined by single spaces.  A run has at
    least ``min_length`` words and ``min_repeats`` periods, can't be extended,
    and its period is the smallest.  Words are separated by ASCII white space.
    Null and empty texts have no runs and an empty text; each row is judged on
    its own, repeated rows too, and other columns are not read.  Time grows
    with the length of a text even if it repeats a single word.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    prepare_workers(docs.sparkSession)
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in texts_of(batch):
                words = text.encode().split()
                runs = find_runs(words, min_length, min_repeats)
                found.append([run._asdict() for run in runs])
                texts.append(b" ".join(without_repeats(words, runs)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "text"])

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {id_kind}, runs array<struct<start: long, length: long, period: long>>, text string")
