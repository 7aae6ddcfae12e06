"""Quality rules: a conditional random field tells content lines from boilerplate.

Every line of a document is one step of a linear chain with two states.  The
chain is fitted on labelled documents, Viterbi decoding labels the lines of
every other one, and the share of words in content lines decides whether a
document stays.  Documents that fail the plain word rules go in any case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import prepare_workers, saved
from tidings.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
FEATURES = 10
CONTENT, BOILERPLATE = 0, 1


def split_words(text: str) -> list[str]:
    """Runs of characters other than ASCII white space."""
    return [w.decode() for w in text.encode().split()]


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word counts of the lines that hold a word, and how many repeat an earlier line."""
    rows, sizes, seen, repeats = [], [], set(), 0
    for line in text.split("\n"):
        words = split_words(line)
        if not words:
            continue
        n, repeated = len(words), line in seen
        repeats += repeated
        seen.add(line)
        chars = sum(map(len, words))
        rows.append((
            1.0,
            min(1.0, 4 * sum(map(line.count, SYMBOLS)) / chars),
            sum(map(str.isupper, words)) / n,
            min(1.0, 4 * line.count("!") / chars),
            sum(not w[-1].isalnum() for w in words) / n,
            sum(any(map(str.isdigit, w)) for w in words) / n,
            1 - len(set(words)) / n,
            float(repeated),
            min(1.0, np.log1p(n) / 6),
            float(n < 4),
        ))
        sizes.append(n)
    return (np.array(rows, np.float64).reshape(-1, FEATURES), np.array(sizes, np.int64), repeats)


def repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


@dataclass(frozen=True)
class LineModel:
    """Weights of the chain: one emission column per state and a transition table."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable state sequence (Viterbi); ties go to content."""
        if not len(features):
            return np.zeros(0, np.int64)
        scores = (features @ self.emission).tolist()
        (cc, cb), (bc, bb) = self.transition.tolist()
        content, boiler = scores[0]
        back = []
        for to_content, to_boiler in scores[1:]:
            from_c, from_b = content + cb < boiler + bb, content + cc < boiler + bc
            back.append((from_b, from_c))
            content, boiler = (max(content + cc, boiler + bc) + to_content,
                               max(content + cb, boiler + bb) + to_boiler)
        state = int(boiler > content)
        path = [state]
        for step in reversed(back):
            state = int(step[state])
            path.append(state)
        return np.array(path[::-1], np.int64)


#: About so many lines are worked on at a time.
CHUNK_LINES = 50_000


@dataclass(frozen=True)
class Chunk:
    """Lines of some documents without padding: all first lines, then all second ones, and so on.

    Documents are ordered by length, so the ``alive[t]`` that have a line ``t`` come first.
    """

    features: np.ndarray
    good: np.ndarray
    alive: np.ndarray


def pack(documents: list[tuple[np.ndarray, int]]) -> Chunk:
    """Lay out the line features of documents, each with its quality."""
    documents = sorted(documents, key=lambda d: -len(d[0]))
    sizes = np.array([len(x) for x, _ in documents])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((owner, place))
    good = np.array([q for _, q in documents], bool)
    return Chunk(np.concatenate([x for x, _ in documents])[order], good[owner][order], np.bincount(place))


def pack_rows(rows: Iterable[tuple[int, bytes]]) -> Iterator[Chunk]:
    """Chunks of about ``CHUNK_LINES`` lines; a longer document has its own."""
    documents, lines = [], 0
    for quality, features in rows:
        x = np.frombuffer(features, np.float32).reshape(-1, FEATURES)
        if documents and lines + len(x) > CHUNK_LINES:
            yield pack(documents)
            documents, lines = [], 0
        documents.append((x, quality))
        lines += len(x)
    if documents:
        yield pack(documents)


def chain_slope(chunk: Chunk, weights: np.ndarray, lean: np.ndarray | None, middle: float) -> np.ndarray:
    """Gradient of the conditional log-likelihood of a chunk's labels.

    Lines of good documents are content.  Those of bad ones are boilerplate, with
    ``lean`` only where their features lean that way by more than ``middle``.
    """
    x, alive = chunk.features.astype(np.float64), chunk.alive
    y = np.where(chunk.good, CONTENT, BOILERPLATE if lean is None else (x @ lean > middle).astype(np.int64))
    ends = np.cumsum(alive)
    emission, transition = weights[:FEATURES], weights[FEATURES:]
    scores = x @ emission
    forward = scores.copy()
    for t in range(1, len(alive)):
        n, at = alive[t], ends[t - 1]
        before = forward[at - alive[t - 1]:at - alive[t - 1] + n]
        joint = before[:, :, None] + transition
        forward[at:at + n] += np.logaddexp(joint[:, 0], joint[:, 1])
    backward = np.zeros_like(scores)
    for t in range(len(alive) - 1, 0, -1):
        n, at = alive[t], ends[t - 1]
        ahead = transition + (scores[at:at + n] + backward[at:at + n])[:, None, :]
        backward[at - alive[t - 1]:at - alive[t - 1] + n] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
    marginal = forward + backward
    marginal = np.exp(marginal - np.logaddexp(marginal[:, :1], marginal[:, 1:]))
    slope = np.zeros_like(weights)
    slope[:FEATURES] = x.T @ (np.eye(2)[y] - marginal)
    here = np.arange(alive[0], len(x))
    before = here - np.repeat(alive[:-1], alive[1:])
    pair = forward[before][:, :, None] + transition + (scores[here] + backward[here])[:, None, :]
    pair = np.exp(pair - np.logaddexp.reduce(pair, (1, 2))[:, None, None])
    slope[FEATURES:] = np.bincount(2 * y[before] + y[here], minlength=4).reshape(2, 2) - pair.sum(0)
    return slope


def fit_chain(chunks: RDD, total: int, lean: np.ndarray | None = None, middle: float = 0.0, steps: int = 150,
              penalty: float = 1.0) -> LineModel:
    """Maximise the penalised conditional likelihood by Adam over all ``total`` lines at once.

    Tasks add up the gradient of their documents; only sums of the weights' size reach the driver.
    """
    weights = np.zeros((FEATURES + 2, 2))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = chunks.map(lambda chunk, now=weights: chain_slope(chunk, now, lean, middle)).reduce(np.add)
        slope = (slope - penalty * weights) / total
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**step)) / (
            np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights[:FEATURES], weights[FEATURES:])


def fit_line_model(docs: DataFrame, labels: DataFrame, labelled_rows: int = 3000) -> LineModel | None:
    """Fit the chain on at most ``labelled_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); the rows are
    taken in hash order of ``doc_id``.  Lines of good documents count as
    content.  A bad document may hold good lines, so its lines are labelled by
    a first model's emission scores and the chain is fitted anew.  Returns
    None when the labelled documents don't show both kinds.
    """
    prepare_workers(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py() or "")[0].astype(np.float32).tobytes()
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found, pa.binary())],
                                             names=["quality", "features"])

    rows = saved(docs.select("doc_id", "text").join(chosen, "doc_id")
                 .select(F.col("quality").cast("int").alias("quality"), "text")
                 .mapInArrow(features, "quality int, features binary").where("length(features) > 0")
                 .orderBy(F.xxhash64("features"), "quality"), "line-features")

    def means(rows: Iterator[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        """Per quality: the sum of the documents' mean features, their number and their lines."""
        sums = np.zeros((2, FEATURES + 2))
        for quality, found in rows:
            x = np.frombuffer(found, np.float32).reshape(-1, FEATURES)
            sums[quality] += [*x.mean(0, dtype=np.float64), 1, len(x)]
        yield sums

    if rows.isEmpty():
        return None
    sums = rows.rdd.mapPartitions(means).reduce(np.add)
    if not sums[:, FEATURES].all():
        return None
    total = int(sums[:, -1].sum())
    chunks = rows.rdd.mapPartitions(pack_rows).persist(StorageLevel.MEMORY_AND_DISK)
    first = fit_chain(chunks, total)
    lean = first.emission[:, BOILERPLATE] - first.emission[:, CONTENT]
    middle = float(np.mean(sums[:, :FEATURES] @ lean / sums[:, FEATURES]))
    model = fit_chain(chunks, total, lean, middle)
    chunks.unpersist()
    return model


def judge_text(text: str, model: LineModel | None, min_words: int, max_repeated_percent: int,
               min_content: float) -> tuple:
    """Word statistics, content share and verdict of one text."""
    words = split_words(text)
    features, sizes, repeats = line_features(text)
    repeated = repeated_words(words)
    failed = len(words) < min_words or 100 * repeated > max_repeated_percent * len(words)
    content = sizes.sum() if model is None else sizes[model.decode(features) == CONTENT].sum()
    share = float(content / len(words)) if words else 0.0
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeats, repeated,
            failed, share, not failed and share >= min_content)


REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def quality_report(docs: DataFrame, model: LineModel | None, min_words: int = 50,
                   max_repeated_percent: int = 50, min_content: float = 0.5) -> DataFrame:
    """One row of word statistics and the verdict ``kept`` per document.

    Null and empty texts have no words and fail.  Repeated rows are judged
    alike.  Without a model every line counts as content.  Only ``doc_id`` and
    ``text`` are read.
    """
    prepare_workers(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge_text(t.as_py() or "", model, min_words, max_repeated_percent, min_content)
                    for t in batch.column("text")]
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [
                pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                names=["doc_id", *(c.split()[0] for c in REPORT.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {REPORT}")


def keep_quality(docs: DataFrame, model: LineModel | None, min_words: int = 50,
                 max_repeated_percent: int = 50, min_content: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, without a shuffle."""
    prepare_workers(docs.sparkSession)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(
                [judge_text(t.as_py() or "", model, min_words, max_repeated_percent, min_content)[-1]
                 for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of all documents under a chain fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality_report(docs, fit_line_model(docs, read_table(spark, data_dir, "labels")))
