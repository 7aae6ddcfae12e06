"""Corpus-scale text statistics over token tables.

Sequences (n-grams, contexts) are built inside each document's row with
array functions, so they never cross a document boundary and need no
window shuffle; counting is then an ordinary partial-plus-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ngrams(tokens: Column, n: int, sep: str = " ") -> Column:
    """All n-grams of a token array joined by ``sep`` (empty when shorter than n)."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                    lambda i: F.array_join(F.slice(tokens, i + 1, n), sep))
    ).otherwise(F.array().cast("array<string>"))


def ngram_arrays(tokens: Column, n: int) -> Column:
    """All n-grams of a token array as arrays."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                    lambda i: F.slice(tokens, i + 1, n))
    ).otherwise(F.array().cast("array<array<string>>"))


def contexts(tokens: Column, start: str = "*START*", end: str = "*END*") -> Column:
    """``array<struct<token, prev, next>>`` with edge markers."""
    n = F.size(tokens)
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        tokens[i].alias("token"),
        F.when(i > 0, tokens[i - 1]).otherwise(F.lit(start)).alias("prev"),
        F.when(i < n - 1, tokens[i + 1]).otherwise(F.lit(end)).alias("next")))
    ).otherwise(F.array().cast("array<struct<token:string,prev:string,next:string>>"))


def count_tokens(df: DataFrame, tokens_col: str, by: list[str] | None = None,
                 name: str = "token") -> DataFrame:
    by = by or []
    return (df.select(*by, F.explode(tokens_col).alias(name))
            .groupBy(*by, name).agg(F.count("*").alias("count")))


def bigram_association(tokens_df: DataFrame, tokens_col: str = "tokens",
                       min_freq: int = 1, window: int = 2) -> DataFrame:
    """Association measures of every word pair seen within ``window`` tokens.

    Pair counts are taken over windows (``window = 2`` is adjacent words)
    and, as in the windowed contingency table, divided by ``window - 1``;
    ``min_freq`` filters pairs after the marginals are taken.  Columns:
    ``w1, w2, count`` and ``raw_freq, student_t, chi_sq, phi_sq, pmi,
    likelihood_ratio, poisson_stirling, jaccard, dice``.
    """
    toks = F.col(tokens_col)
    n = F.size(toks)
    offsets = list(range(1, window))

    def pair_at(d):
        return lambda i: F.struct(F.element_at(toks, i).alias("w1"),
                                  F.element_at(toks, i + d).alias("w2"))

    pairs = tokens_df.select(F.explode(F.flatten(F.array(*[
        F.when(n > d, F.transform(F.sequence(F.lit(1), F.greatest(n - d, F.lit(1))),
                                  pair_at(d)))
        .otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))
        for d in offsets]))).alias("p")).select("p.*")
    words = tokens_df.select(F.explode(toks).alias("w")).groupBy("w").agg(
        F.count("*").alias("nw"))
    total = tokens_df.select(F.sum(n)).scalar()
    counts = pairs.groupBy("w1", "w2").agg((F.count("*") / (window - 1)).alias("n_ii"))
    scored = (counts.where(F.col("n_ii") * (window - 1) >= min_freq)
              .join(words.select(F.col("w").alias("w1"), F.col("nw").alias("n_ix")), "w1")
              .join(words.select(F.col("w").alias("w2"), F.col("nw").alias("n_xi")), "w2")
              .withColumn("N", total))
    n_ii, n_ix, n_xi, n_xx = F.col("n_ii"), F.col("n_ix"), F.col("n_xi"), F.col("N")
    n_io, n_oi = n_ix - n_ii, n_xi - n_ii
    n_oo = n_xx - n_ii - n_io - n_oi
    e_ii = n_ix * n_xi / n_xx
    cells = [(n_ii, n_ix * n_xi), (n_io, n_ix * (n_xx - n_xi)), (n_oi, (n_xx - n_ix) * n_xi),
             (n_oo, (n_xx - n_ix) * (n_xx - n_xi))]
    lr = sum(F.when(o > 0, o * F.log(o * n_xx / e)).otherwise(0.0) for o, e in cells) * 2
    phi = ((n_ii * n_oo - n_io * n_oi) ** 2
           / ((n_ii + n_io) * (n_ii + n_oi) * (n_io + n_oo) * (n_oi + n_oo)))
    return scored.select(
        "w1", "w2", F.col("n_ii").alias("count"),
        (n_ii / n_xx).alias("raw_freq"),
        ((n_ii - e_ii) / F.sqrt(n_ii + F.lit(1e-20))).alias("student_t"),
        (n_xx * phi).alias("chi_sq"), phi.alias("phi_sq"),
        F.log2(n_ii * n_xx / (n_ix * n_xi)).alias("pmi"),
        lr.alias("likelihood_ratio"),
        (n_ii * (F.log2(n_ii / e_ii) - 1)).alias("poisson_stirling"),
        (n_ii / (n_ii + n_io + n_oi)).alias("jaccard"),
        (2 * n_ii / (n_ix + n_xi)).alias("dice"))


def padded(tokens: Column, n: int, left: str | None = "<s>",
           right: str | None = "</s>") -> Column:
    """Tokens with ``n - 1`` pad symbols on either side (None leaves a side unpadded)."""
    parts = []
    if left is not None and n > 1:
        parts.append(F.array_repeat(F.lit(left), n - 1))
    parts.append(tokens)
    if right is not None and n > 1:
        parts.append(F.array_repeat(F.lit(right), n - 1))
    return F.concat(*parts) if len(parts) > 1 else tokens


def skipgrams(tokens: Column, n: int, k: int, sep: str = " ") -> Column:
    """All n-grams with at most ``k`` skipped tokens in total, joined by ``sep``.

    Each n-gram starts at a token and picks its other ``n - 1`` tokens from
    the next ``n - 1 + k`` positions, in order.
    """
    from itertools import combinations

    shapes = [c for c in combinations(range(1, n + k), n - 1)]
    size = F.size(tokens)

    def at_start(i):
        grams = [F.when(i + max(c, default=0) <= size, F.array_join(F.array(
            F.element_at(tokens, i), *[F.element_at(tokens, i + d) for d in c]), sep))
            for c in shapes]
        return F.array(*grams)

    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
    every = F.flatten(F.transform(starts, at_start))
    return F.when(size >= n, F.filter(every, lambda g: g.isNotNull())).otherwise(
        F.array().cast("array<string>"))
