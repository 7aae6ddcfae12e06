"""Feature extractors as column functions, merged into one feature map.

An extractor takes the token array of a row and returns
``map<string, double>``.  :func:`extract_features` concatenates the maps of
several extractors; keys carry the extractor's name, so two extractors
never overwrite each other.  Everything stays inside the row (JVM-side).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Extractor = Callable[[Column], Column]


def _presence(keys: Column) -> Column:
    ks = F.array_distinct(keys)
    return F.map_from_arrays(ks, F.transform(ks, lambda k: F.lit(1.0)))


def unigram_presence(vocabulary: list[str] | None = None) -> Extractor:
    """``contains(word) = 1`` for each word of the row (within ``vocabulary`` if given)."""
    def run(tokens):
        words = tokens if vocabulary is None else F.filter(
            tokens, lambda t: F.array_contains(F.array(*[F.lit(v) for v in vocabulary]), t))
        return _presence(F.transform(words, lambda t: F.concat(F.lit("contains("), t,
                                                               F.lit(")"))))
    return run


def bigram_presence() -> Extractor:
    """``bigram(a b) = 1`` for each adjacent word pair of the row."""
    def run(tokens):
        n = F.size(tokens)
        grams = F.when(n >= 2, F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.concat(F.lit("bigram("), F.element_at(tokens, i), F.lit(" "),
                               F.element_at(tokens, i + 1), F.lit(")")))).otherwise(
            F.array().cast("array<string>"))
        return _presence(grams)
    return run


def length_features() -> Extractor:
    """Token count and mean token length."""
    def run(tokens):
        n = F.size(tokens).cast("double")
        chars = F.aggregate(tokens, F.lit(0), lambda a, t: a + F.length(t)).cast("double")
        return F.create_map(F.lit("tokens"), n, F.lit("mean_token_length"),
                            F.when(n > 0, chars / n).otherwise(0.0))
    return run


def negated_unigrams(mark: Callable[[Column], Column]) -> Extractor:
    """Presence of the tokens that ``mark`` places inside a negation's scope."""
    def run(tokens):
        return _presence(F.transform(F.filter(mark(tokens), lambda t: t.endswith("_NEG")),
                                     lambda t: F.concat(F.lit("neg("), t, F.lit(")"))))
    return run


def extract_features(tokens: Column, extractors: dict[str, Extractor]) -> Column:
    """One map with every extractor's features, keys prefixed ``name:``."""
    def prefixed(name):
        return lambda k, v: F.concat(F.lit(name + ":"), k)

    maps = [F.transform_keys(ex(tokens), prefixed(name)) for name, ex in extractors.items()]
    if not maps:
        return F.create_map().cast("map<string,double>")
    return maps[0] if len(maps) == 1 else F.map_concat(*maps)
