"""Edit-distance helpers for spelling candidates.

Candidate pairs are found in Spark by joining on shared deletion variants
(the symmetric-delete method: two words within two edits share a string
reachable by at most two deletions from each).  The exact distance of each
candidate pair is then checked here, one Arrow batch at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def deletion_variants(word: Column, max_deletes: int = 2) -> Column:
    """The word and every string obtained by deleting up to ``max_deletes`` letters."""
    out = F.array(word)
    level = F.array(word)
    for _ in range(max_deletes):
        level = F.array_distinct(F.flatten(F.transform(level, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, 1 << 20))))))
        out = F.array_union(out, level)
    return out


def damerau_distance(a: str, b: str) -> int:
    """Edit distance with insertions, deletions, substitutions and adjacent swaps
    (unrestricted, the Lowrance-Wagner recurrence)."""
    alphabet = {}
    inf = len(a) + len(b)
    d = [[0] * (len(b) + 2) for _ in range(len(a) + 2)]
    d[0][0] = inf
    for i in range(len(a) + 1):
        d[i + 1][0] = inf
        d[i + 1][1] = i
    for j in range(len(b) + 1):
        d[0][j + 1] = inf
        d[1][j + 1] = j
    for i in range(1, len(a) + 1):
        db = 0
        for j in range(1, len(b) + 1):
            i1 = alphabet.get(b[j - 1], 0)
            j1 = db
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost, db = 0, j
            d[i + 1][j + 1] = min(d[i][j] + cost, d[i + 1][j] + 1, d[i][j + 1] + 1,
                                  d[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1))
        alphabet[a[i - 1]] = i
    return d[len(a) + 1][len(b) + 1]


@F.pandas_udf(IntegerType())
def damerau_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([damerau_distance(x, y) for x, y in zip(a, b)], dtype="int32")
