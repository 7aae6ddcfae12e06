"""Phrases of the news corpus and token patterns of the reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import whitespace_tokens
from tidings.operators.corpus import contexts, ngram_arrays
from tidings.operators.ranking import top_k
from tidings.plans.labelled import align_review_lines
from tidings.plans.news import TOKEN_TABLE_SQL, lower_tokens
from tidings.session import ensure_checkpoint_dir


def phrase_collocations(spark: SparkSession, data_dir: str, orders=(3, 4), min_freq: int = 3,
                        k: int = 20) -> DataFrame:
    """The k strongest phrases of each order by pointwise mutual information and its MI-like variant.

    All orders are counted in one pass over the corpus.  Scores are compared
    by nine significant digits, ties by the phrase's words.
    """
    ensure_checkpoint_dir(spark)
    grams = F.array(*[F.struct(F.lit(n).alias("n"), ngram_arrays(F.col("tokens"), n).alias("g"))
                      for n in (1, *orders)])
    counts = (lower_tokens(spark, data_dir).select(F.explode(grams).alias("x"))
              .select(F.col("x.n").alias("n"), F.explode("x.g").alias("words"))
              .groupBy("n", "words").agg(F.count("*").alias("count"))
              .where((F.col("n") == 1) | (F.col("count") >= min_freq)).checkpoint())
    words = counts.where("n = 1").select(F.col("words")[0].alias("word"), F.col("count").alias("nw"))
    total = words.select(F.sum("nw").cast("double")).scalar()
    found = (counts.where("n > 1").select("*", F.posexplode("words").alias("pos", "word")).join(words, "word")
             .groupBy("n", "words", "count")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "nw"))).alias("parts"))
             .withColumn("product", F.aggregate("parts", F.lit(1.0), lambda p, w: p * w["nw"]))
             .withColumn("total", total))
    measures = F.array(
        F.struct(F.lit("pmi").alias("measure"),
                 F.log2(F.col("count") * F.pow("total", F.col("n") - 1) / F.col("product")).alias("score")),
        F.struct(F.lit("mi_like").alias("measure"),
                 (F.pow("count", F.lit(3)) / F.col("product")).alias("score")))
    scored = found.select("n", "words", "count", F.explode(measures).alias("m")).select("n", "words", "count", "m.*")
    digits = F.format_string("%.8e", "score").cast("double")
    return top_k(scored, ["n", "measure"], [digits.desc(), F.col("words")], k).select(
        "n", "measure", "rank", F.array_join("words", " ").alias("phrase"), "count", "score")


def common_contexts(spark: SparkSession, data_dir: str, words=("is", "was", "are")) -> DataFrame:
    """Contexts (previous and next token) in which every one of ``words`` occurs, and how often."""
    wanted = sorted(set(words))
    found = (lower_tokens(spark, data_dir).select(F.explode(contexts(F.col("tokens"))).alias("c")).select("c.*")
             .where(F.col("token").isin(wanted)))
    return (found.groupBy(F.col("prev").alias("left"), F.col("next").alias("right"))
            .agg(F.count("*").alias("count"), F.size(F.collect_set("token")).alias("kinds"))
            .where(F.col("kinds") == len(wanted)).drop("kinds"))


#: A pattern is a sequence of (expression for one whole token, least and most repetitions; None: no limit).
REVIEW_PATTERNS = {
    "th_run": [("th.*", 3, None)],
    "a_good": [("a", 1, 1), (".*", 1, 1), ("good", 1, 1)],
}
#: First character that stands for a token, by which of a pattern's expressions it fits.
_FIRST_CODE = 0x4E00
_MAX_EXPRESSIONS = 12


def token_matches(tokens: Column, pattern: list[tuple[str, int, int | None]]) -> tuple[Column, Column]:
    """What lies between the matches of ``pattern``, and the matches, with one character for each token.

    Repetitions are greedy.  A token's character tells which expressions it
    fits, so that expressions never reach beyond their token.
    """
    if len(pattern) > _MAX_EXPRESSIONS or not any(least for _, least, _ in pattern):
        raise ValueError(f"a pattern has 1 to {_MAX_EXPRESSIONS} expressions and matches at least one token")
    codes = [chr(_FIRST_CODE + i) for i in range(2 ** len(pattern))]
    regex = "".join(
        f"[{''.join(c for i, c in enumerate(codes) if i >> n & 1)}]{{{least},{'' if most is None else most}}}"
        for n, (_, least, most) in enumerate(pattern))

    def code(token: Column) -> Column:
        fits = sum((F.when(token.rlike(rf"\A(?:{e})\z"), 1 << n).otherwise(0) for n, (e, _, _) in enumerate(pattern)),
                   F.lit(0))
        return F.substring(F.lit("".join(codes)), fits + 1, F.lit(1))

    text = F.array_join(F.transform(tokens, code), "")
    return F.split(text, regex, -1), F.regexp_extract_all(text, F.lit(regex), 0)


def token_pattern_search(spark: SparkSession, data_dir: str, patterns=None, width: int = 5) -> DataFrame:
    """Every token sequence of the reviews that fits a pattern, with ``width`` tokens on either side."""
    lines = align_review_lines(spark, data_dir).select(
        "split", "line_no", whitespace_tokens(F.col("text"), lower=False).alias("t"))
    searches = []
    for name, pattern in (patterns or REVIEW_PATTERNS).items():
        between, matches = token_matches(F.col("t"), pattern)
        searches.append(F.struct(F.lit(name).alias("pattern"), F.transform(between, F.length).alias("gaps"),
                                 F.transform(matches, F.length).alias("sizes")))
    found = (lines.select("*", F.explode(F.array(*searches)).alias("s")).where(F.size("s.sizes") > 0)
             .select("split", "line_no", "t", "s.*", F.posexplode("s.sizes").alias("i", "size")))
    add_up = lambda values: F.aggregate(values, F.lit(0), lambda total, n: total + n)
    start = add_up(F.slice("gaps", F.lit(1), F.col("i") + 1)) + add_up(F.slice("sizes", F.lit(1), F.col("i")))
    piece = lambda at, size: F.array_join(F.slice("t", at + 1, size), " ")
    before = F.least("start", F.lit(width))
    return found.withColumn("start", start).select(
        "pattern", "split", "line_no", "start", piece(F.col("start") - before, before).alias("left"),
        piece(F.col("start"), F.col("size")).alias("match"),
        piece(F.col("start") + F.col("size"), F.lit(width)).alias("right"))


# Reference SQL (DuckDB) of the shared contexts, over the lower-cased tokens of each article.
COMMON_CONTEXTS_SQL = rf"""
WITH o AS (SELECT article_id, lower(token) AS token,
                  coalesce(lag(lower(token)) OVER w, '*START*') AS "left",
                  coalesce(lead(lower(token)) OVER w, '*END*') AS "right"
           FROM ({TOKEN_TABLE_SQL}) WINDOW w AS (PARTITION BY article_id ORDER BY pos))
SELECT "left", "right", count(*) AS count FROM o WHERE token IN ('is', 'was', 'are')
GROUP BY 1, 2 HAVING count(DISTINCT token) = 3
"""

# Reference SQL (DuckDB) of the ranked phrases, over the same tokens.
PHRASE_COLLOCATIONS_SQL = rf"""
WITH o AS (SELECT lower(token) AS a, lead(lower(token), 1) OVER w AS b, lead(lower(token), 2) OVER w AS c,
                  lead(lower(token), 3) OVER w AS d
           FROM ({TOKEN_TABLE_SQL}) WINDOW w AS (PARTITION BY article_id ORDER BY pos)),
w AS (SELECT a AS w, count(*)::DOUBLE AS n FROM o GROUP BY 1),
t AS (SELECT count(*)::DOUBLE AS total FROM o),
g AS (SELECT 3 AS n, [a, b, c] AS words, count(*) AS count FROM o WHERE c IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
      UNION ALL
      SELECT 4, [a, b, c, d], count(*) FROM o WHERE d IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
p AS (SELECT g.*, w1.n * w2.n * w3.n * coalesce(w4.n, 1) AS product
      FROM g JOIN w w1 ON w1.w = words[1] JOIN w w2 ON w2.w = words[2] JOIN w w3 ON w3.w = words[3]
      LEFT JOIN w w4 ON w4.w = words[4]),
s AS (SELECT n, 'pmi' AS measure, words, count, log2(count * power(total, n - 1) / product) AS score FROM p, t
      UNION ALL SELECT n, 'mi_like', words, count, power(count, 3) / product FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY n, measure ORDER BY printf('%.8e', score)::DOUBLE DESC, words) AS rank
      FROM s)
SELECT n, measure, rank::INTEGER AS rank, array_to_string(words, ' ') AS phrase, count, score FROM r WHERE rank <= 20
"""
