"""Which words of the news corpus belong together, and which tell an article apart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.ranking import top_k
from tidings.plans.news import lower_tokens
from tidings.session import ensure_checkpoint_dir


def position_sets(n: int) -> list[tuple[int, ...]]:
    """All non-empty sets of positions of an n-word phrase."""
    return [s for size in range(1, n + 1) for s in combinations(range(n), size)]


def pattern_counts(articles: DataFrame, longest: int) -> DataFrame:
    """How often words stand at given distances from each other, for all distances within ``longest`` words.

    ``offsets`` (from 0) and ``words`` name a pattern, ``count`` its places in the ``tokens``.
    """

    def places(offsets: tuple[int, ...]) -> Column:
        last = F.size("tokens") - 1 - offsets[-1]
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            F.lit("".join(map(str, offsets))).alias("offsets"), F.array(*[F.get("tokens", i + o) for o in offsets]).alias("words")))

    found = F.concat(*[places(s) for s in position_sets(longest) if s[0] == 0])
    return (articles.select(F.explode(found).alias("p")).select("p.*")
            .groupBy("offsets", "words").agg(F.count("*").alias("count")))


def association_measures(n: int, found: Column, total: Column) -> Column:
    """Five measures of an n-word phrase, from its pattern counts per position set in ``found``.

    The phrase is laid over every place; a cell of the table says which of its
    words match there.  Places where exactly those match come from the counts
    of all larger sets by adding and taking away in turn.
    """
    sets = position_sets(n)
    name = lambda s: "".join(map(str, s))
    observed = {s: sum((found[name(t)] * (-1) ** (len(t) - len(s)) for t in sets if set(s) <= set(t)), F.lit(0)) for s in sets}
    matched = sum(observed.values(), F.lit(0))
    observed[()] = total - matched
    share = [found[name((i,))] / total for i in range(n)]

    def expected(s: tuple[int, ...]) -> Column:
        product = total.cast("double")
        for i in range(n):
            product = product * (share[i] if i in s else 1 - share[i])
        return product

    cells = F.array(*[F.struct(o.cast("double").alias("o"), expected(s).alias("e")) for s, o in observed.items()])
    count, by_chance = found[name(sets[-1])], expected(sets[-1])
    return F.struct(
        count.alias("count"), ((count - by_chance) / F.sqrt(count)).alias("t"),
        F.aggregate(cells, F.lit(0.0), lambda a, c: a + F.pow(c["o"] - c["e"], F.lit(2)) / c["e"]).alias("chi_square"),
        (n * F.aggregate(cells, F.lit(0.0), lambda a, c: a + F.when(c["o"] > 0, c["o"] * F.ln(c["o"] / c["e"])).otherwise(0.0)))
        .alias("likelihood_ratio"),
        (count * (F.log2(count / by_chance) - 1)).alias("poisson_stirling"), (count / matched).alias("jaccard"))


def associate_phrases(articles: DataFrame, orders=(3, 4), min_count: int = 3) -> DataFrame:
    """Association measures of all phrases of the given ``orders`` in ``tokens`` that occur ``min_count`` times."""
    ensure_checkpoint_dir(articles.sparkSession)
    counts = pattern_counts(articles, max(orders)).checkpoint()
    total = counts.where("offsets = '0'").select(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    results = []
    for n in orders:
        # Each position set of a phrase is a pattern counted from its own first word.
        parts = F.array(*[F.struct(
            F.lit("".join(map(str, s))).alias("positions"), F.lit("".join(str(i - s[0]) for i in s)).alias("offsets"),
            F.array(*[F.get("phrase", F.lit(i)) for i in s]).alias("words")) for s in position_sets(n)])
        phrases = (counts.where((F.col("offsets") == "".join(map(str, range(n)))) & (F.col("count") >= min_count))
                   .select(F.col("words").alias("phrase")))
        measured = (phrases.select("phrase", F.explode(parts).alias("part")).select("phrase", "part.*")
                    .hint("merge").join(counts, ["offsets", "words"]).groupBy("phrase")
                    .agg(F.map_from_entries(F.collect_list(F.struct("positions", "count"))).alias("found"))
                    .withColumn("total", total)
                    .withColumn("m", association_measures(n, F.col("found"), F.col("total"))))
        results.append(measured.select(F.lit(n).alias("n"), F.array_join("phrase", " ").alias("phrase"), "m.*"))
    together = results[0]
    for more in results[1:]:
        together = together.unionByName(more)
    return together


def phrase_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five association measures of the three- and four-word phrases of the news corpus."""
    return associate_phrases(lower_tokens(spark, data_dir))


def telling_words(articles: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` words per article (``article_id``, ``tokens``) with the highest unsmoothed TF-IDF above zero.

    A word has at least one letter; all tokens count towards an article's
    length.  Scores are compared by nine significant digits, ties by the word.
    """
    counts = (articles.select("article_id", F.size("tokens").alias("size"), F.explode("tokens").alias("keyword"))
              .groupBy("article_id", "size", "keyword").agg(F.count("*").alias("n")))
    total = articles.where("size(tokens) > 0").select(F.count("*")).scalar()
    spread = counts.groupBy("keyword").agg(F.count("*").alias("spread")).withColumn("articles", total)
    scored = (counts.where(F.col("keyword").rlike(r"\p{L}")).join(spread, "keyword")
              .select("article_id", "keyword", (F.col("n") / F.col("size") * F.ln(F.col("articles") / F.col("spread"))).alias("score"))
              .where("score > 0"))
    digits = F.format_string("%.8e", "score").cast("double")
    return top_k(scored, ["article_id"], [digits.desc(), F.col("keyword")], k).select("article_id", "rank", "keyword", "score")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most telling words of each news article."""
    return telling_words(lower_tokens(spark, data_dir))


