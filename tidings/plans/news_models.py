"""Models over the news corpus: clustering, a Kneser-Ney trigram model,
stemmer evaluation, and topic segmentation with its error measures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.hashing import h
from tidings.functions.text import word_punct_tokens
from tidings.operators.features import with_ml_features
from tidings.plans.news import _articles, article_tokens, news_corpus
from tidings.session import ship_package
from tidings.plans.treebank import word_lemmas
from tidings.sources.tables import read_table

# --- clustering ---------------------------------------------------------------------

CLUSTERS = 19
MAX_ITER = 20


def cluster_vectors(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = 0,
                    max_iter: int = MAX_ITER, method: str = "kmeans",
                    reduce_to: int | None = None) -> DataFrame:
    """Cluster unit-length hashed term-count vectors of the corpus articles.

    ``method`` is ``kmeans`` or ``gmm`` (a Gaussian mixture); ``reduce_to``
    first projects the vectors onto that many principal components, which a
    mixture over 2,000 dimensions needs (it defaults to 20 for ``gmm``).
    """
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.feature import PCA

    corpus = news_corpus(spark, data_dir).select("article_id", "text")
    vec = with_ml_features(corpus, "text", "counts")
    unit = Normalizer(inputCol="counts", outputCol="features", p=2.0).transform(vec)
    if method == "gmm" and reduce_to is None:
        reduce_to = 20
    if reduce_to:
        pca = PCA(k=reduce_to, inputCol="features", outputCol="reduced").fit(unit)
        unit = pca.transform(unit).drop("features").withColumnRenamed("reduced", "features")
    if method == "kmeans":
        est = KMeans(k=k, seed=seed, maxIter=max_iter)
    elif method == "gmm":
        est = GaussianMixture(k=k, seed=seed, maxIter=max_iter)
    else:
        raise ValueError(f"unknown clustering method {method!r}")
    model = est.setFeaturesCol("features").setPredictionCol("cluster").fit(unit)
    return model.transform(unit).select("article_id", F.col("cluster").cast("int"))


# --- Kneser-Ney trigram model -----------------------------------------------------------

DISCOUNT = 0.75
HELD_OUT_ONE_IN = 5


def _trigrams(tokens_df: DataFrame) -> DataFrame:
    toks = F.col("tokens")
    n = F.size(toks)
    tri = F.when(n >= 3, F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                                     lambda i: F.slice(toks, i, 3)))
    return tokens_df.select("article_id", F.explode(tri).alias("g")).select(
        "article_id", F.col("g")[0].alias("w0"), F.col("g")[1].alias("w1"),
        F.col("g")[2].alias("w2"))


def trigram_kneser_ney(spark: SparkSession, data_dir: str,
                       discount: float = DISCOUNT) -> DataFrame:
    """Kneser-Ney trigram probabilities, trained on four in five articles.

    A trigram seen in training gets ``(c - D) / c(w0, w1)``.  An unseen one
    whose prefix ``(w0, w1)`` and suffix ``(w1, w2)`` were seen gets the
    prefix's left-over mass ``D * types_after(w0, w1) / c(w0, w1)`` spread by
    ``types_before(w1, w2) / (trigrams_around(w1) - types_after(w0, w1))``;
    anything else gets 0.  The result lists every distinct trigram of the
    corpus with its training count and probability.
    """
    toks = article_tokens(spark, data_dir).select(
        "article_id", F.transform("tokens", F.lower).alias("tokens"))
    tri = _trigrams(toks).withColumn(
        "train", h(F.lit("kn:"), F.col("article_id")) % HELD_OUT_ONE_IN != 0)
    counts = tri.where("train").groupBy("w0", "w1", "w2").agg(F.count("*").alias("c"))
    counts = counts.persist()
    prefix = counts.groupBy("w0", "w1").agg(F.sum("c").alias("c01"),
                                           F.count("*").alias("after"))
    suffix = counts.groupBy("w1", "w2").agg(F.count("*").alias("before"))
    middle = counts.groupBy("w1").agg(F.count("*").alias("around"))
    every = tri.select("w0", "w1", "w2").distinct()
    d = F.lit(discount)
    scored = (every.join(counts, ["w0", "w1", "w2"], "left")
              .join(prefix, ["w0", "w1"], "left")
              .join(suffix, ["w1", "w2"], "left")
              .join(middle, "w1", "left"))
    spread = F.try_divide(F.col("before"), F.col("around") - F.col("after"))
    prob = (F.when(F.col("c").isNotNull(), (F.col("c") - d) / F.col("c01"))
            .when(F.col("c01").isNotNull() & F.col("before").isNotNull(),
                  F.coalesce(d * F.col("after") / F.col("c01") * spread, F.lit(0.0)))
            .otherwise(0.0))
    return scored.select("w0", "w1", "w2", F.coalesce("c", F.lit(0)).alias("count"),
                         prob.alias("prob"))


# --- stemmer evaluation ----------------------------------------------------------------

TRUNCATE_AT = 5


def _paice(assigned: DataFrame, stemmer: str) -> DataFrame:
    """Paice's indexes from ``(word, lemma, stem)`` by group sizes and pair sums."""
    def pairs(n):
        return n * (n - 1) / 2.0

    both = assigned.groupBy("lemma", "stem").agg(F.count("*").alias("c"))
    by_lemma = assigned.groupBy("lemma").agg(F.count("*").alias("n"))
    by_stem = assigned.groupBy("stem").agg(F.count("*").alias("m"))
    total = assigned.count()
    lemma_sums = by_lemma.select(F.struct(
        F.sum(pairs(F.col("n"))).alias("gdmt"),
        F.sum(F.col("n") * (total - F.col("n")) / 2.0).alias("gdnt")).alias("x")).scalar()
    same_stem = by_stem.select(F.sum(pairs(F.col("m")))).scalar()
    row = (both.agg(F.sum(pairs(F.col("c"))).alias("same_both"))
           .select("same_both", lemma_sums["gdmt"].alias("gdmt"),
                   lemma_sums["gdnt"].alias("gdnt"), same_stem.alias("same_stem")))
    return row.select(
        F.lit(stemmer).alias("stemmer"), F.lit(total).cast("bigint").alias("words"),
        "gdmt", (F.col("gdmt") - F.col("same_both")).alias("gumt"), "gdnt",
        (F.col("same_stem") - F.col("same_both")).alias("gwmt")).select(
        "*", F.try_divide(F.col("gumt"), F.col("gdmt")).alias("ui"),
        F.try_divide(F.col("gwmt"), F.col("gdnt")).alias("oi")).withColumn(
        "sw", F.try_divide(F.col("oi"), F.col("ui")))


def conflation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paice under- and over-stemming indexes of the Porter stemmer and of a
    five-letter truncation stemmer against the annotated lemmas.

    ``ui = gumt / gdmt`` (desired merges missed), ``oi = gwmt / gdnt``
    (non-merges made), ``sw = oi / ui``.  Only group sizes are counted; no
    word pairs are formed.
    """
    return paice_indexes(word_lemmas(spark, data_dir))


def paice_indexes(lemmas: DataFrame) -> DataFrame:
    """Paice's indexes of the Porter and truncation stemmers over ``(word, lemma)``."""
    from tidings.functions.porter import porter_stem_udf

    ship_package(lemmas.sparkSession)
    lemmas = lemmas.select("word", "lemma").dropDuplicates(["word"]).persist()
    porter = _paice(lemmas.withColumn("stem", porter_stem_udf(F.col("word"))), "porter")
    trunc = _paice(lemmas.withColumn("stem", F.substring("word", 1, TRUNCATE_AT)),
                   f"truncate_{TRUNCATE_AT}")
    return porter.unionByName(trunc)


# --- topic segmentation ----------------------------------------------------------------

ARTICLES_PER_TEXT = 16
PSEUDO_SENTENCE = 20
BLOCK = 10


def long_texts(spark: SparkSession, data_dir: str,
               per_text: int = ARTICLES_PER_TEXT) -> DataFrame:
    """Long texts made of consecutive lead paragraphs of one archive page.

    Returns one row per text token: ``text_id, pos, token, article_id`` with
    lower-cased word tokens, so article boundaries are the reference
    segmentation.
    """
    arts = _articles(spark, data_dir).select(
        "archive_id", "_id", "lead_paragraph",
        F.row_number().over(Window.partitionBy("archive_id").orderBy("_id")).alias("n"))
    arts = arts.where(F.col("lead_paragraph").isNotNull())
    arts = arts.withColumn("text_id", F.concat_ws(
        ":", F.col("archive_id").cast("string"),
        F.floor((F.col("n") - 1) / per_text).cast("string")))
    words = arts.select("text_id", "n", F.col("_id").alias("article_id"), F.posexplode(
        F.filter(word_punct_tokens(F.lower("lead_paragraph")),
                 lambda t: t.rlike(r"^\p{L}"))).alias("i", "token"))
    w = Window.partitionBy("text_id").orderBy("n", "i")
    return words.select("text_id", (F.row_number().over(w) - 1).alias("pos"), "token",
                        "article_id")


def gap_scores(tokens: DataFrame, w: int = PSEUDO_SENTENCE, k: int = BLOCK,
               stopwords: DataFrame | None = None) -> DataFrame:
    """Cosine similarity of the ``k`` pseudo-sentences on each side of every gap.

    Each (word, pseudo-sentence) count is sent to the ``2k`` gaps whose
    blocks contain it, then summed per gap: a bounded fan-out and keyed
    aggregates, with no pairing of blocks.
    """
    t = tokens if stopwords is None else tokens.join(
        F.broadcast(stopwords.select(F.col("entry").alias("token"))), "token", "left_anti")
    ps = t.select("text_id", "token", F.floor(F.col("pos") / w).cast("int").alias("ps"))
    last = tokens.groupBy("text_id").agg(F.floor(F.max("pos") / w).cast("int").alias("last"))
    counts = ps.groupBy("text_id", "token", "ps").agg(F.count("*").alias("c"))
    spread = counts.join(last, "text_id").select(
        "text_id", "token", "c", "last",
        F.explode(F.sequence(F.col("ps") - k, F.col("ps") + k - 1)).alias("gap"), "ps")
    spread = spread.where((F.col("gap") >= 0) & (F.col("gap") < F.col("last")))
    sides = spread.groupBy("text_id", "gap", "token").agg(
        F.sum(F.when(F.col("ps") <= F.col("gap"), F.col("c")).otherwise(0)).alias("l"),
        F.sum(F.when(F.col("ps") > F.col("gap"), F.col("c")).otherwise(0)).alias("r"))
    sims = sides.groupBy("text_id", "gap").agg(
        F.sum(F.col("l") * F.col("r")).alias("dot"),
        F.sum(F.col("l") * F.col("l")).alias("ll"),
        F.sum(F.col("r") * F.col("r")).alias("rr"))
    return sims.select("text_id", "gap", F.coalesce(
        F.try_divide(F.col("dot"), F.sqrt(F.col("ll") * F.col("rr"))), F.lit(0.0))
        .alias("score"))


def gap_depths(scores: DataFrame) -> DataFrame:
    """``text_id, gap, depth``: how far each gap's score lies below the peaks beside it.

    A text's scores fall into slopes.  A gap's left peak is the top of the
    falling slope it lies on, its right peak the top of the rising one, so both
    are maxima over slopes that running counts number.
    """
    order = Window.partitionBy("text_id").orderBy("gap")
    before = F.lag("score").over(order)
    slopes = scores.withColumns({"rose": (before < F.col("score")).cast("int"),
                                 "fell": (before > F.col("score")).cast("int")})
    slopes = slopes.withColumns({"falling": F.coalesce(F.sum("rose").over(order), F.lit(0)),
                                 "rising": F.coalesce(F.sum("fell").over(order), F.lit(0))})
    left = F.max("score").over(Window.partitionBy("text_id", "falling"))
    right = F.max("score").over(Window.partitionBy("text_id", "rising"))
    return slopes.select("text_id", "gap", (left + right - 2 * F.col("score")).alias("depth"))


def tile_boundaries(tokens: DataFrame, w: int = PSEUDO_SENTENCE, k: int = BLOCK,
                    stopwords: DataFrame | None = None) -> DataFrame:
    """TextTiling boundaries ``(text_id, gap, depth, pos)``: the gaps deeper than
    half a standard deviation below their text's mean depth.  ``pos`` is the
    first token after the boundary."""
    text = Window.partitionBy("text_id")
    cut = F.avg("depth").over(text) - F.stddev_pop("depth").over(text) / 2
    deep = gap_depths(gap_scores(tokens, w, k, stopwords)).withColumn("cut", cut)
    return deep.where(F.col("depth") > F.col("cut")).select(
        "text_id", "gap", "depth", ((F.col("gap") + 1) * w).cast("int").alias("pos"))


def segment_topics(spark: SparkSession, data_dir: str, w: int = PSEUDO_SENTENCE,
                   k: int = BLOCK) -> DataFrame:
    """Topical segments of long news texts by TextTiling (stop words left out of
    the block vectors): one row per segment with its token range."""
    tokens = long_texts(spark, data_dir)
    stop = read_table(spark, data_dir, "word_lists").where(F.col("list_name") == "stopword")
    cuts = tile_boundaries(tokens, w, k, stop)
    ends = tokens.groupBy("text_id").agg((F.max("pos") + 1).alias("n"))
    starts = (cuts.select("text_id", "pos")
              .unionByName(tokens.select("text_id").distinct().withColumn("pos", F.lit(0)))
              .join(ends, "text_id").where(F.col("pos") < F.col("n")).distinct())
    seg = Window.partitionBy("text_id").orderBy("pos")
    return starts.select(
        "text_id", (F.row_number().over(seg) - 1).alias("segment"),
        F.col("pos").alias("start"),
        F.coalesce(F.lead("pos").over(seg), F.col("n")).alias("end"))


def segmentation_error(spark: SparkSession, data_dir: str, w: int = PSEUDO_SENTENCE,
                       k_tiles: int = BLOCK) -> DataFrame:
    """WindowDiff and Pk of TextTiling boundaries against the article boundaries
    of each long text, with the window half the mean reference segment length.

    Boundary flags are per token (1 when a segment starts at the next token);
    both measures are window sums over ``rowsBetween(0, k - 1)``.
    """
    tokens = long_texts(spark, data_dir).persist()
    stop = read_table(spark, data_dir, "word_lists").where(F.col("list_name") == "stopword")
    hyp = tile_boundaries(tokens, w, k_tiles, stop).select(
        "text_id", (F.col("pos") - 1).alias("pos"), F.lit(1).alias("hb"))
    order = Window.partitionBy("text_id").orderBy("pos")
    ref = tokens.withColumn("rb", F.when(
        F.lead("article_id").over(order) != F.col("article_id"), 1).otherwise(0))
    flags = ref.join(hyp, ["text_id", "pos"], "left").select(
        "text_id", "pos", "rb", F.coalesce("hb", F.lit(0)).alias("hb"))
    sizes = flags.groupBy("text_id").agg(F.count("*").alias("n"), F.sum("rb").alias("nb"))
    win = sizes.select("text_id", "n", F.greatest(F.lit(2), F.round(
        F.col("n") / (F.greatest(F.col("nb"), F.lit(1)) * 2)).cast("int")).alias("k"))
    # Window sums from prefix sums: sum over [pos, pos + k - 1] is
    # cum(pos + k - 1) - cum(pos) + flag(pos), found by an equi-join on the end position.
    upto = Window.partitionBy("text_id").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = flags.select("text_id", "pos", "rb", "hb", F.sum("rb").over(upto).alias("cr"),
                       F.sum("hb").over(upto).alias("ch"))
    start_rows = cum.join(win, "text_id").where(
        F.col("pos") <= F.col("n") - F.col("k")).withColumn(
        "end", F.col("pos") + F.col("k") - 1)
    end_rows = cum.select("text_id", F.col("pos").alias("end"), F.col("cr").alias("cr_end"),
                          F.col("ch").alias("ch_end"))
    windows = start_rows.join(end_rows, ["text_id", "end"]).select(
        "text_id", "n", "k", (F.col("cr_end") - F.col("cr") + F.col("rb")).alias("r"),
        (F.col("ch_end") - F.col("ch") + F.col("hb")).alias("hh"))
    return windows.groupBy("text_id").agg(
        F.first("n").alias("tokens"), F.first("k").alias("k"),
        F.avg(F.when(F.col("r") != F.col("hh"), 1.0).otherwise(0.0)).alias("window_diff"),
        F.avg(F.when((F.col("r") > 0) != (F.col("hh") > 0), 1.0).otherwise(0.0)).alias("pk"))


# Reference SQL (DuckDB) of the Kneser-Ney trigram probabilities.
def _kn_sql() -> str:
    from tidings.plans.news import _LOWER

    return f"""
WITH t AS ({_LOWER}),
g AS (SELECT article_id, toks[i] AS w0, toks[i + 1] AS w1, toks[i + 2] AS w2,
             ('0x' || substr(md5('kn:' || article_id), 1, 8))::BIGINT % 5 <> 0 AS train
      FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks) - 2)) AS i)
      WHERE len(toks) >= 3),
c AS (SELECT w0, w1, w2, count(*) AS c FROM g WHERE train GROUP BY ALL),
pre AS (SELECT w0, w1, sum(c) AS c01, count(*) AS after FROM c GROUP BY ALL),
suf AS (SELECT w1, w2, count(*) AS before FROM c GROUP BY ALL),
mid AS (SELECT w1, count(*) AS around FROM c GROUP BY ALL),
e AS (SELECT DISTINCT w0, w1, w2 FROM g)
SELECT e.w0, e.w1, e.w2, coalesce(c.c, 0) AS count,
       CASE WHEN c.c IS NOT NULL THEN (c.c - 0.75) / pre.c01
            WHEN pre.c01 IS NOT NULL AND suf.before IS NOT NULL THEN
                 coalesce(0.75 * pre.after / pre.c01
                          * (suf.before / nullif(mid.around - pre.after, 0)), 0.0)
            ELSE 0.0 END AS prob
FROM e LEFT JOIN c USING (w0, w1, w2) LEFT JOIN pre USING (w0, w1)
     LEFT JOIN suf USING (w1, w2) LEFT JOIN mid USING (w1)
"""


TRIGRAM_KNESER_NEY_SQL = _kn_sql()
