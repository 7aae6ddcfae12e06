"""Jobs over the labelled review lines: features, lexical statistics, tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.hashing import h
from tidings.functions.text import whitespace_tokens
from tidings.operators import presence as PR
from tidings.operators.features import hashed_tf
from tidings.operators.ranking import competition_rank, row_positions
from tidings.sources import labelled as LT
from tidings.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, line_no, text, label`` of the paired review lines."""
    return LT.align_review_lines(read_table(spark, data_dir, "corpus_lines"))


def tf_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF of hashed term counts; document frequencies from training lines only."""
    lines = reviews(spark, data_dir)
    tf = hashed_tf(lines, "text", ["split", "line_no"])
    train = tf.where(F.col("split") == "train")
    n_train = lines.where(F.col("split") == "train").select(F.count_distinct("line_no")).scalar()
    dfreq = train.groupBy("bucket").agg(F.count("*").alias("df"))
    return (tf.join(dfreq, "bucket", "left")
            .select("split", "line_no", "bucket",
                    (F.col("count") * F.log((n_train + 1) / (F.coalesce("df", F.lit(0)) + 1)))
                    .alias("value")))


def _raw_tokens(text: Column) -> Column:
    return whitespace_tokens(text, lower=False)


def concordance(spark: SparkSession, data_dir: str, word: str = "good",
                width: int = 5) -> DataFrame:
    """Every whole-token occurrence of ``word`` (any case) with ``width`` tokens each side."""
    lines = reviews(spark, data_dir).select("split", "line_no", _raw_tokens(F.col("text"))
                                            .alias("t"))
    hits = lines.select("split", "line_no", "t", F.explode(F.filter(
        F.sequence(F.lit(0), F.size("t") - 1), lambda i: F.lower(F.col("t")[i]) == word.lower()
    )).alias("pos")).where(F.size("t") > 0)
    left_start = F.greatest(F.col("pos") - width, F.lit(0))
    return hits.select(
        "split", "line_no", F.col("pos").cast("int"),
        F.array_join(F.slice("t", left_start + 1, F.col("pos") - left_start), " ").alias("left"),
        F.col("t")[F.col("pos")].alias("token"),
        F.array_join(F.slice("t", F.col("pos") + 2, F.lit(width)), " ").alias("right"))


# Negation words and clause marks of the scope marker.
NEGATION_WORDS = ["never", "no", "nothing", "nowhere", "noone", "none", "not", "havent",
                  "hasnt", "hadnt", "cant", "couldnt", "shouldnt", "wont", "wouldnt", "dont",
                  "doesnt", "didnt", "isnt", "arent", "aint"]
CLAUSE_MARKS = [".", ":", ";", "!", "?"]


def mark_negation(tokens: Column, suffix: str = "_NEG") -> Column:
    """Tokens inside a negation's scope get ``suffix``; a clause mark ends the scope."""
    negs = F.array(*[F.lit(x) for x in NEGATION_WORDS])
    marks = F.array(*[F.lit(x) for x in CLAUSE_MARKS])
    init = F.struct(F.lit(False).alias("inside"), F.array().cast("array<string>").alias("out"))

    def step(acc, t):
        is_neg = F.array_contains(negs, t) | F.contains(t, F.lit("n't"))
        is_mark = F.array_contains(marks, t)
        inside = acc["inside"]
        token = F.when(inside & ~is_mark, F.concat(t, F.lit(suffix))).otherwise(t)
        nxt = F.when(is_mark, F.lit(False)).when(is_neg, F.lit(True)).otherwise(inside)
        return F.struct(nxt.alias("inside"), F.array_append(acc["out"], token).alias("out"))

    return F.aggregate(tokens, init, step, lambda a: a["out"])


def negation_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens with the ones inside a negation's scope suffixed ``_NEG``."""
    lines = reviews(spark, data_dir).select(
        "split", "line_no", mark_negation(_raw_tokens(F.col("text"))).alias("t"))
    return lines.select("split", "line_no", F.posexplode("t").alias("pos", "token"))


def _word_list(spark, data_dir, name):
    return (read_table(spark, data_dir, "word_lists").where(F.col("list_name") == name)
            .select(F.collect_set("entry")).scalar())


def opinion_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of positive against negative opinion words per review line."""
    lines = (reviews(spark, data_dir)
             .withColumn("_pos", _word_list(spark, data_dir, "positive"))
             .withColumn("_neg", _word_list(spark, data_dir, "negative"))
             .withColumn("_t", whitespace_tokens(F.col("text"))))
    counted = lines.select(
        "split", "line_no",
        F.size(F.filter("_t", lambda t: F.array_contains(F.col("_pos"), t))).cast("bigint")
        .alias("pos_count"),
        F.size(F.filter("_t", lambda t: F.array_contains(F.col("_neg"), t))).cast("bigint")
        .alias("neg_count"))
    return counted.withColumn(
        "label", F.when(F.col("pos_count") > F.col("neg_count"), "Positive")
        .when(F.col("pos_count") < F.col("neg_count"), "Negative").otherwise("Neutral"))


TOP_N = 200
MIN_FREQ = 1


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    train = reviews(spark, data_dir).where(F.col("split") == "train")
    return PR.presence_vocabulary(train, top_n=TOP_N, min_freq=MIN_FREQ)


def presence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence flags of the top training unigrams in every review line."""
    vocab = review_vocabulary(spark, data_dir)
    rows = PR.presence_rows(reviews(spark, data_dir), vocab, ["split", "line_no"])
    return rows.select("split", "line_no",
                       F.concat(F.lit("contains("), "word", F.lit(")")).alias("feature"))


def fit_presence_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes over word presence; its features ranked by informativeness.

    ``P(true | label) = (lines with the word + 0.5) / (lines of label + 1)``;
    a feature's ratio is the largest over the smallest of these across labels.
    """
    train = reviews(spark, data_dir).where(F.col("split") == "train").withColumn(
        "label", F.col("label").cast("int"))
    vocab = review_vocabulary(spark, data_dir)
    present = PR.presence_rows(train, vocab, ["line_no"])
    tables = PR.bernoulli_tables(present, train, vocab, ["line_no"])
    p_true = (F.col("n_true") + 0.5) / (F.col("n_label") + 1)
    per = tables.withColumn("p", p_true)
    agg = per.groupBy("word").agg(
        F.max("p").alias("pmax"), F.min("p").alias("pmin"),
        F.max_by("label", F.struct("p", "label")).alias("favours"))
    ranked = agg.select(F.concat(F.lit("contains("), "word", F.lit(")")).alias("feature"),
                        (F.col("pmax") / F.col("pmin")).alias("ratio"), "favours")
    return row_positions(ranked, [], [F.col("ratio").desc(), F.col("feature")]).select(
        "feature", "ratio", F.col("favours").cast("int"), "rank")


def fit_positive_bayes(spark: SparkSession, data_dir: str, prior: float = 0.5) -> DataFrame:
    """A review classifier learned from positive and unlabelled lines only.

    Word-presence likelihoods of the positive lines and of all lines use
    add-0.5 smoothing; the negative likelihood of a value is
    ``max(0, (P_all - prior P_pos) / (1 - prior))``, renormalised over the
    two values.  Prediction compares ``log prior + sum log P`` per class.
    """
    data = reviews(spark, data_dir)
    train = data.where(F.col("split") == "train")
    vocab = review_vocabulary(spark, data_dir)
    present = PR.presence_rows(train, vocab, ["line_no"])
    stats = (present.join(train.select("line_no", "label"), "line_no")
             .groupBy("word").agg(F.count("*").alias("all_true"),
                                  F.count_if(F.col("label") == 1.0).alias("pos_true")))
    sizes = train.agg(F.count("*").alias("n_all"),
                      F.count_if(F.col("label") == 1.0).alias("n_pos"))
    sz = sizes.select(F.struct("n_all", "n_pos")).scalar()
    t = (vocab.select("word").join(stats, "word", "left").withColumn("_sz", sz)
         .fillna(0, ["all_true", "pos_true"]))
    p_pos_t = (F.col("pos_true") + 0.5) / (F.col("_sz.n_pos") + 1)
    p_all_t = (F.col("all_true") + 0.5) / (F.col("_sz.n_all") + 1)
    neg_t = F.greatest(F.lit(0.0), (p_all_t - prior * p_pos_t) / (1 - prior))
    neg_f = F.greatest(F.lit(0.0), ((1 - p_all_t) - prior * (1 - p_pos_t)) / (1 - prior))
    t = t.select("word", p_pos_t.alias("pt"), (1 - p_pos_t).alias("pf"),
                 (neg_t / (neg_t + neg_f)).alias("nt"), (neg_f / (neg_t + neg_f)).alias("nf"))

    def lg(c):
        return F.when(c > 0, F.log(c)).otherwise(F.lit(-1e300))

    weights = t.select("word", (lg(F.col("pt")) - lg(F.col("pf"))).alias("dp"),
                       (lg(F.col("nt")) - lg(F.col("nf"))).alias("dn"),
                       lg(F.col("pf")).alias("bp"), lg(F.col("nf")).alias("bn"))
    base = weights.agg(F.sum("bp").alias("bp"), F.sum("bn").alias("bn"))
    base_v = base.select(F.struct("bp", "bn")).scalar()
    test = data.where(F.col("split") == "test")
    # The weight table has one row per vocabulary word (top-n): broadcast it.
    adj = (PR.presence_rows(test, vocab, ["line_no"])
           .join(F.broadcast(weights), "word")
           .groupBy("line_no").agg(F.sum("dp").alias("dp"), F.sum("dn").alias("dn")))
    scored = (test.select("line_no").join(adj, "line_no", "left").fillna(0.0, ["dp", "dn"])
              .withColumn("_b", base_v))
    sp = F.log(F.lit(prior)) + F.col("_b.bp") + F.col("dp")
    sn = F.log(F.lit(1 - prior)) + F.col("_b.bn") + F.col("dn")
    return scored.select("line_no", F.when(sp >= sn, 1).otherwise(0).alias("prediction"))


def _train_tokens(spark, data_dir, split="train"):
    return (reviews(spark, data_dir).where(F.col("split") == split)
            .select(F.explode(whitespace_tokens(F.col("text"))).alias("token")))


def smoothed_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLE, Laplace and expected-likelihood probabilities of training review words."""
    counts = _train_tokens(spark, data_dir).groupBy("token").agg(F.count("*").alias("count"))
    tot = counts.select(F.struct(F.sum("count").alias("n"), F.count("*").alias("bins"))).scalar()
    c = counts.withColumn("_t", tot)
    n, bins = F.col("_t.n"), F.col("_t.bins")
    return c.select("token", "count", (F.col("count") / n).alias("mle"),
                    ((F.col("count") + 1) / (n + bins)).alias("laplace"),
                    ((F.col("count") + 0.5) / (n + 0.5 * bins)).alias("ele"))


def advanced_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Witten-Bell, held-out, cross-validated and Good-Turing estimates per training word.

    * Witten-Bell: ``c / (N + T)`` for a seen word (T = word types).
    * Held-out (train counts, test held out): a word seen ``r`` times in
      training gets ``T_r / (N_r * N_test)``, with ``T_r`` the test tokens of
      all words seen ``r`` times and ``N_r`` their number.
    * Cross-validated: the mean of the held-out estimate both ways round.
    * Good-Turing: ``r* = (r + 1) S(r + 1) / S(r)`` with ``S`` the log-log
      regression of ``N_r`` on ``r``; seen mass renormalised to ``1 - N_1 / N``.
    """
    tr = _train_tokens(spark, data_dir, "train").groupBy("token").agg(F.count("*").alias("r"))
    te = _train_tokens(spark, data_dir, "test").groupBy("token").agg(F.count("*").alias("q"))
    both = tr.join(te, "token", "full").fillna(0, ["r", "q"])
    tots = both.select(F.struct(F.sum("r").alias("n_tr"), F.sum("q").alias("n_te"),
                                F.count_if(F.col("r") > 0).alias("types"),
                                F.count_if(F.col("r") == 1).alias("n1"))).scalar()

    def heldout(base: str, held: str, n_held: str) -> DataFrame:
        g = (both.where(F.col(base) > 0).groupBy(base)
             .agg(F.sum(held).alias("t_r"), F.count("*").alias("n_r")))
        return g.withColumn("_t", tots).select(
            F.col(base).alias("k"), (F.col("t_r") / (F.col("n_r") * F.col(f"_t.{n_held}")))
            .alias("p"))

    ho = heldout("r", "q", "n_te")
    ho_rev = heldout("q", "r", "n_tr")
    nr = tr.groupBy("r").agg(F.count("*").alias("n_r"))
    fit = nr.select(F.struct(F.regr_slope(F.log("n_r"), F.log("r")).alias("slope"),
                             F.regr_intercept(F.log("n_r"), F.log("r")).alias("icpt"))).scalar()

    def s(r):
        return F.exp(F.col("_f.icpt") + F.col("_f.slope") * F.log(r))

    gt = (nr.withColumn("_f", fit)
          .withColumn("rstar", (F.col("r") + 1) * s(F.col("r") + 1) / s(F.col("r"))))
    gt_mass = gt.select(F.sum(F.col("rstar") * F.col("n_r"))).scalar()
    gt = gt.withColumn("_m", gt_mass).withColumn("_t", tots).select(
        "r", (F.col("rstar") / F.col("_m") * (1 - F.col("_t.n1") / F.col("_t.n_tr")))
        .alias("good_turing"))
    out = (tr.withColumn("_t", tots)
           .withColumn("witten_bell", F.col("r") / (F.col("_t.n_tr") + F.col("_t.types")))
           .join(ho.withColumnRenamed("k", "r").withColumnRenamed("p", "held_out"), "r", "left")
           .join(both.select("token", "q"), "token")
           .join(ho_rev.withColumnRenamed("k", "q").withColumnRenamed("p", "held_out_rev"),
                 "q", "left")
           .join(gt, "r", "left"))
    cv = (F.coalesce("held_out", F.lit(0.0)) + F.coalesce("held_out_rev", F.lit(0.0))) / 2
    return out.select("token", F.col("r").alias("count"), "witten_bell", "held_out",
                      cv.alias("cross_validated"), "good_turing")


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of shared-word frequency ranks between training and test reviews."""
    tr = _train_tokens(spark, data_dir, "train").groupBy("token").agg(F.count("*").alias("a"))
    te = _train_tokens(spark, data_dir, "test").groupBy("token").agg(F.count("*").alias("b"))
    shared = tr.join(te, "token")
    ra = competition_rank(shared, [], "a", "ra")
    rb = competition_rank(shared, [], "b", "rb").select("token", "rb")
    d = ra.join(rb, "token")
    agg = d.agg(F.count("*").alias("n"),
                F.sum(F.pow(F.col("ra") - F.col("rb"), 2)).alias("d2"))
    n = F.col("n").cast("double")
    return agg.select("n", F.when(F.col("n") < 2, F.lit(0.0)).otherwise(
        1 - 6 * F.col("d2") / (n * (n * n - 1))).alias("rho"))


def permutation_test(spark: SparkSession, data_dir: str, shuffles: int = 999,
                     seed: int = 0) -> DataFrame:
    """Approximate randomisation test of the mean-length difference of positive and negative reviews."""
    lines = reviews(spark, data_dir).where(F.col("split") == "train").select(
        "line_no", "label", F.size(whitespace_tokens(F.col("text"))).alias("len"))
    stats = lines.agg(
        F.count_if(F.col("label") == 1.0).alias("na"), F.count("*").alias("n"),
        F.sum(F.when(F.col("label") == 1.0, F.col("len"))).alias("sa"),
        F.sum("len").alias("s"))
    st = stats.select(F.struct("na", "n", "sa", "s")).scalar()

    def diff(sa, na, s, n):
        return F.abs(F.try_divide(sa, na) - F.try_divide(s - sa, n - na))

    shuffled = lines.withColumn("s_id", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
    shuffled = shuffled.withColumn("key", h(F.lit(f"{seed}:"), F.col("s_id").cast("string"),
                                            F.lit(":"), F.col("line_no").cast("string")))
    ranked = row_positions(shuffled, ["s_id"], [F.col("key"), F.col("line_no")], "pos")
    per = (ranked.withColumn("_st", st)
           .groupBy("s_id").agg(F.sum(F.when(F.col("pos") <= F.col("_st.na"), F.col("len"))
                                      .otherwise(0)).alias("sa"),
                                F.first("_st").alias("_st")))
    observed = diff(F.col("_st.sa"), F.col("_st.na"), F.col("_st.s"), F.col("_st.n"))
    per = per.withColumn("stat", diff(F.col("sa"), F.col("_st.na"), F.col("_st.s"),
                                      F.col("_st.n")))
    out = per.agg(F.count_if(F.col("stat") >= observed).alias("c"),
                  F.first(observed).alias("observed"))
    return out.select("observed", "c",
                      ((F.col("c") + 1) / F.lit(shuffles + 1)).alias("p_value"))


# --- Reference SQL (DuckDB) stating what the jobs above return ------------

_REVIEWS = r"""
SELECT s.split, x.line_no, x.line AS text, CAST(trim(y.line) AS DOUBLE) AS label
FROM (VALUES ('train', 'reviews_train_text', 'reviews_train_label'),
             ('test', 'reviews_test_text', 'reviews_test_label')) s(split, tf, lf)
JOIN corpus_lines x ON x.file = s.tf
JOIN corpus_lines y ON y.file = s.lf AND y.line_no = x.line_no
WHERE trim(y.line) IN ('0', '1')
"""

_LTOK = f"""
SELECT split, line_no, label,
       list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda t: t <> '') AS toks
FROM ({_REVIEWS})
"""

TF_IDF_FEATURES_SQL = f"""
WITH t AS (SELECT split, line_no, unnest(toks) AS tok FROM ({_LTOK})),
c AS (SELECT split, line_no,
             CAST(('0x' || substr(md5(tok), 1, 8))::BIGINT % 2000 AS INTEGER) AS bucket,
             count(*) AS n FROM t GROUP BY 1, 2, 3),
d AS (SELECT bucket, count(*) AS df FROM c WHERE split = 'train' GROUP BY bucket),
n AS (SELECT count(*) AS n FROM ({_REVIEWS}) WHERE split = 'train')
SELECT c.split, c.line_no, c.bucket, c.n * ln((n.n + 1) / (coalesce(d.df, 0) + 1)) AS value
FROM c LEFT JOIN d ON d.bucket = c.bucket, n
"""

CONCORDANCE_SQL = f"""
WITH t AS (SELECT split, line_no,
                  list_filter(regexp_split_to_array(text, '\\s+'), lambda t: t <> '') AS toks
           FROM ({_REVIEWS})),
i AS (SELECT split, line_no, toks, unnest(generate_series(1, len(toks))) AS i FROM t
      WHERE len(toks) > 0)
SELECT split, line_no, CAST(i - 1 AS INTEGER) AS pos,
       array_to_string(toks[greatest(i - 5, 1):i - 1], ' ') AS "left", toks[i] AS token,
       array_to_string(toks[i + 1:i + 5], ' ') AS "right"
FROM i WHERE lower(toks[i]) = 'good'
"""

OPINION_VOTE_SQL = f"""
WITH w AS (SELECT list_name, entry FROM word_lists WHERE list_name IN ('positive', 'negative')),
t AS (SELECT split, line_no, unnest(toks) AS tok FROM ({_LTOK})),
c AS (SELECT r.split, r.line_no,
             (SELECT count(*) FROM t JOIN (SELECT DISTINCT entry FROM w
                                           WHERE list_name = 'positive') p ON p.entry = t.tok
              WHERE t.split = r.split AND t.line_no = r.line_no) AS pos_count,
             (SELECT count(*) FROM t JOIN (SELECT DISTINCT entry FROM w
                                           WHERE list_name = 'negative') n ON n.entry = t.tok
              WHERE t.split = r.split AND t.line_no = r.line_no) AS neg_count
      FROM ({_REVIEWS}) r)
SELECT split, line_no, pos_count, neg_count,
       CASE WHEN pos_count > neg_count THEN 'Positive'
            WHEN pos_count < neg_count THEN 'Negative' ELSE 'Neutral' END AS label
FROM c
"""

_VOCAB = f"""
SELECT word FROM (SELECT tok AS word, count(*) AS n
                  FROM (SELECT unnest(toks) AS tok FROM ({_LTOK}) WHERE split = 'train')
                  GROUP BY tok HAVING count(*) > 1)
ORDER BY n DESC, word LIMIT 200
"""

PRESENCE_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT split, line_no, unnest(toks) AS word FROM ({_LTOK}))
SELECT split, line_no, 'contains(' || word || ')' AS feature
FROM t WHERE word IN ({_VOCAB})
"""

SMOOTHED_PROBABILITIES_SQL = f"""
WITH t AS (SELECT unnest(toks) AS token FROM ({_LTOK}) WHERE split = 'train'),
c AS (SELECT token, count(*) AS count FROM t GROUP BY token),
s AS (SELECT sum(count) AS n, count(*) AS bins FROM c)
SELECT token, count, count / n AS mle, (count + 1) / (n + bins) AS laplace,
       (count + 0.5) / (n + 0.5 * bins) AS ele
FROM c, s
"""

RANK_CORRELATION_SQL = f"""
WITH a AS (SELECT tok, count(*) AS a FROM (SELECT unnest(toks) AS tok FROM ({_LTOK})
                                           WHERE split = 'train') GROUP BY tok),
b AS (SELECT tok, count(*) AS b FROM (SELECT unnest(toks) AS tok FROM ({_LTOK})
                                      WHERE split = 'test') GROUP BY tok),
s AS (SELECT a.tok, a.a, b.b FROM a JOIN b ON a.tok = b.tok),
r AS (SELECT rank() OVER (ORDER BY a DESC) AS ra, rank() OVER (ORDER BY b DESC) AS rb FROM s)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 THEN 0.0
            ELSE 1 - 6 * sum((ra - rb) * (ra - rb)) / (count(*) * (count(*) * count(*) - 1.0))
       END AS rho
FROM r
"""

PERMUTATION_TEST_SQL = f"""
WITH l AS (SELECT line_no, label, len(toks) AS len FROM ({_LTOK}) WHERE split = 'train'),
st AS (SELECT count(*) FILTER (WHERE label = 1) AS na, count(*) AS n,
              sum(len) FILTER (WHERE label = 1) AS sa, sum(len) AS s FROM l),
sh AS (SELECT s_id, l.line_no, l.len,
              row_number() OVER (PARTITION BY s_id ORDER BY
                ('0x' || substr(md5('0:' || s_id || ':' || l.line_no), 1, 8))::BIGINT,
                l.line_no) AS pos
       FROM l, range(1, 1000) r(s_id)),
per AS (SELECT s_id, sum(CASE WHEN pos <= st.na THEN len ELSE 0 END) AS sa
        FROM sh, st GROUP BY s_id),
o AS (SELECT abs(sa / na - (s - sa) / (n - na)) AS observed FROM st)
SELECT o.observed, count(*) FILTER (WHERE abs(per.sa / st.na - (st.s - per.sa) / (st.n - st.na))
                                    >= o.observed) AS c,
       (count(*) FILTER (WHERE abs(per.sa / st.na - (st.s - per.sa) / (st.n - st.na))
                         >= o.observed) + 1) / 1000.0 AS p_value
FROM per, st, o GROUP BY o.observed
"""


def merged_feature_extractors(spark: SparkSession, data_dir: str,
                              extractors: dict | None = None) -> DataFrame:
    """One merged feature map per labelled review line.

    By default: word presence, bigram presence, negation-scope words and
    length features, each under its own key prefix.
    """
    from tidings.operators import extractors as X

    if extractors is None:
        extractors = {"unigram": X.unigram_presence(), "bigram": X.bigram_presence(),
                      "negation": X.negated_unigrams(mark_negation),
                      "length": X.length_features()}
    lines = reviews(spark, data_dir).withColumn("_t", whitespace_tokens(F.col("text")))
    # Tokens are bound once so the extractors do not re-split the text.
    merged = F.element_at(F.transform(F.array("_t"), lambda t: X.extract_features(
        t, extractors)), 1)
    return lines.select("split", "line_no", "label", merged.alias("features"))
