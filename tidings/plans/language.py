"""Jobs over tagged sentences, translation pairs and coder annotations.

Sentences are short and bounded, so per-sentence work (a tagging fold, a
Viterbi path, n-gram clipping) runs inside one row or one small group;
everything that grows with the corpus -- tag counts, emission tables,
translation tables, agreement tallies -- is a keyed Spark aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.hashing import h
from tidings.plans.treebank import attachment_scores, treebank_tokens
from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

DEFAULT_TAG = "NN"
START = ""
HELD_OUT_ONE_IN = 5
# Upper bounds on the small tables shipped to every row or task.
MAX_TAGS = 1_000
MAX_CODERS = 200
MAX_LABELS = 1_000


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (see ``features._bind``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


# --- tagged sentences ---------------------------------------------------------------

def tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged tokens, each position once, with ``held_out`` for one document in five."""
    tok = read_table(spark, data_dir, "tagged_tokens").dropDuplicates(
        ["doc_id", "sent_id", "pos"])
    return tok.withColumn(
        "held_out", h(F.lit("tag:"), F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0)


def _best_tag(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent tag per key; ties go to the tag first in code-point order."""
    return counts.groupBy(*keys).agg(
        F.min_by("tag", F.struct((-F.col("n")).alias("m"), F.col("tag"))).alias("best"))


def _small_list(df: DataFrame, col: str, limit: int, what: str) -> Column:
    return df.select(F.when(F.count_distinct(col) <= limit,
                            F.array_sort(F.collect_set(col)))
                     .otherwise(F.raise_error(F.lit(f"too many {what}")))).scalar()


def tag_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backoff tagger: (previous tag, token) bigram, then token unigram, then ``NN``,
    learned on four documents in five and applied to the fifth."""
    tok = tagged_tokens(spark, data_dir)
    return backoff_tagger(tok.where(~F.col("held_out")), tok.where(F.col("held_out")))


def backoff_tagger(train: DataFrame, test: DataFrame, affix: int | None = None,
                   patterns: list[tuple[str, str]] | None = None,
                   default: str = DEFAULT_TAG, tag_map: dict[str, str] | None = None
                   ) -> DataFrame:
    """Tag ``test`` sentences with stages learned from ``train``
    (``doc_id, sent_id, pos, token, tag``).

    Stages, first match wins: the commonest tag of (previous tag, token),
    of the token, of the token's last ``affix`` characters (when given), the
    first matching ``(regex, tag)`` pattern (when given), then ``default``.
    Ties go to the tag first in code-point order.  ``tag_map`` maps training
    tags to another tag set first.  Each test token gets its choice for every
    possible previous tag by equi-joins; a left-to-right fold over each
    sentence then follows the predicted tags.
    """
    if tag_map:
        mapping = F.create_map(*[x for k, v in tag_map.items() for x in (F.lit(k), F.lit(v))])
        train = train.withColumn("tag", F.coalesce(F.try_element_at(mapping, F.col("tag")),
                                                   F.col("tag")))
    spark = train.sparkSession
    sent = Window.partitionBy("doc_id", "sent_id").orderBy("pos")
    train = train.withColumn("prev", F.coalesce(F.lag("tag").over(sent), F.lit(START)))
    bigram = _best_tag(train.groupBy("prev", "token", "tag").agg(F.count("*").alias("n")),
                       ["prev", "token"]).withColumnRenamed("best", "by_bigram")
    unigram = _best_tag(train.groupBy("token", "tag").agg(F.count("*").alias("n")),
                        ["token"]).withColumnRenamed("best", "by_unigram")
    fixed = [default] + [t for _, t in (patterns or [])]
    tags = _small_list(train.select("tag").union(spark.createDataFrame(
        [(t,) for t in fixed], "tag string")), "tag", MAX_TAGS, "tags")
    options = (test.select("doc_id", "sent_id", "pos", "token",
                           F.explode(F.concat(F.array(F.lit(START)), tags)).alias("prev"))
               .join(bigram, ["prev", "token"], "left")
               .join(unigram, "token", "left"))
    stages = [F.col("by_bigram"), F.col("by_unigram")]
    if affix:
        suffix = F.expr(f"substring(token, -{affix}, {affix})")
        by_affix = _best_tag(train.where(F.length("token") > affix)
                             .groupBy(suffix.alias("suffix"), "tag").agg(F.count("*").alias("n")),
                             ["suffix"]).withColumnRenamed("best", "by_affix")
        options = options.withColumn("suffix", F.when(F.length("token") > affix, suffix)).join(
            by_affix, "suffix", "left")
        stages.append(F.col("by_affix"))
    if patterns:
        rule = None
        for regex, tag in reversed(patterns):
            rule = F.when(F.col("token").rlike(regex), F.lit(tag)) if rule is None else \
                F.when(F.col("token").rlike(regex), F.lit(tag)).otherwise(rule)
        stages.append(rule)
    options = options.withColumn("choice", F.coalesce(*stages, F.lit(default)))
    per_token = options.groupBy("doc_id", "sent_id", "pos").agg(
        F.map_from_entries(F.collect_list(F.struct("prev", "choice"))).alias("next"))
    rows = test.join(per_token, ["doc_id", "sent_id", "pos"])

    def by_pos(a, b):
        return F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0)

    sentences = rows.groupBy("doc_id", "sent_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token", F.col("tag").alias("gold"),
                                             "next")), by_pos).alias("s"))

    def step(acc, t):
        p = t["next"][acc["prev"]]
        return F.struct(p.alias("prev"), F.array_append(acc["out"], p).alias("out"))

    init = F.struct(F.lit(START).alias("prev"), F.array().cast("array<string>").alias("out"))
    tagged = sentences.select("doc_id", "sent_id", "s",
                              F.aggregate("s", init, step)["out"].alias("pred"))
    out = tagged.select("doc_id", "sent_id", F.explode(F.arrays_zip("s", "pred")).alias("z"))
    return out.select("doc_id", "sent_id", F.col("z.s.pos").alias("pos"),
                      F.col("z.s.token").alias("token"), F.col("z.s.gold").alias("gold"),
                      F.col("z.pred").alias("predicted"))


HMM_GAMMA = 0.1


def _viterbi(tags: list[str], log_start: np.ndarray, log_trans: np.ndarray):
    def decode(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        emis = np.stack([np.asarray(e, dtype=float) for e in pdf["log_emit"]])
        n, k = emis.shape
        score = log_start + emis[0]
        paths = [[j] for j in range(k)]
        for i in range(1, n):
            new_score = np.empty(k)
            new_paths = []
            for j in range(k):
                cand = score + log_trans[:, j]
                best = cand.max()
                # Exact ties go to the path first in code-point order of its tags.
                tied = [p for p in range(k) if cand[p] == best]
                p = min(tied, key=lambda q: [tags[x] for x in paths[q]])
                new_score[j] = best + emis[i, j]
                new_paths.append(paths[p] + [j])
            score, paths = new_score, new_paths
        best = score.max()
        tied = [j for j in range(k) if score[j] == best]
        j = min(tied, key=lambda q: [tags[x] for x in paths[q]])
        return pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(),
                             "sent_id": pdf["sent_id"].to_numpy(),
                             "pos": pdf["pos"].to_numpy(), "token": pdf["token"].to_numpy(),
                             "predicted": [tags[x] for x in paths[j]]})

    return decode


def hmm_tagger(spark: SparkSession, data_dir: str, gamma: float = HMM_GAMMA) -> DataFrame:
    """Supervised HMM with Lidstone (+0.1) start, transition and emission tables,
    decoded by the most probable tag path per held-out sentence.

    Start and transition tables are tags x tags and ship to the decoding
    tasks; the emission table grows with the vocabulary, so each held-out
    token's emission row is joined to it before decoding.
    """
    tok = tagged_tokens(spark, data_dir)
    sent = Window.partitionBy("doc_id", "sent_id").orderBy("pos")
    train = tok.where(~F.col("held_out")).withColumn("prev", F.lag("tag").over(sent))
    train = train.persist()
    tag_rows = train.select("tag").distinct().orderBy("tag").limit(MAX_TAGS + 1).collect()
    if len(tag_rows) > MAX_TAGS:
        raise ValueError("too many tags")
    tags = [r["tag"] for r in tag_rows]
    k = len(tags)
    index = {t: i for i, t in enumerate(tags)}
    starts = dict(train.where(F.col("prev").isNull()).groupBy("tag").count().collect())
    n_sent = sum(starts.values())
    log_start = np.log((np.array([starts.get(t, 0) for t in tags], dtype=float) + gamma)
                       / (n_sent + gamma * k))
    trans = np.zeros((k, k))
    for r in (train.where(F.col("prev").isNotNull()).groupBy("prev", "tag").count()
              .collect()):
        trans[index[r["prev"]], index[r["tag"]]] = r["count"]
    log_trans = np.log((trans + gamma) / (trans.sum(axis=1, keepdims=True) + gamma * k))
    vocab = train.select(F.count_distinct("token")).first()[0]
    tag_totals = train.groupBy("tag").agg(F.count("*").alias("total"))
    emit = (train.groupBy("token", "tag").agg(F.count("*").alias("n")))
    test = tok.where(F.col("held_out")).select("doc_id", "sent_id", "pos", "token")
    tag_arr = F.array(*[F.lit(t) for t in tags])
    cells = (test.select("doc_id", "sent_id", "pos", "token",
                         F.posexplode(tag_arr).alias("ti", "tag"))
             .join(emit, ["token", "tag"], "left")
             .join(F.broadcast(tag_totals), "tag")
             .withColumn("lp", F.log((F.coalesce(F.col("n"), F.lit(0)) + gamma)
                                     / (F.col("total") + gamma * vocab))))
    rows = cells.groupBy("doc_id", "sent_id", "pos", "token").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ti", "lp"))),
                    lambda x: x["lp"]).alias("log_emit"))
    train.unpersist()
    ship_package(spark)
    return rows.groupBy("doc_id", "sent_id").applyInPandas(
        _viterbi(tags, log_start, log_trans),
        "doc_id bigint, sent_id int, pos int, token string, predicted string")


# Tag codes of the noun-phrase pattern: optional DT, any JJ, one or more nouns.
# Ten digits hold every array index.
NOUN_TAGS = ["NN", "NNS", "NNP"]
CHUNK_PATTERN = r"(?:D\d{10})?+(?:J\d{10})*+(?:N\d{10})++"


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun-phrase chunks ``DT? JJ* (NN|NNS|NNP)+`` per sentence, counted by phrase.

    Each token becomes a one-letter tag code plus its index, so one regular
    expression finds the leftmost-longest chunks of a sentence in the JVM.
    """
    tok = read_table(spark, data_dir, "tagged_tokens").dropDuplicates(
        ["doc_id", "sent_id", "pos"])
    sentences = tok.groupBy("doc_id", "sent_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token", "tag"))).alias("s"))

    def code(t):
        return (F.when(t == "DT", "D").when(t == "JJ", "J")
                .when(t.isin(NOUN_TAGS), "N").otherwise("x"))

    coded = sentences.select("s", F.array_join(F.transform(
        "s", lambda x, i: F.concat(code(x["tag"]), F.lpad(i.cast("string"), 10, "0"))), "")
        .alias("codes"))
    chunks = coded.select("s", F.explode(F.regexp_extract_all(
        "codes", F.lit(f"({CHUNK_PATTERN})"), 1)).alias("chunk"))
    words = chunks.select(F.transform(
        F.filter(F.regexp_extract_all("chunk", F.lit(r"([DJN])(\d{10})"), 0),
                 lambda c: ~c.startswith("D")),
        lambda c: F.lower(F.element_at(F.col("s"), F.substring(c, 2, 10).cast("int") + 1)
                          ["token"])).alias("w"))
    return words.groupBy(F.array_join("w", " ").alias("phrase")).agg(
        F.count("*").alias("count"))


# --- translation pairs ------------------------------------------------------------

def _pairs(spark, data_dir, with_hypothesis=True) -> DataFrame:
    p = read_table(spark, data_dir, "sentence_pairs")
    return p.where(F.col("hypothesis").isNotNull()) if with_hypothesis else p


def overlap_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and extra lower-cased words between each reference and its candidate."""
    p = _pairs(spark, data_dir)
    a = F.array_distinct(F.transform("target", F.lower))
    b = F.array_distinct(F.transform("hypothesis", F.lower))
    return p.select("pair_id", F.size(F.array_intersect(a, b)).alias("overlap"),
                    F.size(F.array_except(b, a)).alias("hyp_extra"),
                    F.size(F.array_except(a, b)).alias("text_extra"))


def _code_points(tokens: Column, vocab: Column) -> Column:
    """Each token as one CJK code point (by its index in ``vocab``), joined to a string,
    so that character edit distance equals token edit distance."""
    def char(t):
        cp = F.array_position(vocab, t) + F.lit(0x4E00 - 1)
        b1 = F.lit(0xE0) + F.shiftright(cp, 12)
        b2 = F.lit(0x80) + (F.shiftright(cp, 6) % 64)
        b3 = F.lit(0x80) + (cp % 64)
        hexed = F.concat(*[F.lpad(F.hex(b), 2, "0") for b in (b1, b2, b3)])
        return F.decode(F.unhex(hexed), "UTF-8")
    return F.array_join(F.transform(tokens, char), "")


def masi_distance(size_a: Column, size_b: Column, shared: Column, union: Column) -> Column:
    """MASI distance of two sets by their sizes and those of their intersection and union."""
    part = (F.when((shared == size_a) & (shared == size_b), 1.0)
            .when((shared == size_a) | (shared == size_b), 0.67).when(shared > 0, 0.33).otherwise(0.0))
    return F.when(union == 0, 0.0).otherwise(1.0 - F.try_divide(shared, union) * part)


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token edit distance and binary, Jaccard and MASI set distances per pair."""
    p = _pairs(spark, data_dir)
    vocab = F.array_distinct(F.concat("target", "hypothesis"))
    edit = _bind(vocab, lambda v: F.levenshtein(_code_points(F.col("target"), v),
                                                _code_points(F.col("hypothesis"), v)))
    a, b = F.array_distinct("target"), F.array_distinct("hypothesis")
    sets = p.select("pair_id", edit.alias("edit"), F.size(a).alias("na"),
                    F.size(b).alias("nb"), F.size(F.array_intersect(a, b)).alias("ni"),
                    F.size(F.array_union(a, b)).alias("nu"))
    same = (F.col("ni") == F.col("na")) & (F.col("ni") == F.col("nb"))
    ratio = F.when(F.col("nu") == 0, F.lit(1.0)).otherwise(F.col("ni") / F.col("nu"))
    return sets.select("pair_id", F.col("edit").cast("int"),
                       F.when(same, 0.0).otherwise(1.0).alias("binary"),
                       (1.0 - ratio).alias("jaccard"),
                       masi_distance(*map(F.col, ("na", "nb", "ni", "nu"))).alias("masi"))


def _ngrams(tokens: Column, n: int) -> Column:
    size = F.size(tokens)
    return F.when(size >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(tokens, i, n), "\u0001"))).otherwise(
        F.array().cast("array<string>"))


def _clipped(hyp: Column, ref: Column) -> Column:
    """Sum over distinct hypothesis n-grams of min(count in hypothesis, count in reference)."""
    def body(pair):
        hs, rs = pair["h"], pair["r"]
        return F.aggregate(F.array_distinct(hs), F.lit(0), lambda acc, g: acc + F.least(
            F.size(F.filter(hs, lambda x: x == g)), F.size(F.filter(rs, lambda x: x == g))))
    return _bind(F.struct(hyp.alias("h"), ref.alias("r")), body)


def bleu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence BLEU (orders 1-4, uniform weights) with the brevity penalty."""
    p = _pairs(spark, data_dir)
    cols = []
    for n in range(1, 5):
        hyp = _ngrams(F.col("hypothesis"), n)
        total = F.size(hyp)
        cols.append(F.when(total > 0, _clipped(hyp, _ngrams(F.col("target"), n)) / total)
                    .otherwise(0.0).alias(f"p{n}"))
    c, r = F.size("hypothesis"), F.size("target")
    bp = F.when(c == 0, 0.0).when(c > r, 1.0).otherwise(F.exp(1 - r / c)).alias("bp")
    scored = p.select("pair_id", *cols, bp)
    ps = [F.col(f"p{n}") for n in range(1, 5)]
    any_zero = ps[0] == 0
    for q in ps[1:]:
        any_zero = any_zero | (q == 0)
    logs = sum((0.25 * F.log(F.when(q > 0, q))) for q in ps)
    return scored.select("pair_id", *ps, "bp",
                         F.when(any_zero, 0.0).otherwise(F.col("bp") * F.exp(logs))
                         .alias("bleu"))


NULL_WORD = "<null>"
IBM1_ITERATIONS = 5


def _link_table(pairs: DataFrame, src_col: str = "source", tgt_col: str = "target") -> DataFrame:
    """Every (pair, target position, source token) link, null source word included."""
    src = pairs.select("pair_id", F.concat(F.array(F.lit(NULL_WORD)), src_col).alias("src"),
                       F.col(tgt_col).alias("tgt"))
    tgt = src.select("pair_id", "src", F.posexplode("tgt").alias("fpos", "f"))
    return tgt.select("pair_id", "fpos", "f", F.explode("src").alias("e"))


def reestimate(links: DataFrame, t: DataFrame) -> DataFrame:
    """One EM step: new ``(e, f, t)`` from a link table and the probabilities ``t`` before.

    Both sides of every join grow with the corpus and compress well, so they
    are merged: sent whole to each task they would take many times their size
    on disk.
    """
    z = F.sum("t").over(Window.partitionBy("pair_id", "fpos"))
    counts = (links.join(t.hint("merge"), ["e", "f"]).select("e", "f", (F.col("t") / z).alias("share"))
              .groupBy("e", "f").agg(F.sum("share").alias("c")))
    totals = counts.groupBy("e").agg(F.sum("c").alias("ce"))
    return counts.join(totals.hint("merge"), "e").select("e", "f", (F.col("c") / F.col("ce")).alias("t"))


def ibm1(links: DataFrame, iterations: int = IBM1_ITERATIONS) -> DataFrame:
    """EM for IBM Model 1 over a link table; returns ``(e, f, t)``.

    Each iteration is one pass of joins and aggregates; the table is
    checkpointed between iterations to cut lineage.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint(eager=True)
    n_targets = links.select(F.count_distinct("f")).first()[0]
    t = links.select("e", "f").distinct().withColumn("t", F.lit(1.0 / max(n_targets, 1)))
    for _ in range(iterations):
        t = reestimate(links, t).checkpoint(eager=True)
    return t


def word_alignment_ibm1(spark: SparkSession, data_dir: str,
                        iterations: int = IBM1_ITERATIONS) -> DataFrame:
    """IBM Model 1 translation probabilities t(target | source) by EM, null word included."""
    pairs = _pairs(spark, data_dir, with_hypothesis=False)
    t = ibm1(_link_table(pairs), iterations)
    return t.select(F.col("e").alias("source_word"), F.col("f").alias("target_word"),
                    F.col("t").alias("prob"))


def viterbi_links(pairs: DataFrame, t: DataFrame, src_col: str, tgt_col: str) -> DataFrame:
    """Most probable source position of every target token, ``(pair_id, fpos, epos)``.

    Ties go to the first position; a token whose best source is the null
    word has no link.
    """
    src = pairs.select("pair_id", F.posexplode(F.concat(F.array(F.lit(NULL_WORD)), src_col))
                       .alias("epos", "e"))
    tgt = pairs.select("pair_id", F.posexplode(tgt_col).alias("fpos", "f"))
    cand = tgt.join(src.hint("merge"), "pair_id").join(t.hint("merge"), ["e", "f"])
    # Probabilities are rounded before the argmax so that sums taken in a
    # different order (another partitioning) cannot flip a near tie.
    best = cand.groupBy("pair_id", "fpos").agg(
        F.min_by("epos", F.struct((-F.round("t", 12)).alias("m"), F.col("epos"))).alias("epos"))
    return best.where(F.col("epos") > 0).select("pair_id", "fpos", (F.col("epos") - 1)
                                                 .alias("epos"))


def link_accuracy(spark: SparkSession, data_dir: str, iterations: int = IBM1_ITERATIONS) -> DataFrame:
    """How well predicted links agree with those drawn by hand.

    Word links of IBM Model 1 are compared with the hand-drawn ones of the
    pairs that have any (``aer``), the parser's heads with the annotated ones
    (``uas``, ``las``).
    """
    gold = read_table(spark, data_dir, "word_links").dropDuplicates(["pair_id", "source_pos", "target_pos"])
    pairs = _pairs(spark, data_dir, with_hypothesis=False)
    linked = pairs.join(gold.select("pair_id").hint("merge"), "pair_id", "left_semi")
    predicted = viterbi_links(linked, ibm1(_link_table(pairs), iterations), "source", "target").select(
        "pair_id", F.col("epos").alias("source_pos"), F.col("fpos").alias("target_pos"))
    scores = attachment_scores(treebank_tokens(spark, data_dir)).select(F.struct("*")).scalar()
    return alignment_error(gold, predicted).withColumn("s", scores).select("*", "s.*").drop("s")


def alignment_error(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Alignment error rate of ``predicted`` links against sure and possible ``gold`` ones.

    ``aer = 1 - (|A & S| + |A & P|) / (|A| + |S|)``; sure links are possible ones too.
    """
    links = gold.join(predicted.withColumn("found", F.lit(True)), ["pair_id", "source_pos", "target_pos"], "full")
    known = F.col("sure").isNotNull()
    return links.agg(
        F.count("found").alias("predicted_links"), F.count_if("sure").alias("sure_links"),
        F.count_if(known).alias("possible_links"),
        (1.0 - F.try_divide(F.count_if(F.col("found") & F.col("sure")) + F.count_if(F.col("found") & known),
                            F.count("found") + F.count_if("sure"))).alias("aer"))


# --- coder agreement -------------------------------------------------------------

def _pair_tallies(ann: DataFrame):
    """Per coder pair over shared items: shared count, equal count and each
    coder's label counts, in one aggregation over items pivoted to one column
    per coder.  Returns ``(labels, pairs, row)``."""
    coders = [r[0] for r in ann.select("coder").distinct().orderBy("coder")
              .limit(MAX_CODERS + 1).collect()]
    labels = [r[0] for r in ann.select("label").distinct().orderBy("label")
              .limit(MAX_LABELS + 1).collect()]
    if len(coders) > MAX_CODERS or len(labels) > MAX_LABELS:
        raise ValueError("too many coders or labels for pairwise agreement")
    wide = ann.groupBy("item").pivot("coder", coders).agg(F.first("label"))
    pairs = [(a, b) for i, a in enumerate(coders) for b in coders[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        both = ca.isNotNull() & cb.isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.count_if(both & (ca == cb)).alias(f"eq{i}")]
        for j, lab in enumerate(labels):
            aggs += [F.count_if(both & (ca == lab)).alias(f"a{i}_{j}"),
                     F.count_if(both & (cb == lab)).alias(f"b{i}_{j}")]
    row = wide.agg(*aggs).first() if aggs else None
    return labels, pairs, row


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed agreement, Cohen's kappa and Scott's pi (means over coder pairs) and
    Krippendorff's alpha (nominal), in one row.

    Items are pivoted to one column per coder, so every coder pair is scored
    in one aggregation pass without pairing rows.
    """
    ann = read_table(spark, data_dir, "annotations").dropDuplicates(["coder", "item"])
    ann = ann.persist()
    labels, pairs, row = _pair_tallies(ann)
    ao, kappa, pi = [], [], []
    for i in range(len(pairs)):
        n = row[f"n{i}"]
        if not n:
            continue
        o = row[f"eq{i}"] / n
        sa = [row[f"a{i}_{j}"] / n for j in range(len(labels))]
        sb = [row[f"b{i}_{j}"] / n for j in range(len(labels))]
        ae_k = sum(x * y for x, y in zip(sa, sb))
        ae_p = sum(((x + y) / 2) ** 2 for x, y in zip(sa, sb))
        ao.append(o)
        kappa.append((o - ae_k) / (1 - ae_k) if ae_k != 1 else None)
        pi.append((o - ae_p) / (1 - ae_p) if ae_p != 1 else None)

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    per_item = ann.groupBy("item", "label").agg(F.count("*").alias("c")).groupBy("item").agg(
        F.sum("c").alias("m"), F.sum(F.col("c") * F.col("c")).alias("sq"))
    multi = per_item.where(F.col("m") >= 2)
    label_totals = (ann.join(multi.select("item"), "item").groupBy("label")
                    .agg(F.count("*").alias("nl")))
    nsq = label_totals.agg(F.sum(F.col("nl") * F.col("nl"))).scalar()
    alpha_parts = multi.agg(
        F.sum("m").alias("n"),
        F.sum((F.col("m") * F.col("m") - F.col("sq")) / (F.col("m") - 1)).alias("do_sum")
    ).withColumn("nsq", nsq)
    ap = alpha_parts.first()
    alpha = None
    if ap["n"] and ap["n"] > 1:
        n = float(ap["n"])
        d_o = ap["do_sum"] / n
        d_e = (n * n - ap["nsq"]) / (n * (n - 1))
        alpha = 1.0 - d_o / d_e if d_e else None
    ann.unpersist()
    return spark.createDataFrame([(mean(ao), mean(kappa), mean(pi), alpha)],
                                 "ao double, kappa double, pi double, alpha double")


#: Feelings that a sentiment label stands for; any other label stands for itself alone.
FEELINGS = {"Positive": ["positive"], "Negative": ["negative"], "Confused": ["positive", "negative"], "Neutral": []}


def label_distance(a: str, b: str) -> Column:
    """MASI distance of the feelings that two label columns stand for."""
    def feelings(label: str) -> Column:
        known = F.create_map(*(x for name, parts in FEELINGS.items()
                               for x in (F.lit(name), F.array(*map(F.lit, parts)).cast("array<string>"))))
        return F.coalesce(F.try_element_at(known, F.col(label)), F.array(label))
    x, y = feelings(a), feelings(b)
    return masi_distance(F.size(x), F.size(y), F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y)))


def weighted_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted kappa (mean over coder pairs) and Krippendorff's alpha under :func:`label_distance`."""
    ann = read_table(spark, data_dir, "annotations").dropDuplicates(["coder", "item"])
    a, b = (ann.select("item", F.col("coder").alias(f"coder_{x}"), F.col("label").alias(x)) for x in "ab")
    coders = ["coder_a", "coder_b"]
    both = a.join(b, "item").where("coder_a < coder_b").groupBy(*coders, "a", "b").agg(F.count("*").alias("n"))
    observed = both.groupBy(*coders).agg(F.sum("n").alias("items"), F.sum(F.col("n") * label_distance("a", "b")).alias("seen"))
    expected = (both.groupBy(*coders, "a").agg(F.sum("n").alias("na"))
                .join(both.groupBy(*coders, "b").agg(F.sum("n").alias("nb")), coders)
                .groupBy(*coders).agg(F.sum(F.col("na") * F.col("nb") * label_distance("a", "b")).alias("chance")))
    kappa = observed.join(expected.where("chance > 0"), coders).agg(
        F.avg(1 - F.col("seen") * F.col("items") / F.col("chance")).alias("weighted_kappa"))

    labels = ann.groupBy("item", "label").agg(F.count("*").alias("c"))
    shared = labels.groupBy("item").agg(F.sum("c").alias("m")).where("m > 1")
    labels = labels.join(shared, "item")
    x, y = (labels.select("item", "m", F.col("label").alias(s), F.col("c").alias(f"c{s}")) for s in "ab")
    apart = x.join(y.drop("m"), "item").select(
        F.sum(F.col("ca") * F.col("cb") * label_distance("a", "b") / (F.col("m") - 1))).scalar()
    # One row per label: the pairs of labels are as few.
    totals = labels.groupBy("label").agg(F.sum("c").alias("n"))
    x, y = (totals.select(F.col("label").alias(s), F.col("n").alias(f"n{s}")) for s in "ab")
    chance = x.crossJoin(y).select(F.sum(F.col("na") * F.col("nb") * label_distance("a", "b"))).scalar()
    judged = totals.select(F.sum("n")).scalar()
    return kappa.select("weighted_kappa", (1 - F.try_divide(apart * (judged - 1), chance)).alias("alpha"))


# Reference SQL (DuckDB) of the shared and extra words per pair.
OVERLAP_MATCH_SQL = r"""
WITH p AS (
  SELECT pair_id,
         list_distinct(list_transform(target, lambda x: lower(x))) AS a,
         list_distinct(list_transform(hypothesis, lambda x: lower(x))) AS b
  FROM sentence_pairs WHERE hypothesis IS NOT NULL)
SELECT pair_id,
       len(list_filter(b, lambda x: list_contains(a, x)))::INTEGER AS overlap,
       len(list_filter(b, lambda x: NOT list_contains(a, x)))::INTEGER AS hyp_extra,
       len(list_filter(a, lambda x: NOT list_contains(b, x)))::INTEGER AS text_extra
FROM p
"""


def agreement_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coder pair over shared items: items, observed agreement, Bennett's S,
    Cohen's kappa and Scott's pi; plus a row ``*`` with the Davies-Fleiss
    multi-coder kappa (observed and expected agreement averaged over pairs).

    One aggregation pass over items pivoted to one column per coder; the
    small per-pair tallies are finished on the driver (bounded by the number
    of coders and labels).
    """
    ann = read_table(spark, data_dir, "annotations").dropDuplicates(["coder", "item"]).persist()
    labels, pairs, row = _pair_tallies(ann)
    ann.unpersist()
    out, aos, aes = [], [], []
    q = len(labels)
    for i, (a, b) in enumerate(pairs):
        n = row[f"n{i}"]
        if not n:
            continue
        ao = row[f"eq{i}"] / n
        sa = [row[f"a{i}_{j}"] / n for j in range(q)]
        sb = [row[f"b{i}_{j}"] / n for j in range(q)]
        ae_k = sum(x * y for x, y in zip(sa, sb))
        ae_p = sum(((x + y) / 2) ** 2 for x, y in zip(sa, sb))
        s_b = (ao - 1 / q) / (1 - 1 / q) if q > 1 else None
        out.append((a, b, int(n), ao, s_b, (ao - ae_k) / (1 - ae_k) if ae_k != 1 else None,
                    (ao - ae_p) / (1 - ae_p) if ae_p != 1 else None))
        aos.append(ao)
        aes.append(ae_k)
    if aos:
        ao_m, ae_m = sum(aos) / len(aos), sum(aes) / len(aes)
        out.append(("*", "*", None, ao_m, None,
                    (ao_m - ae_m) / (1 - ae_m) if ae_m != 1 else None, None))
    return spark.createDataFrame(out, "coder_a string, coder_b string, items int, ao double, "
                                      "s double, kappa double, pi double")

# Reference SQL (DuckDB) of the noun-phrase chunk counts.
PHRASE_COUNTS_SQL = r"""
WITH t AS (SELECT DISTINCT ON (doc_id, sent_id, pos) * FROM tagged_tokens),
s AS (SELECT doc_id, sent_id,
             list(struct_pack(pos := pos, token := token, tag := tag) ORDER BY pos) AS s
      FROM t GROUP BY 1, 2),
c AS (SELECT s, array_to_string(list_transform(range(1, len(s) + 1), lambda i:
             CASE WHEN s[i].tag = 'DT' THEN 'D' WHEN s[i].tag = 'JJ' THEN 'J'
                  WHEN s[i].tag IN ('NN', 'NNS', 'NNP') THEN 'N' ELSE 'x' END
             || lpad(CAST(i - 1 AS VARCHAR), 5, '0')), '') AS codes FROM s),
k AS (SELECT s, unnest(regexp_extract_all(codes, '(?:D\d{5})?(?:J\d{5})*(?:N\d{5})+'))
             AS chunk FROM c),
w AS (SELECT array_to_string(list_transform(
             list_filter(regexp_extract_all(chunk, '[DJN]\d{5}'), lambda x: x[1] <> 'D'),
             lambda x: lower(s[CAST(x[2:] AS INTEGER) + 1].token)), ' ') AS phrase FROM k)
SELECT phrase, count(*) AS count FROM w GROUP BY 1
"""

# Reference SQL (DuckDB) of sentence BLEU.
BLEU_SCORES_SQL = r"""
WITH p AS (SELECT pair_id, target AS r, hypothesis AS h FROM sentence_pairs
           WHERE hypothesis IS NOT NULL),
o AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(n)),
hg AS (SELECT pair_id, n, array_to_string(h[i:i + n - 1], chr(1)) AS g
       FROM p, o, LATERAL (SELECT unnest(generate_series(1, len(h) - n + 1)) AS i)
       WHERE len(h) >= n),
rg AS (SELECT pair_id, n, array_to_string(r[i:i + n - 1], chr(1)) AS g
       FROM p, o, LATERAL (SELECT unnest(generate_series(1, len(r) - n + 1)) AS i)
       WHERE len(r) >= n),
hc AS (SELECT pair_id, n, g, count(*) AS c FROM hg GROUP BY ALL),
rc AS (SELECT pair_id, n, g, count(*) AS c FROM rg GROUP BY ALL),
clip AS (SELECT hc.pair_id, hc.n, sum(least(hc.c, coalesce(rc.c, 0))) AS m, sum(hc.c) AS tot
         FROM hc LEFT JOIN rc USING (pair_id, n, g) GROUP BY ALL),
pn AS (SELECT p.pair_id, o.n, coalesce(clip.m / clip.tot, 0.0) AS pn
       FROM p, o LEFT JOIN clip ON clip.pair_id = p.pair_id AND clip.n = o.n),
w AS (SELECT pair_id, max(pn) FILTER (WHERE n = 1) AS p1, max(pn) FILTER (WHERE n = 2) AS p2,
             max(pn) FILTER (WHERE n = 3) AS p3, max(pn) FILTER (WHERE n = 4) AS p4
      FROM pn GROUP BY 1),
b AS (SELECT w.*, CASE WHEN len(h) = 0 THEN 0.0 WHEN len(h) > len(r) THEN 1.0
                       ELSE exp(1 - len(r) / len(h)) END AS bp
      FROM w JOIN p USING (pair_id))
SELECT pair_id, p1, p2, p3, p4, bp,
       CASE WHEN least(p1, p2, p3, p4) = 0 THEN 0.0
            ELSE bp * exp(0.25 * (ln(p1) + ln(p2) + ln(p3) + ln(p4))) END AS bleu
FROM b
"""

# Reference SQL (DuckDB) of the coder agreement summary.
ANNOTATOR_AGREEMENT_SQL = r"""
WITH a AS (SELECT DISTINCT ON (coder, item) coder, item, label FROM annotations),
pr AS (SELECT x.coder AS ca, y.coder AS cb, x.label AS la, y.label AS lb
       FROM a x JOIN a y ON x.item = y.item AND x.coder < y.coder),
n AS (SELECT ca, cb, count(*)::DOUBLE AS n, avg(CASE WHEN la = lb THEN 1.0 ELSE 0.0 END) AS ao
      FROM pr GROUP BY 1, 2),
l1 AS (SELECT ca, cb, la AS label, count(*) AS c FROM pr GROUP BY ALL),
l2 AS (SELECT ca, cb, lb AS label, count(*) AS c FROM pr GROUP BY ALL),
lab AS (SELECT coalesce(l1.ca, l2.ca) AS ca, coalesce(l1.cb, l2.cb) AS cb,
               coalesce(l1.c, 0) AS x, coalesce(l2.c, 0) AS y
        FROM l1 FULL JOIN l2 ON l1.ca = l2.ca AND l1.cb = l2.cb AND l1.label = l2.label),
ae AS (SELECT lab.ca, lab.cb, sum(x * y / (n.n * n.n)) AS aek,
              sum(power((x + y) / (2.0 * n.n), 2)) AS aep
       FROM lab JOIN n ON lab.ca = n.ca AND lab.cb = n.cb GROUP BY 1, 2),
k AS (SELECT n.ao, (n.ao - aek) / (1 - aek) AS kappa, (n.ao - aep) / (1 - aep) AS pi
      FROM n JOIN ae ON n.ca = ae.ca AND n.cb = ae.cb),
im AS (SELECT item, label, count(*) AS c FROM a GROUP BY ALL),
it AS (SELECT item, sum(c) AS m, sum(c * c) AS sq FROM im GROUP BY 1 HAVING sum(c) >= 2),
nl AS (SELECT label, count(*) AS nl FROM a WHERE item IN (SELECT item FROM it) GROUP BY 1),
al AS (SELECT sum(m)::DOUBLE AS n, sum((m * m - sq) / (m - 1.0)) AS dosum FROM it),
ns AS (SELECT sum(nl * nl)::DOUBLE AS nsq FROM nl)
SELECT (SELECT avg(ao) FROM k) AS ao, (SELECT avg(kappa) FROM k) AS kappa,
       (SELECT avg(pi) FROM k) AS pi,
       1 - (al.dosum / al.n) / ((al.n * al.n - ns.nsq) / (al.n * (al.n - 1))) AS alpha
FROM al, ns
"""


def _ibm1_sql(iterations: int = IBM1_ITERATIONS) -> str:
    """Reference SQL (DuckDB) of IBM Model 1, with the EM iterations unrolled."""
    steps = []
    for k in range(1, iterations + 1):
        steps.append(f"""
j{k} AS (SELECT l.pair_id, l.fpos, l.e, l.f, t.t FROM links l JOIN t{k - 1} t USING (e, f)),
z{k} AS (SELECT pair_id, fpos, sum(t) AS z FROM j{k} GROUP BY 1, 2),
c{k} AS (SELECT e, f, sum(t / z) AS c FROM j{k} JOIN z{k} USING (pair_id, fpos) GROUP BY 1, 2),
t{k} AS (SELECT e, f, c / sum(c) OVER (PARTITION BY e) AS t FROM c{k})""")
    return f"""
WITH links AS (
  SELECT pair_id, fpos, f, unnest(src) AS e FROM (
    SELECT pair_id, list_prepend('{NULL_WORD}', source) AS src,
           unnest(target) AS f, unnest(range(len(target))) AS fpos
    FROM sentence_pairs)),
t0 AS (SELECT DISTINCT e, f, 1.0 / (SELECT count(DISTINCT f) FROM links) AS t FROM links),
{",".join(steps)}
SELECT e AS source_word, f AS target_word, t AS prob FROM t{iterations}
"""


WORD_ALIGNMENT_IBM1_SQL = _ibm1_sql()

# Reference SQL (DuckDB) of the backoff tagger: a recursive walk along each sentence.
TAG_CORPUS_SQL = r"""
WITH RECURSIVE
t AS (SELECT DISTINCT ON (doc_id, sent_id, pos) doc_id, sent_id, pos, token, tag,
             ('0x' || substr(md5('tag:' || doc_id), 1, 8))::BIGINT % 5 = 0 AS held_out
      FROM tagged_tokens),
tr AS (SELECT *, coalesce(lag(tag) OVER (PARTITION BY doc_id, sent_id ORDER BY pos), '')
                 AS prev FROM t WHERE NOT held_out),
bc AS (SELECT prev, token, tag, count(*) AS n FROM tr GROUP BY ALL),
bi AS (SELECT prev, token, arg_min(tag, (-n, tag)) AS best FROM bc GROUP BY 1, 2),
uc AS (SELECT token, tag, count(*) AS n FROM tr GROUP BY ALL),
un AS (SELECT token, arg_min(tag, (-n, tag)) AS best FROM uc GROUP BY 1),
te AS (SELECT doc_id, sent_id, pos, token, tag AS gold,
              row_number() OVER (PARTITION BY doc_id, sent_id ORDER BY pos) AS k
       FROM t WHERE held_out),
walk(doc_id, sent_id, k, pos, token, gold, predicted) AS (
  SELECT te.doc_id, te.sent_id, te.k, te.pos, te.token, te.gold,
         coalesce(bi.best, un.best, 'NN')
  FROM te LEFT JOIN bi ON bi.prev = '' AND bi.token = te.token
          LEFT JOIN un ON un.token = te.token
  WHERE te.k = 1
  UNION ALL
  SELECT te.doc_id, te.sent_id, te.k, te.pos, te.token, te.gold,
         coalesce(bi.best, un.best, 'NN')
  FROM walk w JOIN te ON te.doc_id = w.doc_id AND te.sent_id = w.sent_id AND te.k = w.k + 1
          LEFT JOIN bi ON bi.prev = w.predicted AND bi.token = te.token
          LEFT JOIN un ON un.token = te.token)
SELECT doc_id, sent_id, pos, token, gold, predicted FROM walk
"""
