"""Sentiment of post texts: emoji classes first, then a lexicon scan.

The lexicon scan is a left-to-right state machine over the token array,
written as one SQL ``aggregate`` fold so that it runs inside the JVM on every
row, in batch and in streaming alike.  The lexicon itself is a bounded input
table, shipped to the rows as one scalar-subquery map (see
:func:`lexicon_map`), so scoring needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import replace_non_ascii, sentiment_tokens

# Emoji classes, as inclusive code-point ranges.
POSITIVE_EMOJI = [(0x1F600, 0x1F60F), (0x1F617, 0x1F61D), (0x1F638, 0x1F63D)]
NEGATIVE_EMOJI = [(0x1F612, 0x1F614), (0x1F616, 0x1F616), (0x1F61E, 0x1F62D),
                  (0x1F630, 0x1F631), (0x1F63E, 0x1F640)]
NEUTRAL_EMOJI = [(0x1F610, 0x1F611), (0x1F62E, 0x1F62F), (0x1F632, 0x1F636)]
CONFUSED_EMOJI = [(0x1F615, 0x1F615)]

# ASCII faces and the polarity each one adds (subjectivity 1).
FACES = {
    "<3": 1.0, ":D": 1.0,
    ":P": 0.75,
    ":)": 0.5, ":-)": 0.5,
    ";)": 0.25,
    ":/": -0.25,
    ":(": -0.75, ":-(": -0.75,
    ":'(": -1.0,
}

# Words that negate the next assessment.
NEGATIONS = ["no", "not", "n't", "never"]

# Label thresholds: below 0 is Negative, up to 0.2 Neutral, above Positive.
NEUTRAL_UPPER = 0.2

# Upper bound on lexicon entries shipped to every row as one map.
MAX_LEXICON_WORDS = 200_000


def emoji_pattern(ranges) -> str:
    """Expression for one character of the given code-point ranges."""
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


def emoji_sentiment(text: Column) -> Column:
    """Sentiment from emoji alone; NULL when the text holds no listed emoji.

    Positive with negative is Confused; otherwise either one wins; else the
    confused emoji gives Confused and a neutral one Neutral.
    """
    pos = text.rlike(emoji_pattern(POSITIVE_EMOJI))
    neg = text.rlike(emoji_pattern(NEGATIVE_EMOJI))
    neu = text.rlike(emoji_pattern(NEUTRAL_EMOJI))
    con = text.rlike(emoji_pattern(CONFUSED_EMOJI))
    return (F.when(pos & neg, "Confused")
            .when(pos, "Positive")
            .when(neg, "Negative")
            .when(con, "Confused")
            .when(neu, "Neutral"))


def polarity_label(polarity: Column) -> Column:
    return (F.when(polarity < 0, "Negative")
            .when(polarity <= NEUTRAL_UPPER, "Neutral")
            .otherwise("Positive"))


def prepare_lexicon(senses: DataFrame) -> DataFrame:
    """Collapse sentiment senses to one score per word; derive -ly adverbs.

    Senses are averaged per (word, tag) (a null intensity counts as 1), then
    per word over its tags.  Each adjective (JJ) yields an adverb -- a final
    ``y`` becomes ``i``, a final ``le`` is dropped, ``ly`` is appended --
    that takes the adjective's JJ averages and counts as a modifier.
    Returns ``word, polarity, subjectivity, intensity, is_modifier``.
    """
    per_tag = (senses
               .withColumn("intensity", F.coalesce("intensity", F.lit(1.0)))
               .groupBy("word", "tag")
               .agg(F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"),
                    F.avg("intensity").alias("i")))
    per_word = (per_tag.groupBy("word")
                .agg(F.avg("p").alias("polarity"), F.avg("s").alias("subjectivity"),
                     F.avg("i").alias("intensity"),
                     F.max(F.col("tag") == "RB").alias("is_modifier")))
    stem = F.regexp_replace(F.regexp_replace(F.col("word"), "y$", "i"), "le$", "")
    adverbs = (per_tag.where(F.col("tag") == "JJ")
               .select(F.concat(stem, F.lit("ly")).alias("adverb"), "word", "p", "s", "i")
               .groupBy("adverb")
               .agg(F.min_by(F.struct("p", "s", "i"), "word").alias("a"))
               .select(F.col("adverb").alias("word"), F.col("a.p").alias("polarity"),
                       F.col("a.s").alias("subjectivity"), F.col("a.i").alias("intensity"),
                       F.lit(True).alias("is_modifier")))
    return (per_word.join(adverbs.select("word"), "word", "left_anti")
            .unionByName(adverbs))


def lexicon_map(prepared: DataFrame) -> Column:
    """The prepared lexicon as one map column (a scalar subquery, computed once)."""
    entry = F.struct(F.col("polarity").alias("p"), F.col("subjectivity").alias("s"),
                     F.col("intensity").alias("i"), F.col("is_modifier").alias("m"))
    return (prepared
            .select(F.when(F.count("*") <= MAX_LEXICON_WORDS,
                           F.map_from_entries(F.collect_list(F.struct("word", entry))))
                    .otherwise(F.raise_error(F.lit("lexicon too large to ship as a map")))
                    .alias("lex"))
            .scalar())


def _clamp(x: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))


def lexicon_scores(text: Column, lex: Column) -> Column:
    """Polarity and subjectivity of a text as ``struct<polarity, subjectivity>``.

    One left-to-right scan over the tokens builds assessments:

    * a lexicon word opens an assessment (p, s, i); right after a modifier it
      instead sets the open assessment's p and s to its own times that
      assessment's intensity (clamped to [-1, 1]) and takes over the intensity;
    * a pending negation inverts the open assessment's intensity and flags it;
    * negations survive unknown one-character tokens, modifiers survive
      unknown tokens of at most two characters, and a negation right after an
      ``-ly`` modifier flags that modifier's assessment;
    * ``!`` multiplies the open polarity by 1.25 (clamped); a face opens an
      assessment of its own with subjectivity 1.

    The result is the mean over assessments, flagged polarities times -0.5,
    or 0 without assessments.
    """
    faces = F.create_map(*[x for k, v in FACES.items() for x in (F.lit(k.lower()), F.lit(v))])
    negs = F.array(*[F.lit(n) for n in NEGATIONS])
    toks = sentiment_tokens(text, list(FACES))
    init = F.struct(
        F.lit(0.0).alias("sp"), F.lit(0.0).alias("ss"), F.lit(0).alias("cnt"),
        F.lit(False).alias("has"), F.lit(0.0).alias("lp"), F.lit(0.0).alias("ls"),
        F.lit(1.0).alias("li"), F.lit(False).alias("lneg"),
        F.lit(False).alias("m"), F.lit(False).alias("mly"), F.lit(False).alias("ng"))

    def final_p(st):
        return F.when(st["lneg"], st["lp"] * F.lit(-0.5)).otherwise(st["lp"])

    def step(st, w):
        # The lexicon and face lookups are bound once per token: Spark would
        # otherwise repeat each map scan for every use inside the lambda.
        looked = F.struct(lex[w].alias("x"), faces[w].alias("f"),
                          F.array_contains(negs, w).alias("n"))
        return F.element_at(F.transform(F.array(looked), lambda b: scan(st, w, b["x"], b["f"],
                                                                        b["n"])), 1)

    def scan(st, w, x, face_p, is_neg):
        known = x.isNotNull()
        # --- known word ---
        opened = ~st["m"]
        fin = opened & st["has"]
        k_sp = F.when(fin, st["sp"] + final_p(st)).otherwise(st["sp"])
        k_ss = F.when(fin, st["ss"] + st["ls"]).otherwise(st["ss"])
        k_cnt = F.when(fin, st["cnt"] + 1).otherwise(st["cnt"])
        k_lp = F.when(opened, x["p"]).otherwise(_clamp(x["p"] * st["li"]))
        k_ls = F.when(opened, x["s"]).otherwise(_clamp(x["s"] * st["li"]))
        k_li = F.when(st["ng"] & (x["i"] != 0), F.lit(1.0) / x["i"]).otherwise(x["i"])
        k_lneg = st["ng"] | (~opened & st["lneg"])
        k_m = F.coalesce(x["m"], F.lit(False))
        k_mly = k_m & w.endswith("ly")
        # --- unknown token ---
        ng1 = F.when(is_neg, True).when(
            st["ng"] & (F.length(F.btrim(w, F.lit("'"))) > 1),
            False).otherwise(st["ng"])
        flag = ng1 & st["m"] & st["mly"]
        u_lneg = flag | st["lneg"]
        u_ng = ng1 & ~flag
        u_m = F.when(flag, st["m"]).otherwise(st["m"] & ~(F.length(w) > 2))
        u_mly = u_m & st["mly"]
        boosted = F.when((w == "!") & st["has"], _clamp(st["lp"] * F.lit(1.25))).otherwise(st["lp"])
        is_face = face_p.isNotNull()
        f_fin = is_face & st["has"]
        u_final_p = F.when(u_lneg, boosted * F.lit(-0.5)).otherwise(boosted)
        u_sp = F.when(f_fin, st["sp"] + u_final_p).otherwise(st["sp"])
        u_ss = F.when(f_fin, st["ss"] + st["ls"]).otherwise(st["ss"])
        u_cnt = F.when(f_fin, st["cnt"] + 1).otherwise(st["cnt"])
        u_lp = F.when(is_face, face_p).otherwise(boosted)
        u_ls = F.when(is_face, F.lit(1.0)).otherwise(st["ls"])
        u_li = F.when(is_face, F.lit(1.0)).otherwise(st["li"])
        u_lneg2 = F.when(is_face, F.lit(False)).otherwise(u_lneg)
        u_has = st["has"] | is_face

        def pick(a, b):
            return F.when(known, a).otherwise(b)

        return F.struct(
            pick(k_sp, u_sp).alias("sp"), pick(k_ss, u_ss).alias("ss"),
            pick(k_cnt, u_cnt).alias("cnt"), pick(F.lit(True), u_has).alias("has"),
            pick(k_lp, u_lp).alias("lp"), pick(k_ls, u_ls).alias("ls"),
            pick(k_li, u_li).alias("li"), pick(k_lneg, u_lneg2).alias("lneg"),
            pick(k_m, u_m).alias("m"), pick(k_mly, u_mly).alias("mly"),
            pick(is_neg, u_ng).alias("ng"))

    def finish(st):
        n = st["cnt"] + F.when(st["has"], 1).otherwise(0)
        tp = st["sp"] + F.when(st["has"], final_p(st)).otherwise(0.0)
        ts = st["ss"] + F.when(st["has"], st["ls"]).otherwise(0.0)
        return F.struct(
            F.when(n > 0, tp / n).otherwise(0.0).alias("polarity"),
            F.when(n > 0, ts / n).otherwise(0.0).alias("subjectivity"))

    return F.aggregate(toks, init, step, finish)


def post_sentiment(text: Column, lex: Column) -> Column:
    """Emoji first; only without any listed emoji, the lexicon label of the
    text with non-ASCII characters replaced by ``?``."""
    return F.coalesce(
        emoji_sentiment(text),
        polarity_label(lexicon_scores(replace_non_ascii(text), lex)["polarity"]))
