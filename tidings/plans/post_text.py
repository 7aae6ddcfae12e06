"""Post text analysis: valence sentiment and a configurable annotation chain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import sentiment as S
from tidings.functions.text import word_punct_tokens
from tidings.operators import posts as P
from tidings.sources.tables import read_table

# Valence rule constants (Hutto and Gilbert, 2014).
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
NEVER_SO_FACTOR = 1.25
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAIM_EACH = 0.292
EXCLAIM_MAX = 4
QUESTION_EACH = 0.18
QUESTION_MAX = 0.96
COMPOUND_ALPHA = 15.0
# Damping of a booster two and three words before the scored word.
DAMPING = [1.0, 0.95, 0.9]
# Words that, after "never", intensify rather than negate.
NEVER_INTENSIFIERS = ["so", "this"]
MAX_LIST = 100_000


def _list_map(word_lists: DataFrame, name: str) -> Column:
    """A named word list as one ``map<entry, score>`` value (a scalar subquery)."""
    return (word_lists.where(F.col("list_name") == name)
            .select(F.when(F.count("*") <= MAX_LIST, F.map_from_entries(F.collect_list(
                F.struct(F.lower("entry"), F.coalesce("score", F.lit(0.0))))))
                    .otherwise(F.raise_error(F.lit(f"word list {name} too large"))))
            .scalar())


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _strip_word(tok: Column) -> Column:
    stripped = F.regexp_replace(tok, r"^\p{Punct}+|\p{Punct}+$", "")
    return F.when(F.length(stripped) <= 2, tok).otherwise(stripped)


def valence_scores(text: Column, valence: Column, booster: Column, negation: Column) -> Column:
    """``struct<neg, neu, pos, compound>`` of one text by the valence rules.

    Per word: its lexicon valence, raised by 0.733 when it alone is in
    capitals; each of the three words before it that is not itself in the
    lexicon may add a booster (damped 1, 0.95, 0.9) and may negate it
    (x -0.74, or x1.25 for "never so/this").  Words before the first "but"
    count half, words after it one and a half.  Exclamation and question
    marks add emphasis; compound is ``s / sqrt(s^2 + 15)``.
    """
    toks = F.filter(F.transform(F.split(F.trim(text), r"\s+"), _strip_word),
                    lambda t: F.length(t) > 1)

    def per_text(tk):
        prep = F.struct(F.transform(tk, F.lower).alias("low"), F.transform(
            tk, lambda t: (t == F.upper(t)) & t.rlike(r"\p{Lu}")).alias("up"))
        return _bind(prep, lambda st: with_words(tk, st["low"], st["up"]))

    def with_words(tk, low, is_upper):
        # Every word is looked up once; the rules then index these arrays.
        n_upper = F.size(F.filter(is_upper, lambda x: x))
        flags = F.struct(
            ((n_upper > 0) & (n_upper < F.size(tk))).alias("cap_diff"),
            (F.array_position(low, F.lit("but")) - 1).alias("but_at"),
            F.transform(low, lambda w: F.try_element_at(valence, w)).alias("vals"),
            F.transform(low, lambda w: F.try_element_at(booster, w)).alias("boosts"),
            F.transform(low, lambda w: F.coalesce(
                F.array_contains(negation, w) | w.endswith("n't"), F.lit(False)))
            .alias("negs"))
        return _bind(flags, lambda fl: scored_words(
            tk, low, is_upper, fl["cap_diff"], fl["but_at"], fl["vals"], fl["boosts"],
            fl["negs"]))

    def scored_words(tk, low, is_upper, cap_diff, but_at, vals, boosts, negs):

        def at(arr, j):
            return F.when(j >= 0, F.try_element_at(arr, j + 1))

        def score(t, i):
            def _prior_word(v, back):
                j = i - back - 1
                prior_free = (j >= 0) & at(vals, j).isNull()
                b = at(boosts, j)
                cap_j = F.coalesce(at(is_upper, j), F.lit(False)) & cap_diff
                scalar = F.when(b.isNull(), F.lit(0.0)).otherwise(
                    F.when(v < 0, -b).otherwise(b)
                    + F.when(cap_j, F.when(v > 0, CAPS_BOOST).otherwise(-CAPS_BOOST))
                    .otherwise(0.0)) * DAMPING[back]
                boosted = v + scalar
                if back == 0:
                    neg = F.when(F.coalesce(at(negs, i - 1), F.lit(False)),
                                 boosted * NEGATION_FACTOR).otherwise(boosted)
                else:
                    between = [at(low, i - k) for k in range(1, back + 1)]
                    so = F.lit(False)
                    for x in between:
                        so = so | F.coalesce(x.isin(NEVER_INTENSIFIERS), F.lit(False))
                    neg = (F.when(F.coalesce(at(low, j) == "never", F.lit(False)) & so,
                                  boosted * NEVER_SO_FACTOR)
                           .when(F.coalesce(at(negs, j), F.lit(False)),
                                 boosted * NEGATION_FACTOR).otherwise(boosted))
                return F.when(F.coalesce(prior_free, F.lit(False)), neg).otherwise(v)

            def _step_for(back):
                return lambda vv: _prior_word(vv, back)

            v0 = at(vals, i)
            boost_here = at(boosts, i).isNotNull()
            caps = F.coalesce(at(is_upper, i), F.lit(False)) & cap_diff
            v = v0 + F.when(caps, F.when(v0 > 0, CAPS_BOOST).otherwise(-CAPS_BOOST)) \
                .otherwise(0.0)
            for back in range(3):
                v = _bind(v, _step_for(back))
            v = F.when(boost_here | v0.isNull(), F.lit(0.0)).otherwise(v)
            return F.when((but_at >= 0) & (i < but_at), v * BEFORE_BUT) \
                .when((but_at >= 0) & (i > but_at), v * AFTER_BUT).otherwise(v)

        return F.transform(tk, score)

    sents = F.element_at(F.transform(F.array(toks), per_text), 1)
    bangs = F.least(F.length(text) - F.length(F.regexp_replace(text, "!", "")),
                    F.lit(EXCLAIM_MAX)) * EXCLAIM_EACH
    qs = F.length(text) - F.length(F.regexp_replace(text, r"\?", ""))
    qamp = F.when(qs <= 1, 0.0).when(qs <= 3, qs * QUESTION_EACH).otherwise(QUESTION_MAX)
    amp = bangs + qamp

    def finish(sv):
        total = F.aggregate(sv, F.lit(0.0), lambda a, x: a + x)
        s = F.when(total > 0, total + amp).when(total < 0, total - amp).otherwise(total)
        compound = F.greatest(F.lit(-1.0), F.least(
            F.lit(1.0), s / F.sqrt(s * s + COMPOUND_ALPHA)))
        pos0 = F.aggregate(F.filter(sv, lambda x: x > 0), F.lit(0.0), lambda a, x: a + (x + 1))
        neg0 = F.aggregate(F.filter(sv, lambda x: x < 0), F.lit(0.0), lambda a, x: a + (x - 1))
        neu = F.size(F.filter(sv, lambda x: x == 0)).cast("double")
        pos = F.when(pos0 > F.abs(neg0), pos0 + amp).otherwise(pos0)
        neg = F.when(pos0 < F.abs(neg0), neg0 - amp).otherwise(neg0)
        tot = pos + F.abs(neg) + neu
        has = F.size(sv) > 0
        return F.struct(
            F.when(has, F.round(F.abs(neg / tot), 3)).otherwise(0.0).alias("neg"),
            F.when(has, F.round(F.abs(neu / tot), 3)).otherwise(0.0).alias("neu"),
            F.when(has, F.round(F.abs(pos / tot), 3)).otherwise(0.0).alias("pos"),
            F.when(has, F.round(compound, 4)).otherwise(0.0).alias("compound"))

    return F.element_at(F.transform(F.array(sents), finish), 1)


def valence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound valence scores of every post."""
    lists = read_table(spark, data_dir, "word_lists")
    valence, booster = _list_map(lists, "valence"), _list_map(lists, "booster")
    negation = (lists.where(F.col("list_name") == "negation")
                .select(F.collect_set(F.lower("entry"))).scalar())
    posts = P.once_per_id(read_table(spark, data_dir, "raw_posts")
                          .where(F.col("text").isNotNull()).select("id", "text"))
    # The lists are columns (computed once) because lambdas cannot hold subqueries.
    staged = posts.select("id", "text", valence.alias("_val"), booster.alias("_boost"),
                          negation.alias("_neg"))
    scored = staged.select(F.col("id").alias("post_id"), valence_scores(
        F.col("text"), F.col("_val"), F.col("_boost"), F.col("_neg")).alias("v"))
    return scored.select("post_id", "v.neg", "v.neu", "v.pos", "v.compound")


# --- annotation chain ----------------------------------------------------------------

Stage = Callable[[DataFrame], DataFrame]


def word_tokenizer(text_col: str = "text", out: str = "tokens") -> Stage:
    return lambda df: df.withColumn(out, word_punct_tokens(F.col(text_col)))


def lexicon_tagger(lexicon: DataFrame, tokens: str = "tokens", out: str = "tags",
                   default: str = "NN") -> Stage:
    """Tag each token with its commonest lexicon tag (ties by tag), punctuation
    ``.``, anything else ``default``.  The lexicon is a bounded input table."""
    best = (lexicon.groupBy(F.lower("word").alias("word"), "tag").agg(F.count("*").alias("n"))
            .groupBy("word").agg(F.min_by("tag", F.struct((-F.col("n")).alias("m"),
                                                           F.col("tag"))).alias("tag")))
    tag_map = best.select(F.when(F.count("*") <= MAX_LIST, F.map_from_entries(
        F.collect_list(F.struct("word", "tag"))))
        .otherwise(F.raise_error(F.lit("lexicon too large")))).scalar()
    return lambda df: df.withColumn("_tag_map", tag_map).withColumn(
        out, F.transform(F.col(tokens), lambda t: F.when(
            ~t.rlike(r"[\p{L}\p{Nd}]"), F.lit(".")).otherwise(
            F.coalesce(F.try_element_at(F.col("_tag_map"), F.lower(t)), F.lit(default))))
    ).drop("_tag_map")


def noun_phrase_analyzer(tokens: str = "tokens", tags: str = "tags",
                         out: str = "noun_phrases") -> Stage:
    """Chunks of adjectives followed by nouns, lower-cased (one regular
    expression over the tag codes of the row)."""
    def run(df):
        code = F.array_join(F.transform(F.col(tags), lambda t, i: F.concat(
            F.when(t == "JJ", "J").when(t.startswith("NN"), "N").otherwise("x"),
            F.lpad(i.cast("string"), 10, "0"))), "")
        chunks = F.regexp_extract_all(code, F.lit(r"((?:J\d{10})*+(?:N\d{10})++)"), 1)
        return df.withColumn(out, F.transform(chunks, lambda c: F.array_join(F.transform(
            F.regexp_extract_all(c, F.lit(r"[JN](\d{10})"), 1),
            lambda k: F.lower(F.element_at(F.col(tokens), k.cast("int") + 1))), " ")))
    return run


def sentiment_classifier(lexicon: DataFrame, text_col: str = "text",
                         out: str = "sentiment") -> Stage:
    lex = S.lexicon_map(S.prepare_lexicon(lexicon))
    return lambda df: (df.withColumn("_lex", lex)
                       .withColumn(out, S.post_sentiment(F.col(text_col), F.col("_lex")))
                       .drop("_lex"))


def text_pipeline(df: DataFrame, *stages: Stage) -> DataFrame:
    """Apply caller-chosen stages in order (each a DataFrame-to-DataFrame function)."""
    for stage in stages:
        df = df.transform(stage)
    return df


def text_annotation_chain(spark: SparkSession, data_dir: str,
                          stages: list[Stage] | None = None) -> DataFrame:
    """Every post annotated by the tokenizer, tagger, phrase analyzer and classifier."""
    lexicon = read_table(spark, data_dir, "lexicon")
    if stages is None:
        stages = [word_tokenizer(), lexicon_tagger(lexicon), noun_phrase_analyzer(),
                  sentiment_classifier(lexicon)]
    posts = P.once_per_id(read_table(spark, data_dir, "raw_posts")
                          .where(F.col("text").isNotNull()).select("id", "text"))
    out = text_pipeline(posts.withColumnRenamed("id", "post_id"), *stages)
    return out.drop("text")
