"""Jobs over the monthly news archive: the labelled article corpus and
corpus statistics built on its tokens."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.hashing import h
from tidings.functions.text import ascii_letters_only, word_punct_tokens
from tidings.operators import news as N
from tidings.session import ship_package
from tidings.operators.corpus import contexts, ngrams
from tidings.operators.ranking import top_k
from tidings.sources.news import explode_articles
from tidings.sources.tables import read_table

LOG = logging.getLogger(__name__)


def _articles(spark, data_dir) -> DataFrame:
    return explode_articles(read_table(spark, data_dir, "news_archive"))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, month): articles, with abstract, with snippet, sections, distinct ids."""
    a = _articles(spark, data_dir)
    return a.groupBy("year", "month").agg(
        F.count("*").alias("articles"),
        F.count_if(N.nonempty(F.col("abstract")).isNotNull()).alias("with_abstract"),
        F.count_if(N.nonempty(F.col("snippet")).isNotNull()).alias("with_snippet"),
        F.count_distinct("section_name").alias("sections"),
        F.count_distinct("_id").alias("distinct_ids"))


def news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled article corpus: one row per article id over the 19 topics."""
    tax = read_table(spark, data_dir, "taxonomy")
    latest = N.latest_copy(_articles(spark, data_dir))
    corpus = N.project_articles(latest).where(F.col("text").isNotNull())
    return N.keep_known_categories(corpus, tax)


def build_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article id, topic, text, url and headline of the labelled news corpus."""
    return news_corpus(spark, data_dir).select("article_id", "category", "text", "url",
                                               "headline")


def write_news_corpus(corpus: DataFrame, lines_path: str, articles_path: str) -> None:
    """Store the corpus twice: as ``category  text`` lines and as Parquet by category."""
    N.labelled_lines(corpus).write.mode("errorifexists").text(lines_path)
    corpus.write.mode("errorifexists").partitionBy("category").parquet(articles_path)


def news_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per topic, ranked from the smallest topic up (ties by name)."""
    counts = news_corpus(spark, data_dir).groupBy("category").agg(F.count("*").alias("n"))
    # At most one row per taxonomy topic: a global window over it is bounded.
    return top_k(counts, [], [F.col("n"), F.col("category")], 1 << 30).select(
        "category", "n", "rank")


def sample_news_page(spark: SparkSession, data_dir: str, seed: int = 0,
                     k: int = 10) -> DataFrame:
    """Up to k articles per topic drawn without replacement by a seeded hash."""
    corpus = news_corpus(spark, data_dir).withColumn(
        "_draw", h(F.lit(f"{seed}:"), F.col("article_id")))
    page = top_k(corpus, ["category"], [F.col("_draw"), F.col("article_id")], k)
    return page.select("category", "rank", "article_id", "text", "url", "headline")


def news_page_payload(page: DataFrame) -> DataFrame:
    """Per topic, parallel arrays of abstracts, urls and headlines in rank order."""
    rows = F.array_sort(F.collect_list(F.struct("rank", "text", "url", "headline")))
    return page.groupBy("category").agg(rows.alias("_r")).select(
        "category",
        F.transform("_r", lambda r: r["text"]).alias("abstracts"),
        F.transform("_r", lambda r: r["url"]).alias("urls"),
        F.transform("_r", lambda r: r["headline"]).alias("headlines"))


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, tokens`` -- word-and-punctuation tokens of each article text."""
    return news_corpus(spark, data_dir).select(
        "article_id", word_punct_tokens(F.col("text")).alias("tokens"))


def token_table(spark: SparkSession, data_dir: str, mode: str = "word_punct") -> DataFrame:
    """Positional token index of the news article texts.

    ``mode`` picks the tokenizer: ``whitespace``, ``regexp``, ``word_punct`` (the default),
    ``treebank`` or ``social`` (see :data:`tidings.functions.text.TOKENIZERS`).
    """
    from tidings.functions.text import TOKENIZERS

    ship_package(spark)
    if mode == "word_punct":
        toks = article_tokens(spark, data_dir)
    else:
        toks = news_corpus(spark, data_dir).select(
            "article_id", TOKENIZERS[mode](F.col("text")).alias("tokens"))
    return toks.select("article_id", F.posexplode("tokens").alias("pos", "token"))


def tokenizer_modes(spark: SparkSession, data_dir: str,
                    modes=("regexp", "word_punct", "treebank", "social")) -> DataFrame:
    """Token tables of the news article texts under several tokenizers.

    Logs how many tokens and distinct tokens each of them gives.
    """
    from tidings.functions.text import TOKENIZERS

    ship_package(spark)
    by_mode = F.array(*[F.struct(F.lit(m).alias("mode"), TOKENIZERS[m](F.col("text")).alias("tokens"))
                        for m in modes])
    tokens = (news_corpus(spark, data_dir).select("article_id", F.explode(by_mode).alias("m"))
              .select("m.mode", "article_id", F.posexplode("m.tokens").alias("pos", "token")))
    for r in tokenizer_totals(tokens).collect():
        LOG.info("%s: %d tokens, %d distinct", r["mode"], r["tokens"], r["types"])
    return tokens


def tokenizer_totals(tokens: DataFrame) -> DataFrame:
    """Tokens and distinct tokens per tokenizer mode."""
    counts = tokens.groupBy("mode", "token").agg(F.count("*").alias("n"))
    return counts.groupBy("mode").agg(F.sum("n").alias("tokens"), F.count("*").alias("types"))


def lower_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id, tokens`` with lower-cased tokens."""
    return article_tokens(spark, data_dir).select(
        "article_id", F.transform("tokens", lambda t: F.lower(t)).alias("tokens"))


def ngram_counts(spark: SparkSession, data_dir: str, orders=(1, 2, 3), skip: int = 0,
                 pad: bool = False) -> DataFrame:
    """Counts of word n-grams of the given orders over the whole corpus.

    ``skip`` allows that many skipped tokens inside an n-gram (skip-grams);
    ``pad`` adds ``n - 1`` start and end symbols to every article.
    """
    from tidings.operators.corpus import padded, skipgrams

    toks = lower_tokens(spark, data_dir)

    def grams_of(n):
        t = padded(F.col("tokens"), n) if pad else F.col("tokens")
        return skipgrams(t, n, skip) if skip else ngrams(t, n)

    grams = F.array(*[F.struct(F.lit(n).alias("n"), grams_of(n).alias("g"))
                      for n in orders])
    ex = toks.select(F.explode(grams).alias("x")).select(
        F.col("x.n").alias("n"), F.explode("x.g").alias("gram"))
    return ex.groupBy("n", "gram").agg(F.count("*").alias("count"))


def collocations(spark: SparkSession, data_dir: str, min_freq: int = 3,
                 k: int = 20) -> DataFrame:
    """The k adjacent word pairs of highest pointwise mutual information."""
    toks = lower_tokens(spark, data_dir)
    words = toks.select(F.explode("tokens").alias("w")).groupBy("w").agg(
        F.count("*").alias("nw"))
    total = toks.select(F.sum(F.size("tokens"))).scalar()
    pairs = toks.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("tokens") - 1, F.lit(0))),
        lambda i: F.struct(F.col("tokens")[i - 1].alias("w1"), F.col("tokens")[i].alias("w2")))
    ).alias("p")).where(F.size("tokens") >= 2).select("p.*")
    bigrams = pairs.groupBy("w1", "w2").agg(F.count("*").alias("count")).where(
        F.col("count") >= min_freq)
    w1 = words.select(F.col("w").alias("w1"), F.col("nw").alias("n1"))
    w2 = words.select(F.col("w").alias("w2"), F.col("nw").alias("n2"))
    scored = (bigrams.join(w1, "w1").join(w2, "w2")
              .withColumn("pmi", F.log2(F.col("count") * total / (F.col("n1") * F.col("n2")))))
    best = scored.orderBy(F.col("pmi").desc(), "w1", "w2").limit(k)
    return top_k(best, [], [F.col("pmi").desc(), F.col("w1"), F.col("w2")], k).select(
        "rank", "w1", "w2", "count", "pmi")


def similar_words(spark: SparkSession, data_dir: str, words=("good", "bad"),
                  k: int = 20) -> DataFrame:
    """For each given word, the k words seen most in the same (previous, next) contexts."""
    occ = lower_tokens(spark, data_dir).select(F.explode(contexts(F.col("tokens"))).alias("c")
                                                ).select("c.*")
    targets = (occ.where(F.col("token").isin(list(words)))
               .select(F.col("token").alias("word"), "prev", "next").distinct())
    hits = (occ.join(targets, ["prev", "next"])
            .where(F.col("token") != F.col("word"))
            .groupBy("word", F.col("token").alias("similar")).agg(F.count("*").alias("score")))
    return top_k(hits, ["word"], [F.col("score").desc(), F.col("similar")], k).select(
        "word", "rank", "similar", "score")


def _word_list(spark, data_dir, name: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists").where(F.col("list_name") == name)


def sentence_boundary_pattern(abbreviations: DataFrame) -> "F.Column":
    """Regex (as a scalar value) matching a sentence-ending run of ``.!?``.

    A run of two or more marks, or one ``!`` or ``?``, ends a sentence when
    white space or the end follows.  A single ``.`` does too, unless the word
    it ends is a listed abbreviation (compared lower-cased).
    """
    escaped = F.regexp_replace(F.lower(F.col("entry")), r"([^A-Za-z0-9])", r"\\$1")
    alts = F.array_join(F.array_sort(F.collect_set(escaped)), "|")
    return abbreviations.select(F.concat(
        F.lit(r"(?:(?<!(?:^|\s)(?i:"), F.coalesce(F.nullif(alts, F.lit("")), F.lit("(?!)")),
        F.lit(r"))\.|[.!?]{2,}|[!?])(?=\s|$)"))).scalar()


_MARK = "\u0001"


def sentence_spans(text: "F.Column", pattern: "F.Column") -> "F.Column":
    """``array<struct<start, end, sentence>>`` of trimmed, non-empty sentences."""
    pieces = F.split(F.regexp_replace(text, pattern, F.lit("$0" + _MARK)), _MARK, -1)
    init = F.struct(F.lit(0).alias("pos"),
                    F.array().cast("array<struct<start:int,end:int,sentence:string>>")
                    .alias("out"))

    def step(acc, p):
        lead = F.length(p) - F.length(F.regexp_replace(p, r"^\s+", ""))
        s = F.regexp_replace(p, r"^\s+|\s+$", "")
        start = acc["pos"] + lead
        item = F.struct(start.alias("start"), (start + F.length(s)).alias("end"),
                        s.alias("sentence"))
        out = F.when(F.length(s) > 0, F.array_append(acc["out"], item)).otherwise(acc["out"])
        return F.struct((acc["pos"] + F.length(p)).alias("pos"), out.alias("out"))

    return F.aggregate(pieces, init, step, lambda acc: acc["out"])


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of every distinct article's lead paragraph with code-point offsets."""
    latest = N.latest_copy(_articles(spark, data_dir)).where(
        F.col("lead_paragraph").isNotNull())
    pattern = sentence_boundary_pattern(_word_list(spark, data_dir, "abbreviation"))
    spans = latest.select(F.col("_id").alias("article_id"), F.col("lead_paragraph").alias("p")
                          ).withColumn("_pat", pattern)
    spans = spans.select("article_id", sentence_spans(F.col("p"), F.col("_pat")).alias("s"))
    return spans.select("article_id", F.posexplode("s").alias("sent_id", "x")).select(
        "article_id", "sent_id", "x.start", "x.end", "x.sentence")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping, longest-first mentions of gazetteer names in article texts."""
    texts = news_corpus(spark, data_dir).select(
        "article_id", F.filter(F.split("text", r"\s+"), lambda t: t != "").alias("t"))
    return find_mentions(texts, _word_list(spark, data_dir, "gazetteer"))


def find_mentions(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Mentions ``(article_id, start, entity)`` of gazetteer names in token arrays ``t``.

    At each position, left to right, the longest name starting there is a
    mention and the scan resumes after it.  Candidate n-grams (up to the
    longest name) are matched by a join; the left-to-right choice is a fold
    over each article's candidates.
    """
    names = (gazetteer.select(F.col("entry").alias("entity"))
             .withColumn("len", F.size(F.split("entity", " ", -1)))
             .where(F.col("entity") != "").distinct())
    max_len = names.select(F.max("len")).scalar()
    texts = texts.withColumn("_maxlen", max_len)
    cands = texts.select("article_id", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.coalesce(F.col("_maxlen"), F.lit(0))),
        lambda n: F.transform(F.when(
            F.size("t") >= n, F.sequence(F.lit(0), F.size("t") - n)).otherwise(
            F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("start"), n.alias("len"),
                               F.array_join(F.slice(F.col("t"), i + 1, n), " ").alias("entity"))))
    )).alias("c")).select("article_id", "c.*")
    hits = cands.join(names, ["entity", "len"], "left_semi")
    per_doc = hits.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct("start", (-F.col("len")).alias("neg_len"),
                                             "entity"))).alias("c"))
    init = F.struct(F.lit(0).alias("free"),
                    F.array().cast("array<struct<start:int,entity:string>>").alias("out"))

    def step(acc, c):
        take = c["start"] >= acc["free"]
        return F.struct(
            F.when(take, c["start"] - c["neg_len"]).otherwise(acc["free"]).alias("free"),
            F.when(take, F.array_append(acc["out"], F.struct(c["start"].alias("start"),
                                                             c["entity"].alias("entity"))))
            .otherwise(acc["out"]).alias("out"))

    chosen = per_doc.select("article_id", F.explode(
        F.aggregate("c", init, step, lambda a: a["out"])).alias("m"))
    return chosen.select("article_id", F.col("m.start").alias("start"),
                         F.col("m.entity").alias("entity"))


def _ascii_words(spark, data_dir) -> DataFrame:
    """Lower-cased all-ASCII-letter tokens of the article corpus."""
    toks = token_table(spark, data_dir)
    return toks.where(ascii_letters_only(F.col("token"))).select(
        F.lower("token").alias("word"))


def conflate_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus word counts merged by Porter stem.

    Words are counted first; only the distinct vocabulary goes through the
    stemmer, and the stems are joined back to the counts.
    """
    from tidings.functions.porter import porter_stem_udf

    ship_package(spark)
    counts = _ascii_words(spark, data_dir).groupBy("word").agg(F.count("*").alias("n"))
    stems = counts.withColumn("stem", porter_stem_udf(F.col("word")))
    return stems.groupBy("stem").agg(F.count("*").alias("words"),
                                     F.sum("n").alias("count"))


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ascii_words(spark, data_dir).groupBy("word").agg(F.count("*").alias("count"))


def correct_spelling(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Suggest a correction for every distinct word of the English posts.

    A known word corrects to itself (confidence 1).  Otherwise the vocabulary
    words one edit away are the candidates, else those two edits away; the
    most frequent wins (ties to the later word) with confidence = its count
    over the candidates' total.  No candidate: the word itself, confidence 0.
    """
    from tidings.functions.edits import damerau_udf, deletion_variants
    from tidings.functions.text import whitespace_tokens

    ship_package(spark)
    vocab = news_vocabulary(spark, data_dir)
    posts = read_table(spark, data_dir, "raw_posts").where(
        (F.col("lang") == "en") & F.col("text").isNotNull())
    words = (posts.select(F.explode(whitespace_tokens(F.col("text"))).alias("word"))
             .where(ascii_letters_only(F.col("word"))).distinct())
    known = words.join(vocab.select("word"), "word", "left_semi")
    unknown = words.join(vocab.select("word"), "word", "left_anti")
    # Join on (variant, candidate length): a candidate is at most two letters
    # longer or shorter, so a short variant cannot pair every word with every word.
    vvar = vocab.select("word", "count", F.length("word").alias("vlen"),
                        F.explode(deletion_variants(F.col("word"), max_edits)).alias("v"))
    uvar = unknown.select(F.col("word").alias("w"),
                          F.explode(deletion_variants(F.col("word"), max_edits)).alias("v"))
    uvar = uvar.withColumn("vlen", F.explode(F.sequence(
        F.greatest(F.length("w") - max_edits, F.lit(1)), F.length("w") + max_edits)))
    pairs = (uvar.join(vvar, ["v", "vlen"]).select("w", "word", "count").distinct()
             .withColumn("d", damerau_udf(F.col("w"), F.col("word")))
             .where(F.col("d") <= max_edits))
    best_d = pairs.groupBy("w").agg(F.min("d").alias("d"))
    cands = pairs.join(best_d, ["w", "d"])
    chosen = cands.groupBy("w").agg(
        F.max_by(F.struct("word", "count"), F.struct("count", "word")).alias("b"),
        F.sum("count").alias("total"))
    fixed = chosen.select(F.col("w").alias("word"), F.col("b.word").alias("correction"),
                          (F.col("b.count") / F.col("total")).alias("confidence"))
    unresolved = unknown.join(fixed.select("word"), "word", "left_anti").select(
        "word", F.col("word").alias("correction"), F.lit(0.0).alias("confidence"))
    return (known.select("word", F.col("word").alias("correction"),
                         F.lit(1.0).alias("confidence"))
            .unionByName(fixed).unionByName(unresolved))


# --- Reference SQL (DuckDB) stating what the jobs above return ------------

_DOCS = r"""
SELECT archive_id, year, month, unnest(response.docs, max_depth := 1) AS d FROM news_archive
"""

CORPUS_SUMMARY_SQL = f"""
SELECT year, month, count(*) AS articles,
       count(*) FILTER (WHERE d.abstract IS NOT NULL AND d.abstract <> '') AS with_abstract,
       count(*) FILTER (WHERE d.snippet IS NOT NULL AND d.snippet <> '') AS with_snippet,
       count(DISTINCT d.section_name) AS sections, count(DISTINCT d._id) AS distinct_ids
FROM ({_DOCS}) GROUP BY year, month
"""

_CORPUS = f"""
WITH a AS ({_DOCS}),
l AS (SELECT d._id AS id, arg_max(d, (year, month, archive_id)) AS d FROM a GROUP BY d._id),
p AS (SELECT id AS article_id,
             CASE WHEN d.section_name IN ('Arts', 'U.S.', 'Business Day')
                   AND coalesce(d.subsection_name, '') <> ''
                  THEN d.subsection_name ELSE d.section_name END AS category,
             coalesce(nullif(d.abstract, ''), nullif(d.snippet, '')) AS text,
             d.web_url AS url, d.headline.main AS headline FROM l)
SELECT * FROM p WHERE text IS NOT NULL AND category IN (SELECT category FROM taxonomy)
"""

BUILD_NEWS_CORPUS_SQL = _CORPUS

NEWS_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*), category) AS INTEGER) AS rank
FROM ({_CORPUS}) GROUP BY category
"""

SAMPLE_NEWS_PAGE_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, article_id, text, url, headline FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY
            ('0x' || substr(md5('0:' || article_id), 1, 8))::BIGINT, article_id) AS rank
  FROM ({_CORPUS})) WHERE rank <= 10
"""

_TOKENS = f"""
SELECT article_id,
       regexp_extract_all(text, '([\\p{{L}}\\p{{Nd}}_]+|[^\\p{{L}}\\p{{Nd}}_\\s]+)') AS toks
FROM ({_CORPUS})
"""

TOKEN_TABLE_SQL = f"""
SELECT article_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT article_id, toks, unnest(generate_series(1, len(toks))) AS i
      FROM ({_TOKENS}) WHERE len(toks) > 0)
"""

_LOWER = f"SELECT article_id, list_transform(toks, lambda t: lower(t)) AS toks FROM ({_TOKENS})"

NGRAM_COUNTS_SQL = f"""
WITH t AS ({_LOWER}),
g AS (SELECT n, array_to_string(toks[i:i + n - 1], ' ') AS gram
      FROM t, (VALUES (1), (2), (3)) v(n),
           LATERAL (SELECT unnest(generate_series(1, len(toks) - n + 1)) AS i)
      WHERE len(toks) >= n)
SELECT CAST(n AS INTEGER) AS n, gram, count(*) AS count FROM g GROUP BY 1, 2
"""

COLLOCATIONS_SQL = f"""
WITH t AS ({_LOWER}),
w AS (SELECT unnest(toks) AS w FROM t),
wc AS (SELECT w, count(*) AS n FROM w GROUP BY w),
total AS (SELECT count(*) AS n FROM w),
p AS (SELECT toks[i] AS w1, toks[i + 1] AS w2
      FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks) - 1)) AS i)
      WHERE len(toks) >= 2),
b AS (SELECT w1, w2, count(*) AS c FROM p GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT b.w1, b.w2, b.c, log2(b.c * total.n / (x.n * y.n)) AS pmi
      FROM b JOIN wc x ON x.w = b.w1 JOIN wc y ON y.w = b.w2, total)
SELECT CAST(row_number() OVER (ORDER BY pmi DESC, w1, w2) AS INTEGER) AS rank, w1, w2,
       c AS count, pmi
FROM s ORDER BY pmi DESC, w1, w2 LIMIT 20
"""

SIMILAR_WORDS_SQL = f"""
WITH t AS ({_LOWER}),
o AS (SELECT toks[i] AS token,
             CASE WHEN i > 1 THEN toks[i - 1] ELSE '*START*' END AS prev,
             CASE WHEN i < len(toks) THEN toks[i + 1] ELSE '*END*' END AS next
      FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i) WHERE len(toks) > 0),
c AS (SELECT DISTINCT token AS word, prev, next FROM o WHERE token IN ('good', 'bad')),
h AS (SELECT c.word, o.token AS "similar", count(*) AS score
      FROM o JOIN c ON o.prev = c.prev AND o.next = c.next
      WHERE o.token <> c.word GROUP BY 1, 2)
SELECT word, CAST(rank AS INTEGER) AS rank, "similar", score FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY score DESC, "similar") AS rank FROM h)
WHERE rank <= 20
"""


def collocation_measures(spark: SparkSession, data_dir: str, min_freq: int = 3,
                         window: int = 2) -> DataFrame:
    """Every association measure of the news corpus's word pairs seen ``min_freq`` times."""
    from tidings.operators.corpus import bigram_association

    return bigram_association(lower_tokens(spark, data_dir), min_freq=min_freq,
                              window=window)

COLLOCATION_MEASURES_SQL = f"""
WITH t AS ({_LOWER}),
w AS (SELECT unnest(toks) AS w FROM t),
wc AS (SELECT w, count(*) AS n FROM w GROUP BY w),
total AS (SELECT count(*)::DOUBLE AS nxx FROM w),
p AS (SELECT toks[i] AS w1, toks[i + 1] AS w2
      FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks) - 1)) AS i)
      WHERE len(toks) >= 2),
b AS (SELECT w1, w2, count(*)::DOUBLE AS nii FROM p GROUP BY 1, 2 HAVING count(*) >= 3),
c AS (SELECT b.w1, b.w2, nii, x.n::DOUBLE AS nix, y.n::DOUBLE AS nxi, nxx,
             x.n - nii AS nio, y.n - nii AS noi, nxx - x.n - y.n + nii AS noo,
             x.n * y.n / nxx AS eii
      FROM b JOIN wc x ON x.w = b.w1 JOIN wc y ON y.w = b.w2, total),
s AS (SELECT *, power(nii * noo - nio * noi, 2)
                / ((nii + nio) * (nii + noi) * (nio + noo) * (noi + noo)) AS phi FROM c)
SELECT w1, w2, nii AS count, nii / nxx AS raw_freq, (nii - eii) / sqrt(nii + 1e-20) AS student_t,
       nxx * phi AS chi_sq, phi AS phi_sq, log2(nii * nxx / (nix * nxi)) AS pmi,
       2 * ((CASE WHEN nii > 0 THEN nii * ln(nii * nxx / (nix * nxi)) ELSE 0 END)
          + (CASE WHEN nio > 0 THEN nio * ln(nio * nxx / (nix * (nxx - nxi))) ELSE 0 END)
          + (CASE WHEN noi > 0 THEN noi * ln(noi * nxx / ((nxx - nix) * nxi)) ELSE 0 END)
          + (CASE WHEN noo > 0 THEN noo * ln(noo * nxx / ((nxx - nix) * (nxx - nxi))) ELSE 0 END))
         AS likelihood_ratio,
       nii * (log2(nii / eii) - 1) AS poisson_stirling, nii / (nii + nio + noi) AS jaccard,
       2 * nii / (nix + nxi) AS dice
FROM s
"""


# Words between an organisation and its place: "in", after which no word holds "ing".
RELATION_PATTERN = r"^(?:\S+ )*in(?: (?!\S*ing)\S+)*$"
MAX_RELATION_GAP = 10


def entity_relations(spark: SparkSession, data_dir: str, pattern: str = RELATION_PATTERN,
                     max_gap: int = MAX_RELATION_GAP) -> DataFrame:
    """Which organisation is in which place, by neighbouring names in wire reports.

    A name that ends in ``City`` is a place, any other an organisation (see
    :func:`mention_relations` for the pairs).
    """
    reports = read_table(spark, data_dir, "wire_reports").where(F.col("text").isNotNull()).select(
        F.col("report_id").alias("article_id"), F.filter(F.split("text", r"\s+"), lambda t: t != "").alias("t"))
    is_place = lambda name: F.element_at(F.split(name, " "), -1) == "City"
    return (mention_relations(reports, _word_list(spark, data_dir, "gazetteer"), pattern, max_gap)
            .where(~is_place("subject") & is_place("object"))
            .select(F.col("article_id").alias("report_id"), "start", F.col("subject").alias("organisation"),
                    F.col("between").alias("gap"), F.col("object").alias("place")))


def mention_relations(texts: DataFrame, gazetteer: DataFrame, pattern: str = RELATION_PATTERN,
                      max_gap: int = MAX_RELATION_GAP) -> DataFrame:
    """Pairs of consecutive name mentions of a text (``article_id``, tokens ``t``)
    whose in-between words (at most ``max_gap``, joined by single spaces)
    match ``pattern``.

    Mentions are found as in :func:`find_mentions`; consecutive pairs come
    from ``lead`` over each text's mentions (a small window per text), and
    the gap words are sliced from the text's tokens.
    """
    texts = texts.persist()
    mentions = find_mentions(texts, gazetteer).withColumn(
        "len", F.size(F.split("entity", " ")))
    order = Window.partitionBy("article_id").orderBy("start")
    pairs = (mentions
             .withColumn("next_start", F.lead("start").over(order))
             .withColumn("next_entity", F.lead("entity").over(order))
             .where(F.col("next_start").isNotNull())
             .withColumn("gap_from", F.col("start") + F.col("len"))
             .withColumn("gap", F.col("next_start") - F.col("gap_from"))
             .where(F.col("gap").between(0, max_gap)))
    joined = pairs.join(texts, "article_id").withColumn(
        "between", F.array_join(F.slice("t", F.col("gap_from") + 1, F.col("gap")), " "))
    return joined.where(F.col("between").rlike(pattern)).select(
        "article_id", F.col("start").cast("int").alias("start"),
        F.col("entity").alias("subject"), "between", F.col("next_entity").alias("object"))
