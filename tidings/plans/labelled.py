"""Jobs over the labelled text files: parsing, pairing, encoding, splitting,
and evaluating recorded or stored-model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import whitespace_tokens
from tidings.operators import labels as L
from tidings.operators import metrics as M
from tidings.operators.features import token_buckets
from tidings.operators.scoring import (PREFERENCE_KEY, check_featurizer, latest_models,
                                       linear_score, model_bundle, with_scores)
from tidings.sources import labelled as LT
from tidings.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "corpus_lines")


def read_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and text of every line of the labelled files."""
    return LT.read_labelled_text(_lines(spark, data_dir)).select(
        "file", "line_no", "label", "text")


def news_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.read_labelled_text(_lines(spark, data_dir), {"news_labelled": LT.NEWS_SEP})


def align_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts paired with the label on the same line of their label file."""
    return LT.align_review_lines(_lines(spark, data_dir))


def encode_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic names to taxonomy indexes; numeric labels pass; unknown labels drop."""
    files = {k: v for k, v in LT.SEPARATORS.items() if k != "posts_predicted"}
    parsed = LT.read_labelled_text(_lines(spark, data_dir), files)
    enc = L.encode_labels(parsed, read_table(spark, data_dir, "taxonomy"))
    return enc.select("file", "line_no", F.col("label_index").cast("int"))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the labelled news lines with training chunks."""
    news = _lines(spark, data_dir).where(F.col("file") == "news_labelled")
    return L.split_dataset(news.select("line_id")).select("line_id", "split", "chunk")


def taxonomy_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled news lines whose label is a taxonomy topic, with its index."""
    tax = read_table(spark, data_dir, "taxonomy")
    return news_lines(spark, data_dir).join(
        F.broadcast(tax.select(F.col("category").alias("label"), F.col("idx").alias("label_index"))),
        "label")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, all positive news lines and a hash sample of negatives."""
    tax = read_table(spark, data_dir, "taxonomy")
    return L.balance_classes(news_lines(spark, data_dir), tax).select("category", "line_id", "y")


def indexed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-labelled posts whose label is an index from -1 to 18."""
    parsed = LT.read_labelled_text(_lines(spark, data_dir), {"posts_by_index": LT.POST_SEP})
    idx = F.when(F.col("label").rlike(r"^-?[0-9]+$"), F.col("label").try_cast("int"))
    return (parsed.withColumn("label_index", idx)
            .where(F.col("label_index").between(-1, 18)))


def one_vs_rest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A +1/-1 label per hand-labelled post and topic."""
    tax = read_table(spark, data_dir, "taxonomy")
    return L.one_vs_rest(indexed_posts(spark, data_dir), tax).select("line_no", "category", "y")


def correct_post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's recorded predicted topics next to its hand-corrected true topic."""
    tax = read_table(spark, data_dir, "taxonomy")
    pred = LT.read_labelled_text(_lines(spark, data_dir), {"posts_predicted": LT.POST_SEP})
    truth = indexed_posts(spark, data_dir)
    joined = LT.align_lines(pred.select("line_no", F.col("label").alias("predicted")),
                            truth.select("line_no", F.col("label_index").alias("true_index"),
                                         "text"))
    named = L.decode_labels(joined, tax, "true_index", "true_name")
    return named.select("line_no", "predicted", "true_index", "true_name", "text")


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hand-labelled posts whose recorded prediction equals the true topic text."""
    lines = _lines(spark, data_dir)
    pred = LT.read_labelled_text(lines, {"posts_predicted": LT.POST_SEP})
    truth = LT.read_labelled_text(lines, {"posts_by_name": LT.POST_SEP})
    joined = LT.align_lines(pred.select("line_no", F.col("label").alias("prediction")),
                            truth.select("line_no", F.col("label").alias("truth")))
    return M.accuracy(joined, "truth", "prediction")


def predictions_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic labels of several sources per post, one column per source."""
    lines = _lines(spark, data_dir)
    truth = LT.read_labelled_text(lines, {"posts_by_name": LT.POST_SEP}).select(
        "line_no", F.lit("truth").alias("source"), "label", "text")
    pred = LT.read_labelled_text(lines, {"posts_predicted": LT.POST_SEP}).select(
        "line_no", F.lit("predicted").alias("source"), "label", F.lit(None).cast("string").alias("text"))
    return M.side_by_side(truth.unionByName(pred), "line_no", "source", "label",
                          ["truth", "predicted"], text_col="text")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F per label of recorded predictions against truth."""
    rows = correct_post_labels(spark, data_dir)
    return M.classification_report(rows, "true_name", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (truth, prediction) pair of recorded predictions."""
    rows = correct_post_labels(spark, data_dir)
    return M.confusion_matrix(rows, "true_name", "predicted")


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stored preference model on the test reviews."""
    models = check_featurizer(latest_models(read_table(spark, data_dir, "models")))
    pref = models.where(F.col("model_key") == PREFERENCE_KEY).select(
        F.first(F.struct("w", "b"), ignorenulls=True)).scalar()
    test = align_review_lines(spark, data_dir).where(F.col("split") == "test")
    scored = (test.withColumn("_m", pref)
              .withColumn("_buckets", token_buckets(F.col("text")))
              .withColumn("prediction", F.when(linear_score(F.col("_m"), F.col("_buckets")) > 0,
                                               1.0).otherwise(0.0)))
    return M.binary_confusion(scored, "label", "prediction")


def per_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest confusion counts per topic of the stored topic models."""
    tax = read_table(spark, data_dir, "taxonomy")
    bundle = model_bundle(read_table(spark, data_dir, "models"), tax)
    posts = indexed_posts(spark, data_dir)
    scored = with_scores(posts, "text", bundle)
    return M.per_class_confusion(scored, tax, "label_index", "topics")


def topic_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic whose typical words each held-out news line shares most.

    A word is typical of the topic with the greatest share of training lines
    that hold it.  Ties go to the lower topic index; lines without a typical
    word are ``Others``.
    """
    lines = L.split_dataset(taxonomy_news(spark, data_dir)).select(
        "line_id", F.col("label").alias("category"), "label_index", "split",
        F.array_distinct(whitespace_tokens(F.col("text"))).alias("words"))
    train, test = lines.where("split = 'train'"), lines.where("split = 'test'")
    sizes = train.groupBy("label_index").agg(F.count("*").alias("lines"))
    typical = (train.select("label_index", F.explode("words").alias("word")).groupBy("word", "label_index")
               .agg(F.count("*").alias("n")).join(sizes, "label_index")
               .groupBy("word").agg(F.min_by("label_index", F.struct(-F.col("n") / F.col("lines"), F.col("label_index")))
                                    .alias("topic")))
    shared = (test.select("line_id", F.explode("words").alias("word")).join(typical, "word")
              .groupBy("line_id", "topic").agg(F.count("*").cast("int").alias("overlap")))
    best = shared.groupBy("line_id").agg(
        F.min(F.struct((-F.col("overlap")).alias("less"), F.col("topic").alias("label_index"))).alias("b"))
    found = (test.select("line_id", "category").join(best, "line_id", "left")
             .select("line_id", "category", F.coalesce("b.label_index", F.lit(-1)).alias("predicted_index"),
                     F.coalesce(-F.col("b.less"), F.lit(0)).alias("overlap")))
    return L.decode_labels(found, read_table(spark, data_dir, "taxonomy"), "predicted_index", "predicted").select(
        "line_id", "category", "predicted", "overlap")


# --- Reference SQL (DuckDB) stating what the jobs above return ------------

_PARSE = r"""
SELECT file, line_id, line_no, parts[1] AS label,
       array_to_string(parts[2:], ' ') AS text
FROM (SELECT *, string_split(line, CASE WHEN file = 'news_labelled' THEN '  '
                                        ELSE '    ' END) AS parts
      FROM corpus_lines WHERE file IN ('news_labelled', 'posts_by_index', 'posts_by_name',
                                       'posts_predicted'))
"""

READ_LABELLED_TEXT_SQL = f"SELECT file, line_no, label, text FROM ({_PARSE})"

ALIGN_REVIEW_LINES_SQL = r"""
WITH t AS (SELECT file, line_no, line FROM corpus_lines)
SELECT s.split, x.line_no, x.line AS text, CAST(trim(y.line) AS DOUBLE) AS label
FROM (VALUES ('train', 'reviews_train_text', 'reviews_train_label'),
             ('test', 'reviews_test_text', 'reviews_test_label')) s(split, tf, lf)
JOIN t x ON x.file = s.tf JOIN t y ON y.file = s.lf AND y.line_no = x.line_no
WHERE trim(y.line) IN ('0', '1')
"""

ENCODE_TOPIC_LABELS_SQL = f"""
SELECT p.file, p.line_no,
       CAST(coalesce(t.idx, CASE WHEN p.label = 'Others' THEN -1 END,
                     CASE WHEN regexp_full_match(p.label, '-?[0-9]+')
                          THEN TRY_CAST(p.label AS INTEGER) END) AS INTEGER) AS label_index
FROM ({_PARSE}) p LEFT JOIN taxonomy t ON t.category = p.label
WHERE p.file <> 'posts_predicted'
  AND coalesce(t.idx, CASE WHEN p.label = 'Others' THEN -1 END,
               CASE WHEN regexp_full_match(p.label, '-?[0-9]+')
                    THEN TRY_CAST(p.label AS INTEGER) END) IS NOT NULL
"""

SPLIT_DATASET_SQL = r"""
SELECT line_id,
       CASE WHEN ('0x' || substr(md5('1:' || line_id), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split,
       CASE WHEN ('0x' || substr(md5('1:' || line_id), 1, 8))::BIGINT % 100 < 80
            THEN CAST(('0x' || substr(md5('1:chunk:' || line_id), 1, 8))::BIGINT % 4 AS INTEGER)
       END AS chunk
FROM corpus_lines WHERE file = 'news_labelled'
"""

BALANCE_CLASSES_SQL = f"""
WITH k AS (SELECT p.* FROM ({_PARSE}) p JOIN taxonomy t ON t.category = p.label
           WHERE p.file = 'news_labelled'),
r AS (SELECT label AS category, count(*) AS pos, (SELECT count(*) FROM k) AS n
      FROM k GROUP BY label)
SELECT r.category, k.line_id, CASE WHEN k.label = r.category THEN 1 ELSE -1 END AS y
FROM r CROSS JOIN k
WHERE k.label = r.category
   OR ('0x' || substr(md5('1:' || r.category || ':' || k.line_id), 1, 8))::BIGINT / 4294967296.0
      < coalesce(least(1.0, pos / nullif(n - pos, 0)), 1.0)
"""

_INDEXED = f"""
SELECT *, CAST(label AS INTEGER) AS label_index FROM ({_PARSE})
WHERE file = 'posts_by_index' AND regexp_full_match(label, '-?[0-9]+')
  AND TRY_CAST(label AS INTEGER) BETWEEN -1 AND 18
"""

ONE_VS_REST_LABELS_SQL = f"""
SELECT p.line_no, t.category, CASE WHEN p.label_index = t.idx THEN 1 ELSE -1 END AS y
FROM ({_INDEXED}) p CROSS JOIN taxonomy t
"""

_CORRECT = f"""
SELECT p.line_no, p.label AS predicted, i.label_index AS true_index,
       CASE WHEN i.label_index = -1 THEN 'Others' ELSE t.category END AS true_name, i.text
FROM ({_PARSE}) p JOIN ({_INDEXED}) i ON i.line_no = p.line_no
LEFT JOIN taxonomy t ON t.idx = i.label_index
WHERE p.file = 'posts_predicted'
"""

CORRECT_POST_LABELS_SQL = _CORRECT

MULTICLASS_ACCURACY_SQL = f"""
SELECT count(*) AS lines, count(*) FILTER (WHERE p.label = n.label) AS matches,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE p.label = n.label)) / count(*) END AS accuracy
FROM ({_PARSE}) p JOIN ({_PARSE}) n ON n.line_no = p.line_no
WHERE p.file = 'posts_predicted' AND n.file = 'posts_by_name'
"""

PREDICTIONS_SIDE_BY_SIDE_SQL = f"""
WITH n AS (SELECT line_no, label, text FROM ({_PARSE}) WHERE file = 'posts_by_name'),
p AS (SELECT line_no, label FROM ({_PARSE}) WHERE file = 'posts_predicted')
SELECT coalesce(n.line_no, p.line_no) AS line_no, n.label AS truth, p.label AS predicted,
       n.text
FROM n FULL OUTER JOIN p ON n.line_no = p.line_no
"""

CONFUSION_MATRIX_SQL = f"""
SELECT true_name AS truth, predicted AS prediction, count(*) AS n
FROM ({_CORRECT}) GROUP BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CORRECT}),
l AS (SELECT true_name AS label FROM c UNION SELECT predicted FROM c),
k AS (SELECT l.label,
             (SELECT count(*) FROM c WHERE true_name = l.label AND predicted = l.label) AS tp,
             (SELECT count(*) FROM c WHERE predicted = l.label AND true_name <> l.label) AS fp,
             (SELECT count(*) FROM c WHERE true_name = l.label AND predicted <> l.label) AS fn
      FROM l WHERE l.label IS NOT NULL),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM k)
SELECT label, tp, fp, fn, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision = 0 OR recall = 0 THEN 0.0
            ELSE 1 / (0.5 / precision + 0.5 / recall) END AS f
FROM r
"""

_MODEL_SCORES = r"""
m AS (SELECT model_key, arg_max(w, version) AS w, arg_max(b, version) AS b
      FROM models GROUP BY model_key),
tok AS (SELECT line_no, unnest(regexp_split_to_array(lower(text), '\s+')) AS t FROM x),
bk AS (SELECT line_no, CAST(('0x' || substr(md5(t), 1, 8))::BIGINT % 2000 AS INTEGER) AS k
       FROM tok WHERE t <> ''),
s AS (SELECT x.line_no, m.model_key, m.b + coalesce(sum(m.w[bk.k + 1]), 0) AS score
      FROM x CROSS JOIN m LEFT JOIN bk ON bk.line_no = x.line_no
      GROUP BY x.line_no, m.model_key, m.b)
"""

BINARY_CONFUSION_SQL = f"""
WITH x AS (SELECT a.line_no, a.line AS text, CAST(trim(c.line) AS DOUBLE) AS label
           FROM corpus_lines a JOIN corpus_lines c
             ON a.file = 'reviews_test_text' AND c.file = 'reviews_test_label'
            AND a.line_no = c.line_no WHERE trim(c.line) IN ('0', '1')),
{_MODEL_SCORES},
p AS (SELECT x.label, CASE WHEN s.score > 0 THEN 1.0 ELSE 0.0 END AS pred
      FROM x JOIN s ON s.line_no = x.line_no AND s.model_key = 'preference')
SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label <> pred)) / count(*) END
         AS error_rate
FROM p
"""

PER_CLASS_CONFUSION_SQL = f"""
WITH x AS ({_INDEXED}),
{_MODEL_SCORES},
hit AS (SELECT s.line_no, t.category FROM s JOIN taxonomy t ON t.category = s.model_key
        WHERE s.score > 0),
g AS (SELECT x.line_no, x.label_index, t.idx, t.category,
             EXISTS (SELECT 1 FROM hit h WHERE h.line_no = x.line_no
                     AND h.category = t.category) AS pred
      FROM x CROSS JOIN taxonomy t)
SELECT category,
       count(*) FILTER (WHERE label_index = idx AND pred) AS tp,
       count(*) FILTER (WHERE label_index <> idx AND NOT pred) AS tn,
       count(*) FILTER (WHERE label_index <> idx AND pred) AS fp,
       count(*) FILTER (WHERE label_index = idx AND NOT pred) AS fn,
       (count(*) FILTER (WHERE (label_index = idx) <> pred)) / count(*) AS error_rate
FROM g GROUP BY category
"""

TOPIC_BY_OVERLAP_SQL = f"""
WITH n AS (SELECT p.line_id, t.idx, t.category, p.text,
                  ('0x' || substr(md5('1:' || p.line_id), 1, 8))::BIGINT % 100 < 80 AS train
           FROM ({_PARSE}) p JOIN taxonomy t ON t.category = p.label WHERE p.file = 'news_labelled'),
w AS (SELECT DISTINCT line_id, idx, train, unnest(regexp_split_to_array(lower(text), '\\s+')) AS w FROM n),
z AS (SELECT idx, count(*) AS lines FROM n WHERE train GROUP BY idx),
s AS (SELECT w, w.idx, count(*) / any_value(z.lines) AS share FROM w JOIN z ON z.idx = w.idx
      WHERE train AND w <> '' GROUP BY w, w.idx),
y AS (SELECT w, arg_min(idx, (-share, idx)) AS topic FROM s GROUP BY w),
o AS (SELECT line_id, topic, count(*) AS n FROM w JOIN y USING (w) WHERE NOT train GROUP BY ALL),
b AS (SELECT line_id, arg_min(topic, (-n, topic)) AS topic, max(n) AS n FROM o GROUP BY line_id)
SELECT n.line_id, n.category, coalesce(t.category, 'Others') AS predicted, coalesce(b.n, 0)::INTEGER AS overlap
FROM n LEFT JOIN b USING (line_id) LEFT JOIN taxonomy t ON t.idx = b.topic WHERE NOT n.train
"""
