"""Perceptron training jobs: reviews (binary), topics (one-vs-rest), pretraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.hashing import FEATURIZER
from tidings.operators import labels as L
from tidings.operators import perceptron as PT
from tidings.operators.features import token_buckets
from tidings.operators.scoring import linear_score
from tidings.sources import labelled as LT
from tidings.session import scratch_path
from tidings.sources.tables import read_table

REVIEWS_KEY = "reviews"
EPOCHS = 10
SEED = 0


def review_examples(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Review lines of one split as examples: y = +1 for label 1, -1 for label 0."""
    pairs = LT.align_review_lines(read_table(spark, data_dir, "corpus_lines")).where(
        F.col("split") == split)
    return PT.example_table(pairs, "text").withColumn(
        "y", F.when(F.col("label") == 1.0, 1).otherwise(-1))


def _line_order(df: DataFrame, epochs: int, seed: int, id_col: str) -> DataFrame:
    """Epoch e visits lines by ``h(seed:e:id)``, ties by id."""
    return (df.withColumn("order_keys", PT.epoch_keys(
                epochs, F.lit(f"{seed}:"), parts_after_epoch=(F.lit(":"),
                                                               F.col(id_col).cast("string"))))
            .withColumn("ties", F.array(F.col(id_col).cast("bigint"))))


def _single(df: DataFrame, key: str | None = None) -> DataFrame:
    out = df.withColumn("shard", F.lit(0)).withColumn("segment", F.lit(0))
    return out.withColumn("model_key", F.lit(key)) if key else out


def fit_online_perceptron(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                          seed: int = SEED) -> DataFrame:
    """Binary online perceptron on the training reviews, ten epochs from zero."""
    ex = _line_order(_single(review_examples(spark, data_dir), REVIEWS_KEY), epochs, seed,
                     "line_no")
    trained = PT.train(ex, PT.zero_models(ex), epochs, averaged=False, count_errors=False)
    return PT.final_state(trained).select("model_key", "w", "b",
                                          F.col("mistakes").cast("bigint"))


def fit_averaged_perceptron(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                            seed: int = SEED) -> DataFrame:
    """Binary averaged perceptron on the training reviews, ten epochs from zero."""
    ex = _line_order(_single(review_examples(spark, data_dir), REVIEWS_KEY), epochs, seed,
                     "line_no")
    trained = PT.train(ex, PT.zero_models(ex), epochs, averaged=True, count_errors=False)
    return PT.final_state(trained).select("model_key", "w", "b", "u_avg", "beta_avg",
                                          "count_avg")


def sharded_perceptron(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                       shards: int = 8, seed: int = SEED) -> DataFrame:
    """The review perceptron by iterative parameter mixing over hash shards."""
    ex = review_examples(spark, data_dir).withColumn("model_key", F.lit(REVIEWS_KEY))
    model = PT.fit_mixed(
        ex, PT.zero_models(ex), epochs, shards,
        order_parts=lambda e: (F.lit(f"{seed}:{e}:"), F.col("line_no").cast("string")),
        tie_cols=["line_no"], id_col="line_no", seed=seed)
    return model.select("model_key", "w", "b")


def _topic_posts(spark, data_dir) -> DataFrame:
    lines = read_table(spark, data_dir, "corpus_lines")
    parsed = LT.read_labelled_text(lines, {"posts_by_index": LT.POST_SEP})
    idx = F.when(F.col("label").rlike(r"^-?[0-9]+$"), F.col("label").try_cast("int"))
    return parsed.withColumn("label_index", idx).where(F.col("label_index").between(-1, 18))


def fit_multilabel_perceptron(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                              seed: int = SEED) -> DataFrame:
    """One independent online perceptron per topic, one-vs-rest, all topics in one job."""
    tax = read_table(spark, data_dir, "taxonomy")
    posts = PT.example_table(_topic_posts(spark, data_dir), "text")
    ex = L.one_vs_rest(posts, tax).withColumnRenamed("category", "model_key")
    ex = _line_order(_single(ex), epochs, seed, "line_no")
    trained = PT.train(ex, PT.zero_models(tax.withColumnRenamed("category", "model_key")),
                       epochs, averaged=False, count_errors=False)
    return PT.final_state(trained).select("model_key", "w", "b")


def news_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.split_dataset(LT.read_labelled_text(read_table(spark, data_dir, "corpus_lines"), {"news_labelled": LT.NEWS_SEP}))


def learn_news_topics(spark: SparkSession, data_dir: str, epochs: int, averaged_epochs: int, seed: int = SEED) -> DataFrame:
    """Per topic: online epochs over its balanced training lines from zero, then averaged ones.

    Topics without training lines have no row.
    """
    tax = read_table(spark, data_dir, "taxonomy")
    balanced = L.balance_classes(news_by_split(spark, data_dir).where(F.col("split") == "train"), tax).withColumnRenamed("category", "model_key")
    ex = _line_order(_single(PT.example_table(balanced, "text")), epochs + averaged_epochs, seed, "line_id")
    online = PT.final_state(PT.train(
        ex.withColumn("order_keys", F.slice("order_keys", 1, epochs)),
        PT.zero_models(tax.withColumnRenamed("category", "model_key")), epochs, averaged=False, count_errors=False))
    return PT.final_state(PT.train(
        ex.withColumn("order_keys", F.slice("order_keys", epochs + 1, averaged_epochs)),
        online, averaged_epochs, averaged=True, count_errors=False))


def topic_perceptron_report(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, averaged_epochs: int = 3) -> DataFrame:
    """Confusion counts of one perceptron per topic on the held-out news lines with a taxonomy label.

    A model marks the lines that it scores above 0; one without training lines marks none.
    """
    tax = read_table(spark, data_dir, "taxonomy")
    test = (news_by_split(spark, data_dir).where(F.col("split") == "test")
            .join(F.broadcast(tax.select(F.col("category").alias("label"))), "label", "left_semi"))
    models = learn_news_topics(spark, data_dir, epochs, averaged_epochs).select("model_key", "w", "b").checkpoint(eager=True)
    return mark_counts(test, models, tax)


def mark_counts(test: DataFrame, models: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per taxonomy category: ``positives, tp, tn, fp, fn, error_rate`` over all ``test`` lines (``label``, ``text``)."""
    # One model per topic: a value bounded by the taxonomy that travels with the lines.
    bundle = models.select(F.collect_list(F.struct("model_key", "w", "b"))).scalar()
    marked = (test.withColumn("m", bundle).withColumn("buckets", token_buckets(F.col("text")))
              .select("label", F.transform(F.filter("m", lambda m: linear_score(m, F.col("buckets")) > 0), lambda m: m["model_key"]).alias("marks")))
    per_label = marked.groupBy("label").agg(F.count("*").alias("n"))
    per_mark = (marked.select("label", F.explode("marks").alias("category")).groupBy("category")
                .agg(F.count("*").alias("marked"), F.count(F.when(F.col("label") == F.col("category"), 1)).alias("tp")))
    total = test.select(F.count("*")).scalar()
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    counts = (taxonomy.select("category").join(per_label.withColumnRenamed("label", "category"), "category", "left")
              .join(per_mark, "category", "left").select("category", zero("n"), zero("marked"), zero("tp")).withColumn("total", total))
    fp, fn = F.col("marked") - F.col("tp"), F.col("n") - F.col("tp")
    return counts.select("category", F.col("n").alias("positives"), "tp", (F.col("total") - F.col("n") - fp).alias("tn"),
                         fp.alias("fp"), fn.alias("fn"), F.try_divide(fp + fn, "total").alias("error_rate"))


def pretrain_topic_models(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                          averaged_epochs: int = 1, seed: int = SEED,
                          model_table: str | None = None) -> DataFrame:
    """Per topic: balanced training lines, 10 online epochs, then averaged epochs.

    Trains on the train part of the labelled news lines only and returns one
    new model row per topic, versioned one above the newest stored version.
    The rows are appended to the model table at ``model_table`` and read
    back from it; without one, a fresh table under the checkpoint folder,
    seeded with the stored models, receives them.
    """
    models = read_table(spark, data_dir, "models")
    averaged = learn_news_topics(spark, data_dir, epochs, averaged_epochs, seed)
    version = models.select(F.coalesce(F.max("version"), F.lit(0)) + 1).scalar()
    rows = averaged.select("model_key", version.alias("version"),
                           F.lit(FEATURIZER).alias("featurizer"), "w", "b", "u_avg",
                           "beta_avg", "count_avg")
    if model_table is None:
        model_table = scratch_path(spark, "models")
        models.write.parquet(model_table)
    rows = rows.checkpoint(eager=True)
    append_models(rows, model_table)
    new = rows.select("model_key", "version")
    return spark.read.parquet(model_table).join(new, ["model_key", "version"], "left_semi")


def append_models(models: DataFrame, path: str) -> None:
    """Append model rows to the model table at ``path``."""
    models.write.mode("append").parquet(path)


MAX_CURVE_STATES = 100_000

# Learning-curve variants: (name, warm start, averaged, epochs per chunk).
CURVE_VARIANTS = [("cold_online", False, False, 10), ("warm_online", True, False, 10),
                  ("warm_averaged_1", True, True, 1), ("warm_averaged_10", True, True, 10)]


def _curve_scores(states: DataFrame, test: DataFrame) -> DataFrame:
    """Score held-out posts with every ``(variant, topic, chunk)`` state.

    Weights are joined in long form on the buckets the posts use, so each
    state row is shuffled once rather than copied to every post.
    """
    weights = states.select("variant", "category", "chunk", "b",
                            F.posexplode("w").alias("bucket", "wj")).where(F.col("wj") != 0)
    feats = test.select("line_id", F.explode(F.arrays_zip("idx", "val")).alias("f")).select(
        "line_id", F.col("f.idx").alias("bucket"), F.col("f.val").alias("val"))
    dots = feats.join(weights, "bucket").groupBy("variant", "category", "chunk", "line_id").agg(
        F.sum(F.col("wj") * F.col("val")).alias("dot"))
    # Every post is scored by every state: the states are few (variants x topics x
    # chunks), so they travel as one bounded array value.
    keys = states.select(F.when(F.count("*") <= MAX_CURVE_STATES, F.collect_list(
        F.struct("variant", "category", "chunk", "b")))
        .otherwise(F.raise_error(F.lit("too many model states")))).scalar()
    grid = test.select("line_id", F.explode(keys).alias("k")).select("line_id", "k.*")
    return grid.join(dots, ["variant", "category", "chunk", "line_id"], "left").select(
        "variant", "category", "chunk", "line_id",
        (F.coalesce(F.col("dot"), F.lit(0.0)) + F.col("b") > 0).alias("fires"))


def learning_curve_feedback(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy of four topic perceptron variants before and after each of
    four training chunks of the hand-labelled posts.

    Warm variants start from topic models pretrained on the labelled news
    lines; every variant trains one-vs-rest on the chunks in order (a chunk
    is a segment of the trainer, so one job walks all four).  ``exact`` is
    the share of held-out posts whose predicted topics are exactly their
    true topic (``Others``: no topic fires); ``hit`` the share whose true
    topic is among the predicted ones.
    """
    tax = read_table(spark, data_dir, "taxonomy")
    posts = L.split_dataset(PT.example_table(_topic_posts(spark, data_dir), "text"))
    train_posts = posts.where(F.col("split") == "train").withColumn(
        "segment", (F.col("chunk") + 1).cast("bigint"))
    test = posts.where(F.col("split") == "test").persist()
    warm = pretrain_topic_models(spark, data_dir).select(
        "model_key", "w", "b", "u_avg", "beta_avg", "count_avg")
    cold = PT.zero_models(tax.withColumnRenamed("category", "model_key"))
    ex = L.one_vs_rest(train_posts, tax)
    finals = []
    for name, is_warm, averaged, epochs in CURVE_VARIANTS:
        start = (warm if is_warm else cold).withColumn("variant", F.lit(name))
        tagged = _line_order(ex.withColumn("shard", F.lit(0))
                             .withColumn("model_key", F.col("category")), epochs, seed,
                             "line_id")
        trained = PT.train(tagged, start.drop("variant"), epochs, averaged, count_errors=False)
        initial = start.select("variant", F.col("model_key").alias("category"),
                               F.lit(0).alias("chunk"), "w", "b")
        after = trained.select(F.lit(name).alias("variant"),
                               F.col("model_key").alias("category"),
                               F.col("segment").cast("int").alias("chunk"), "w", "b")
        finals += [initial, after]
    states = finals[0]
    for f in finals[1:]:
        states = states.unionByName(f)
    states = states.checkpoint(eager=True)
    fired = _curve_scores(states, test)
    truth = test.select("line_id", "label_index")
    idx = F.broadcast(tax.select(F.col("category"), F.col("idx")))
    per_post = fired.join(idx, "category").groupBy("variant", "chunk", "line_id").agg(
        F.collect_set(F.when(F.col("fires"), F.col("idx"))).alias("pred"))
    judged = per_post.join(truth, "line_id").select(
        "variant", "chunk",
        F.when(F.col("label_index") == -1, F.size("pred") == 0)
        .otherwise((F.size("pred") == 1) & F.array_contains("pred", F.col("label_index")))
        .alias("exact"),
        F.when(F.col("label_index") == -1, F.size("pred") == 0)
        .otherwise(F.array_contains("pred", F.col("label_index"))).alias("hit"))
    return judged.groupBy("variant", "chunk").agg(
        F.count("*").alias("test_posts"),
        F.avg(F.col("exact").cast("double")).alias("exact"),
        F.avg(F.col("hit").cast("double")).alias("hit"))
