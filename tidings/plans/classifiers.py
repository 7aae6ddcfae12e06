"""Classifier jobs on MLlib and on the perceptron trainer, with comparisons.

Features are the hashed term counts used everywhere else (index = bucket),
built JVM-side as sparse vectors; every model is fitted on training lines
only and evaluated on the test lines in one aggregation pass.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import labels as L
from tidings.operators import metrics as M
from tidings.operators import perceptron as PT
from tidings.operators.features import with_ml_features
from tidings.operators.scoring import linear_score
from tidings.plans import perceptron as P
from tidings.plans.reviews import review_vocabulary, reviews
from tidings.session import scratch_path
from tidings.sources import labelled as LT
from tidings.sources.tables import read_table


def _review_sets(spark, data_dir):
    data = with_ml_features(reviews(spark, data_dir), "text")
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def fit_linear_svm(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Linear SVM fitted on the training reviews; predictions for the test reviews."""
    train, test = _review_sets(spark, data_dir)
    model = LinearSVC(maxIter=max_iter, featuresCol="features", labelCol="label").fit(train)
    return model.transform(test).select("line_no", "label", "prediction")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression with intercept; test probabilities of label 1."""
    train, test = _review_sets(spark, data_dir)
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(train)
    out = model.transform(test)
    return out.select("line_no", "label",
                      vector_to_array("probability")[1].alias("probability"),
                      "prediction")


def _naive_bayes(train):
    return NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="features",
                      labelCol="label").fit(train)


def _perceptron_runs():
    """(run name, online epochs, averaged epochs)."""
    return [("online_1", 1, 0), ("online_10", 10, 0), ("averaged_1", 0, 1),
            ("averaged_5", 0, 5), ("averaged_10", 0, 10), ("averaged_100", 0, 100),
            ("online_then_averaged_1", 10, 1), ("online_then_averaged_10", 10, 10)]


def _fit_runs(spark, data_dir, runs, seed=0):
    """Train every perceptron run; runs with the same schedule train in one job."""
    base = P.review_examples(spark, data_dir)
    total = max(o + a for _, o, a in runs)
    ex = P._line_order(base.withColumn("shard", F.lit(0)).withColumn("segment", F.lit(0)),
                       total, seed, "line_no")
    finals = []
    for online, averaged in sorted({(o, a) for _, o, a in runs}):
        names = [n for n, o, a in runs if (o, a) == (online, averaged)]
        tagged = ex.withColumn("model_key", F.explode(F.array(*[F.lit(n) for n in names])))
        state = PT.zero_models(tagged)
        if online:
            state = PT.final_state(PT.train(
                tagged.withColumn("order_keys", F.slice("order_keys", 1, online)),
                state, online, averaged=False))
        if averaged:
            state = PT.final_state(PT.train(
                tagged.withColumn("order_keys", F.slice("order_keys", online + 1, averaged)),
                state, averaged, averaged=True))
        finals.append(state.select("model_key", "w", "b"))
    out = finals[0]
    for f in finals[1:]:
        out = out.unionByName(f)
    return out


def _score_perceptrons(models: DataFrame, test: DataFrame) -> DataFrame:
    """Predictions of every perceptron on every test line (models are few: shipped whole)."""
    bundle = models.select(F.collect_list(F.struct("model_key", "w", "b"))).scalar()
    staged = (PT.example_table(test, "text").withColumn("_m", bundle)
              .withColumn("_buckets", F.flatten(F.transform(
                  F.arrays_zip("idx", "val"),
                  lambda z: F.array_repeat(z["idx"], z["val"].cast("int"))))))
    ex = staged.select("line_no", "label", "_buckets", F.explode("_m").alias("m"))
    return ex.select(F.col("m.model_key").alias("model"), "line_no", "label",
                     F.when(linear_score(F.col("m"), F.col("_buckets")) > 0, 1.0)
                     .otherwise(0.0).alias("prediction"))


def compare_binary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts on the test reviews for naive Bayes, SVM, logistic and eight perceptrons."""
    train, test = _review_sets(spark, data_dir)
    preds = []
    for name, est in [("naive_bayes", NaiveBayes(smoothing=1.0, modelType="multinomial")),
                      ("linear_svm", LinearSVC(maxIter=100)),
                      ("logistic", LogisticRegression())]:
        model = est.setFeaturesCol("features").setLabelCol("label").fit(train)
        preds.append(model.transform(test).select(F.lit(name).alias("model"), "line_no",
                                                  "label", "prediction"))
    runs = _perceptron_runs()
    preds.append(_score_perceptrons(_fit_runs(spark, data_dir, runs),
                                    reviews(spark, data_dir).where(F.col("split") == "test")))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    return M.binary_confusion(allp, "label", "prediction", by=["model"])


# --- topic classifiers over the labelled news lines ------------------------

def news_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled news lines with a taxonomy index, split, and feature vectors."""
    tax = read_table(spark, data_dir, "taxonomy")
    news = LT.read_labelled_text(read_table(spark, data_dir, "corpus_lines"),
                                 {"news_labelled": LT.NEWS_SEP})
    enc = L.encode_labels(news, tax).where(F.col("label_index") >= 0)
    enc = enc.join(F.broadcast(tax.select(F.col("idx").alias("label_index"))),
                   "label_index", "left_semi")
    return with_ml_features(L.split_dataset(enc), "text").withColumn(
        "label", F.col("label_index").cast("double"))


def _multiclass(est, spark, data_dir) -> DataFrame:
    data = news_examples(spark, data_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = est.setFeaturesCol("features").setLabelCol("label").fit(train)
    return model.transform(test).select("line_id", F.col("label_index").cast("int"),
                                        F.col("prediction").cast("int").alias("predicted_index"))


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree topic classifier (default settings) on the news lines."""
    return _multiclass(DecisionTreeClassifier(seed=0), spark, data_dir)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of ten trees on the news lines."""
    return _multiclass(RandomForestClassifier(numTrees=10, seed=0), spark, data_dir)


def fit_ovr_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary logistic model per topic; the highest score picks the topic."""
    lr = LogisticRegression(maxIter=100, tol=1e-6, fitIntercept=True)
    return _multiclass(OneVsRest(classifier=lr), spark, data_dir)


def compare_multiclass_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of naive Bayes, decision tree, random forest and one-vs-rest logistic."""
    data = news_examples(spark, data_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    models = [("naive_bayes", NaiveBayes(smoothing=1.0, modelType="multinomial")),
              ("decision_tree", DecisionTreeClassifier(seed=0)),
              ("random_forest", RandomForestClassifier(numTrees=10, seed=0)),
              ("ovr_logistic", OneVsRest(classifier=LogisticRegression(maxIter=100, tol=1e-6)))]
    preds = None
    for name, est in models:
        m = est.setFeaturesCol("features").setLabelCol("label").fit(train)
        p = m.transform(test).select(F.lit(name).alias("model"), "label", "prediction")
        preds = p if preds is None else preds.unionByName(p)
    return preds.groupBy("model").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0))
        .alias("accuracy"))


def persist_pipeline(model, path: str):
    """Save a fitted MLlib model and load it back."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def naive_bayes_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes trained on news lines; one best topic per corrected post."""
    tax = read_table(spark, data_dir, "taxonomy")
    data = news_examples(spark, data_dir)
    model = _naive_bayes(data.where(F.col("split") == "train"))
    model = persist_pipeline(model, os.path.join(scratch_path(spark, "naive-bayes"), "model"))
    posts = LT.read_labelled_text(read_table(spark, data_dir, "corpus_lines"),
                                  {"posts_by_name": LT.POST_SEP})
    pred = model.transform(with_ml_features(posts, "text")).withColumn(
        "idx", F.col("prediction").cast("int"))
    named = pred.join(F.broadcast(tax), "idx", "left")
    return named.select("line_no", F.col("category").alias("predicted_category"))


def fit_maxent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-entropy (multinomial logistic) classifier over word-presence features."""
    from pyspark.ml.feature import CountVectorizerModel

    vocab = [r["word"] for r in review_vocabulary(spark, data_dir).orderBy("rank").collect()]
    data = reviews(spark, data_dir).withColumn(
        "_w", F.array_distinct(F.split(F.lower("text"), r"\s+")))
    cv = CountVectorizerModel.from_vocabulary(vocab or [""], inputCol="_w",
                                              outputCol="features", binary=True)
    data = cv.transform(data)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = LogisticRegression(family="multinomial", featuresCol="features",
                               labelCol="label").fit(train)
    probs = model.transform(test).select("line_no", vector_to_array("probability").alias("p"))
    return probs.select("line_no", F.posexplode("p").alias("class", "probability")).select(
        "line_no", F.col("class").cast("int"), "probability")
