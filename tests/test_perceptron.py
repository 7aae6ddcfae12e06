import pytest
from pyspark.sql import functions as F

from tidings.operators import perceptron as PT
from tidings.plans import perceptron as P


def _trace_examples(spark):
    # Two features, three examples visited in the given order (made up for the test).
    rows = [(1, [0], [1.0], 1), (2, [1], [1.0], -1), (3, [0, 1], [1.0, 1.0], 1)]
    df = spark.createDataFrame(rows, "n long, idx array<int>, val array<double>, y int")
    return (df.withColumn("model_key", F.lit("m")).withColumn("shard", F.lit(0))
            .withColumn("segment", F.lit(0)).withColumn("order_keys", F.array("n"))
            .withColumn("ties", F.array("n")))


def _state(df):
    r = df.collect()[0]
    return [round(x, 9) for x in r["w"]], round(r["b"], 9), r


def test_online_trace(spark):
    ex = _trace_examples(spark)
    out = PT.final_state(PT.train(ex, PT.zero_models(ex, width=2), 1, False, width=2))
    w, b, _ = _state(out)
    assert w == [2.0, 0.0] and b == 1.0


def test_averaged_trace_and_in_place_history(spark):
    ex = _trace_examples(spark)
    first = PT.final_state(PT.train(ex, PT.zero_models(ex, width=2), 1, True, width=2))
    w, b, r = _state(first)
    assert w == [1.0, -0.25] and b == 0.5
    assert r["count_avg"] == 4.0 and r["beta_avg"] == 2.0
    again = PT.final_state(PT.train(ex.where("n = 1"), first, 1, True, width=2))
    w, b, _ = _state(again)
    assert w == [0.2, -0.45] and b == 0.1


def test_one_shard_mixing_equals_sequential(spark, sf001):
    seq = P.fit_online_perceptron(spark, sf001, epochs=3).collect()[0]
    ex = P.review_examples(spark, sf001).withColumn("model_key", F.lit(P.REVIEWS_KEY))
    mixed = PT.fit_mixed(
        ex, PT.zero_models(ex), 3, 1,
        order_parts=lambda e: (F.lit(f"0:{e}:"), F.col("line_no").cast("string")),
        tie_cols=["line_no"], id_col="line_no").collect()[0]
    assert mixed["w"] == seq["w"] and mixed["b"] == seq["b"]


@pytest.mark.parametrize("job", [P.fit_multilabel_perceptron])
def test_one_model_per_topic(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert len(rows) == 19 and all(len(r["w"]) == 2000 for r in rows)


def _test_error(spark, folder, model):
    from tidings.operators.scoring import linear_score

    test = P.review_examples(spark, folder, split="test")
    buckets = F.flatten(F.transform(F.arrays_zip("idx", "val"),
                                    lambda z: F.array_repeat(z["idx"], z["val"].cast("int"))))
    m = model.select(F.struct("w", "b").alias("m"))
    scored = test.crossJoin(m).select(
        "y", F.when(linear_score(F.col("m"), buckets) > 0, 1).otherwise(-1).alias("p"))
    return scored.select(F.avg((F.col("y") != F.col("p")).cast("double"))).first()[0]


def test_sharded_quality_close_to_sequential(spark, sf001):
    online = P.fit_online_perceptron(spark, sf001)
    mixed = P.sharded_perceptron(spark, sf001)
    assert _test_error(spark, sf001, mixed) <= _test_error(spark, sf001, online) + 0.05


def test_pretrained_models_append_and_reload(spark, sf001, tmp_path):
    table = str(tmp_path / "models")
    spark.read.parquet(f"{sf001}/models.parquet").write.parquet(table)
    rows = P.pretrain_topic_models(spark, sf001, model_table=table).collect()
    assert len(rows) == 19 and {r["version"] for r in rows} == {3}
    again = spark.read.parquet(table).where("version = 3").collect()
    by_key = {r["model_key"]: r for r in again}
    for r in rows:
        assert by_key[r["model_key"]]["w"] == r["w"] and by_key[r["model_key"]]["b"] == r["b"]


def test_learning_curve_has_every_variant_and_chunk(spark, sf001):
    rows = P.learning_curve_feedback(spark, sf001).collect()
    assert {(r["variant"], r["chunk"]) for r in rows} == {
        (v[0], c) for v in P.CURVE_VARIANTS for c in range(5)}
    assert all(0 <= r["exact"] <= r["hit"] <= 1 for r in rows)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_models_save_and_load(spark, sf001, tmp_path, fmt):
    from tidings.sources.models import load_models, save_models

    trained = P.fit_averaged_perceptron(spark, sf001, epochs=2)
    path = str(tmp_path / fmt)
    save_models(trained, path, history=True, fmt=fmt)
    back = load_models(spark, path, history=True, fmt=fmt).collect()[0]
    orig = trained.collect()[0]
    assert back["w"] == orig["w"] and back["u_avg"] == orig["u_avg"]
    assert back["count_avg"] == orig["count_avg"]
    bare = str(tmp_path / (fmt + "_bare"))
    save_models(trained, bare, history=False, fmt=fmt)
    reset = load_models(spark, bare, history=True, fmt=fmt).collect()[0]
    assert reset["w"] == orig["w"] and set(reset["u_avg"]) == {0.0}
    assert reset["count_avg"] == 1.0


def test_single_step_matches_the_trainer(spark):
    ex = _trace_examples(spark)
    models = PT.zero_models(ex, width=2).select("model_key", "w", "b")
    state = models
    for n in (1, 2, 3):
        state = PT.perceptron_step(state, ex.where(F.col("n") == n), "n").select(
            "model_key", "w", "b")
    stepped = state.collect()[0]
    trained = PT.final_state(PT.train(ex, PT.zero_models(ex, width=2), 1, False,
                                      width=2)).collect()[0]
    assert list(stepped["w"]) == list(trained["w"]) and stepped["b"] == trained["b"]


@pytest.mark.parametrize("averaged", [True, False])
def test_short_segments_end_in_the_same_states(spark, averaged):
    rows = [(f"m{i % 2}", i // 14, i, sorted({i % 5, i * i % 7, i % 3}), 1 if i * 7 % 5 < 2 else -1) for i in range(84)]
    ex = (spark.createDataFrame(rows, "model_key string, segment long, n long, idx array<int>, y int")
          .withColumn("val", F.transform("idx", lambda i: F.lit(1.0))).withColumn("shard", F.lit(0))
          .withColumn("order_keys", F.array(*[F.abs(F.xxhash64("n", F.lit(e))) for e in range(6)])).withColumn("ties", F.array("n")))
    start = spark.createDataFrame([("m0", [0.5] * 7, -0.25, [1.0] * 7, 2.0, 5.0)], PT.MODEL_STATE)
    train = lambda short: {(r.model_key, r.segment): r for r in PT.train(
        ex, start, 6, averaged, width=7, emit_unchanged=False, short_segments=short).collect()}
    visited, held = train(False), train(True)
    assert visited == held and len(held) > 2
