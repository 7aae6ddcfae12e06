"""Plan shape: scoring and feed plans stay in the JVM and read only what they use."""
from tidings.plans import posts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_prunes_columns(spark, sf001):
    plan = _plan(posts.predict_topics(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    text = posts.predict_topics(spark, sf001)._jdf.queryExecution().toString()
    assert "u_avg" not in text.split("== Physical Plan ==")[1]


def test_head_rows_and_union(spark):
    from tidings.operators.ranking import head_rows, union_examples

    a = spark.createDataFrame([(3, "c"), (1, "a")], "id int, v string")
    b = spark.createDataFrame([("a", 1)], "v string, id int")
    both = union_examples(a, b)
    assert sorted(r["id"] for r in both.collect()) == [1, 1, 3]
    assert [r["id"] for r in head_rows(both, 2).collect()] == [1, 1]
    assert "TakeOrderedAndProject" in head_rows(both, 2)._jdf.queryExecution() \
        .executedPlan().toString()
