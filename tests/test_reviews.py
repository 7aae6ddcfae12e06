import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.plans import reviews as R

ORACLES = [
    (R.tf_idf_features, R.TF_IDF_FEATURES_SQL),
    (R.concordance, R.CONCORDANCE_SQL),
    (R.opinion_vote, R.OPINION_VOTE_SQL),
    (R.presence_features, R.PRESENCE_FEATURES_SQL),
    (R.smoothed_probabilities, R.SMOOTHED_PROBABILITIES_SQL),
    (R.rank_correlation, R.RANK_CORRELATION_SQL),
    (R.permutation_test, R.PERMUTATION_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)


def test_negation_scope_rules(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(["I", "don't", "like", "it", ".", "Good", "not", "bad", "no",
                                  "fun", "!", "ok"],)], "t array<string>")
    out = df.select(R.mark_negation(F.col("t")).alias("m")).collect()[0]["m"]
    assert out == ["I", "don't", "like_NEG", "it_NEG", ".", "Good", "not", "bad_NEG",
                   "no_NEG", "fun_NEG", "!", "ok"]
