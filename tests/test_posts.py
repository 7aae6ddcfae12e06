import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.plans import posts

ORACLES = [
    (posts.hashed_term_features, posts.HASHED_TERM_FEATURES_SQL),
    (posts.predict_topics, posts.PREDICT_TOPICS_SQL),
    (posts.load_latest_model, posts.LOAD_LATEST_MODEL_SQL),
    (posts.frequency_spectrum, posts.FREQUENCY_SPECTRUM_SQL),
    (posts.filter_bbox, posts.FILTER_BBOX_SQL),
    (posts.flatten_posts, posts.FLATTEN_POSTS_SQL),
    (posts.term_frequencies, posts.TERM_FREQUENCIES_SQL),
    (posts.vocabulary_profile, posts.VOCABULARY_PROFILE_SQL),
    (posts.prepare_lexicon, posts.PREPARE_LEXICON_SQL),
    (posts.clean_posts, posts.CLEAN_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)
