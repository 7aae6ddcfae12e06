import pytest

from comparing import assert_same_rows, duckdb_views
from tidings.plans import labelled as L

ORACLES = [
    (L.read_labelled_text, L.READ_LABELLED_TEXT_SQL),
    (L.align_review_lines, L.ALIGN_REVIEW_LINES_SQL),
    (L.encode_topic_labels, L.ENCODE_TOPIC_LABELS_SQL),
    (L.split_dataset, L.SPLIT_DATASET_SQL),
    (L.balance_classes, L.BALANCE_CLASSES_SQL),
    (L.one_vs_rest_labels, L.ONE_VS_REST_LABELS_SQL),
    (L.correct_post_labels, L.CORRECT_POST_LABELS_SQL),
    (L.multiclass_accuracy, L.MULTICLASS_ACCURACY_SQL),
    (L.predictions_side_by_side, L.PREDICTIONS_SIDE_BY_SIDE_SQL),
    (L.confusion_matrix, L.CONFUSION_MATRIX_SQL),
    (L.classification_report, L.CLASSIFICATION_REPORT_SQL),
    (L.binary_confusion, L.BINARY_CONFUSION_SQL),
    (L.per_class_confusion, L.PER_CLASS_CONFUSION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duckdb_views(folder), sql)


def test_split_is_disjoint_and_complete(spark, sf001):
    df = L.split_dataset(spark, sf001)
    assert df.count() == df.select("line_id").distinct().count()
    assert df.where("(split = 'train') = (chunk IS NULL)").count() == 0
