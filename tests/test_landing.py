"""Landed lines, the rebuilt feed and topic reports against plain versions."""

import json
import os

from pyspark.sql import functions as F
from tidings.plans import perceptron as P


def plain_outcomes(lines):
    first, found = {}, {}
    for line_id, line in sorted(lines):
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        if not line.strip():
            found[line_id] = ("blank", None)
        elif not isinstance(value, dict):
            found[line_id] = ("not_json", None)
        elif type(value.get("id")) is not int:
            found[line_id] = ("no_id", None)
        elif not isinstance(value.get("text"), str):
            found[line_id] = ("no_text", None)
        else:
            found[line_id] = ("post" if first.setdefault(value["id"], line_id) == line_id else "repeat", value["id"])
    return found


def test_topic_report_counts_every_line(spark):
    # Two made-up models: A marks every line, B none; C has no model.
    test = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "z")], "label string, text string")
    models = spark.createDataFrame([("A", [0.0] * 2000, 1.0), ("B", [0.0] * 2000, 0.0)], "model_key string, w array<double>, b double")
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "category string")
    got = {r.category: tuple(r)[1:] for r in P.mark_counts(test, models, names).collect()}
    assert got == {"A": (2, 2, 0, 1, 0, 1 / 3), "B": (1, 0, 2, 0, 1, 1 / 3), "C": (0, 0, 3, 0, 0, 0.0)}


def test_topic_models_find_held_out_topics(spark, sf001):
    total = P.topic_perceptron_report(spark, sf001).agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "fp", "tn")]).first()
    assert total.tp / (total.tp + total.fn) > total.fp / (total.fp + total.tn)
