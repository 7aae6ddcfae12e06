"""Find personal data in texts with patterns and boosted trees, all in Spark SQL expressions.

Strict patterns with checks (number ranges, Luhn digit, digit counts) give the
certain spans.  Generous generators propose more spans, which may overlap:
anything around an ``@``, runs of digits with separators.  Gradient-boosted
trees, trained on which proposals the strict patterns confirm, judge a
proposal by its format and its surroundings, not by the checks.  So a mistyped
number that looks like the confirmed ones is found as well.  A threshold per
kind, set on documents kept out of training, decides.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import saved
from tidings.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<start:int,kind:int,end:int>>"

#: The strict patterns.  A run that can't match is tried once only, not from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Generators and the kinds that each proposes.
PROPOSALS = (
    (r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+", ("email",)),
    (r"(?<![0-9])[0-9]++(?:[.,][0-9]++){2,}+", ("ip",)),
    (r"[+(]{0,2}[0-9][0-9\x20().-]{5,}[0-9]", ("card", "phone")),
)

#: What the trees see of a proposal: its kind, format and surroundings.
FEATURES = {
    "kind": lambda c: c["kind"],
    "length": lambda c: F.length(c["value"]),
    "digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")),
    "letters": lambda c: F.length(F.regexp_replace(c["value"], r"[^\p{L}]", "")),
    "dots": lambda c: F.length(F.regexp_replace(c["value"], r"[^.]", "")),
    "gaps": lambda c: F.length(F.regexp_replace(c["value"], r"[^\x20()-]", "")),
    "lead": lambda c: F.coalesce(F.regexp_extract(c["value"], "[0-9]", 0).try_cast("int"), F.lit(-1)),
    "plus": lambda c: c["value"].startswith("+").cast("int"),
    "glued": lambda c: (c["before"].rlike(r"[\p{L}0-9=/_-]$") | c["after"].rlike(r"^[\p{L}0-9=/_-]")).cast("int"),
    "cue": lambda c: c["before"].rlike(r"(?i)mail|phone|tel|call|fax|card|visa|pay|host|server|addr|contact").cast("int"),
    "numbers_before": lambda c: F.length(F.regexp_replace(c["before"], "[^0-9]", "")),
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all of its uses."""
    return F.transform(F.array(value), use)[0]


def span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: ``start``, ``end`` (code points), ``value``, ``before``, ``after``."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind = "struct<at:int,out:array<struct<start:int,end:int,value:string,before:string,after:string>>>"

    def add(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["before"])
        end = start + F.length(m["value"])
        one = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"),
                       F.right(m["before"], F.lit(24)).alias("before"), F.left(m["after"], F.lit(8)).alias("after"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(one)).alias("out")).cast(kind)

    def place(b: Column) -> Column:
        n = F.size(b["found"])
        rows = F.zip_with(F.zip_with(b["found"], F.slice(b["between"], 1, n), lambda v, w: F.struct(v.alias("value"), w.alias("before"))),
                          F.slice(b["between"], 2, n), lambda m, w: m.withField("after", w))
        return F.aggregate(rows, F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(kind), add, lambda acc: acc["out"])

    return bind(F.struct(found.alias("found"), between.alias("between")), place)


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        number = lambda part: F.regexp_replace(part, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) < 3) | (
            (F.length(number(p)) == 3) & (number(p) <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def certain_spans(text: Column) -> Column:
    """The strict patterns' spans: ``start``, ``kind`` (its number) and ``end``, in that order."""
    return F.array_sort(F.concat(*(
        F.transform(F.filter(find_all(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"])),
                    lambda m: span(m["start"], F.lit(n), m["end"])).cast(SPANS)
        for n, kind in enumerate(KINDS))))


def proposals(text: Column) -> Column:
    """Spans from the generators with their features, each once per kind it may be."""
    found = []
    for pattern, kinds in PROPOSALS:
        matches = find_all(text, pattern)
        found += [F.transform(matches, lambda m: m.withField("kind", F.lit(KINDS.index(kind)))) for kind in kinds]
    return F.transform(F.concat(*found), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), *(make(c).cast("double").alias(f"f_{name}") for name, make in FEATURES.items())))


def tree_score(description: str, names: list[str], row: Column) -> Column:
    """A fitted regression tree, as Spark prints it, turned into a column expression."""
    lines = [line.strip() for line in description.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read(at: int) -> tuple[Column, int]:
        if lines[at].startswith("Predict"):
            return F.lit(float(lines[at].split(":")[1])), at + 1
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        low, at = read(at + 1)
        high, at = read(at + 1)
        return F.when(row[names[int(feature)]] <= float(bound), low).otherwise(high), at

    return read(0)[0]


class SpanModel:
    """Boosted trees and the score per kind from which a proposal is accepted."""

    def __init__(self, trees: list[str], weights: list[float], thresholds: dict[int, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, row: Column) -> Column:
        names = [f"f_{n}" for n in FEATURES]
        return reduce(Column.__add__, (w * tree_score(t, names, row) for t, w in zip(self.trees, self.weights)))


def propose_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``certain`` spans and the ``proposals`` with their features, per document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", certain_spans(text).alias("certain"), proposals(text).alias("proposals"))


def fit_span_model(docs: DataFrame, precision: float = 0.9) -> SpanModel | None:
    """Train on the proposals in all documents, as :func:`fit_proposals` does."""
    return fit_proposals(propose_spans(docs), precision)


def fit_proposals(found: DataFrame, precision: float = 0.9) -> SpanModel | None:
    """Train on all ``proposals``; like ones are one row with their number as weight.

    A proposal counts as right when a strict pattern has the same span and
    kind.  A third of the documents sets the thresholds: the lowest score from
    which on at least ``precision`` of a kind's proposals are right.  Returns
    None when the documents don't hold both right and wrong proposals.
    """
    features = [f"f_{n}" for n in FEATURES]
    rows = saved(
        found.select((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("kept_out"), "certain", F.explode("proposals").alias("p"))
        .select("kept_out", "p.*", F.exists("certain", lambda s: (s["start"] == F.col("p.start")) & (s["end"] == F.col("p.end"))
                                            & (s["kind"] == F.col("p.f_kind"))).cast("double").alias("label"))
        .groupBy("kept_out", "label", *features).agg(F.count("*").cast("double").alias("weight"))
        .sortWithinPartitions("kept_out", "label", *features), "proposals")
    training = rows.where("not kept_out")
    if training.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    fitted = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(vectors.transform(training))
    model = SpanModel([t.toDebugString for t in fitted.trees], list(fitted.treeWeights), {})
    row = {f"f_{n}": F.col(f"f_{n}") for n in FEATURES}
    scores = (rows.where("kept_out").select(F.col("f_kind").cast("int").alias("kind"), F.round(model.score(row), 2).alias("score"), "label", "weight")
              .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
              .orderBy("kind", F.desc("score")).collect())
    for kind in range(len(KINDS)):
        right = n = 0
        for r in (r for r in scores if r.kind == kind):
            right, n = right + r.right, n + r.n
            if right >= precision * n:
                model.thresholds[kind] = r.score
    return model


def added_spans(proposed: Column, certain: Column, model: SpanModel) -> Column:
    """Accepted proposals that touch no certain span; of overlapping ones the best stays."""
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter(proposed, lambda p: ~F.exists(certain, lambda s: meets(s, p)))
    scored = F.transform(free, lambda p: span(p["start"], p["f_kind"].cast("int"), p["end"]).withField(
        "score", F.round(model.score(p), 2)))
    accepted = F.filter(scored, lambda p: reduce(Column.__or__, (
        (p["kind"] == k) & (p["score"] >= least) for k, least in model.thresholds.items()), F.lit(False)))
    rank = lambda p: F.struct(-p["score"], p["start"], p["kind"], p["end"])
    best = bind(accepted, lambda all_: F.filter(
        all_, lambda p: ~F.exists(all_, lambda o: meets(o, p) & (rank(o) < rank(p)))))
    return F.transform(best, lambda p: span(p["start"], p["kind"], p["end"])).cast(SPANS)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``doc_id``, ``certain`` and ``spans`` per document.

    Both are arrays of ``start``, ``kind`` (position in ``KINDS``) and ``end``
    in code points, end exclusive, ordered by start and kind.  ``spans`` holds
    the certain ones and what the model adds.  Null and empty texts have none.
    Repeated rows are treated alike; other columns are not read.
    """
    return judge_proposals(propose_spans(docs), model)


def judge_proposals(found: DataFrame, model: SpanModel | None) -> DataFrame:
    """The spans of :func:`find_personal_data` from what :func:`propose_spans` found."""
    more = added_spans(F.col("proposals"), F.col("certain"), model) if model else F.slice("certain", 1, 0)
    return found.select("doc_id", "certain", F.array_sort(F.concat("certain", more)).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    # Texts are searched once, for training and for the result.
    found = saved(propose_spans(read_table(spark, data_dir, "documents")), "proposed-spans")
    count = lambda n: F.size(F.filter("certain", lambda s: s["kind"] == n)).cast("long")
    return judge_proposals(found, fit_proposals(found)).select(
        "doc_id", *(count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)),
        F.sha2(written(F.col("certain")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
