"""Explicit schemas of the landed tables and a typed reader for them.

Every table is read with a declared schema, never inferred, so that a
malformed or drifting file fails loudly and nested columns can be pruned by
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_POSTS = (
    "id bigint, timestamp_ms string, created_at string, lang string, text string, "
    "user struct<id:bigint, name:string, screen_name:string>, "
    "place struct<id:string, full_name:string, country_code:string, place_type:string, "
    "bounding_box:struct<type:string, coordinates:array<array<array<double>>>>>, "
    "entities struct<hashtags:array<struct<text:string>>>, "
    "retweeted_status struct<id:bigint>"
)

MESSAGES = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
)

FEEDBACK_FORMS = (
    "request_id bigint, slot int, text string, shown_category string, "
    "chosen_category string, vote int, mode int, submitted_at timestamp"
)

NEWS_DOC = (
    "struct<_id:string, web_url:string, snippet:string, abstract:string, "
    "lead_paragraph:string, headline:struct<main:string, kicker:string>, "
    "pub_date:string, section_name:string, subsection_name:string, word_count:int>"
)

NEWS_ARCHIVE = (
    "archive_id bigint, year int, month int, "
    f"response struct<meta:struct<hits:int>, docs:array<{NEWS_DOC}>>"
)

CORPUS_LINES = "line_id bigint, file string, line_no bigint, line string"

TAGGED_TOKENS = "doc_id bigint, sent_id int, pos int, token string, tag string"

ANNOTATIONS = "coder string, item string, label string"

SENTENCE_PAIRS = (
    "pair_id bigint, source array<string>, target array<string>, hypothesis array<string>"
)

LEXICON = "word string, tag string, polarity double, subjectivity double, intensity double"

WORD_LISTS = "list_name string, entry string, score double"

TAXONOMY = "idx int, category string"

MODELS = (
    "model_key string, version bigint, featurizer string, w array<double>, b double, "
    "u_avg array<double>, beta_avg double, count_avg double"
)

WORD_LINKS = "pair_id bigint, source_pos int, target_pos int, sure boolean"

TREEBANK = (
    "doc_id bigint, sent_id int, pos int, token string, lemma string, tag string, head int, "
    "relation string, parsed_head int, parsed_relation string"
)

WIRE_REPORTS = "report_id bigint, text string"

API_LINES = "line_id bigint, line string"

SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "messages": MESSAGES,
    "feedback_forms": FEEDBACK_FORMS,
    "news_archive": NEWS_ARCHIVE,
    "corpus_lines": CORPUS_LINES,
    "tagged_tokens": TAGGED_TOKENS,
    "annotations": ANNOTATIONS,
    "sentence_pairs": SENTENCE_PAIRS,
    "lexicon": LEXICON,
    "word_lists": WORD_LISTS,
    "taxonomy": TAXONOMY,
    "models": MODELS,
    "word_links": WORD_LINKS,
    "treebank": TREEBANK,
    "wire_reports": WIRE_REPORTS,
    "api_lines": API_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system Spark reads it from."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in whatever file system Spark reads it from; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    return [found.getPath().getName() for found in files.listStatus(place) if found.isDirectory()]


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    When ``<name>.parquet`` is a folder it is watched as is; otherwise
    ``data_dir`` is watched for files named ``<name>*.parquet``.  Files that
    land later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
