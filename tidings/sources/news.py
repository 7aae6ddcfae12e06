"""Monthly news archive files: one row per page, articles nested in ``response.docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import NEWS_ARCHIVE


def read_news_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """Read archive pages landed as multi-line JSON documents, with the nested schema."""
    return spark.read.schema(NEWS_ARCHIVE).option("multiLine", True).json(path)


def explode_articles(archive: DataFrame) -> DataFrame:
    """One row per element of ``response.docs``, keeping the page's year, month and id."""
    return archive.select("archive_id", "year", "month",
                          F.explode("response.docs").alias("d")).select(
        "archive_id", "year", "month", "d.*")
