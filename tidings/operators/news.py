"""Operators that turn archive articles into a labelled topic corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sections whose non-empty subsection is the article's topic.
PARENT_SECTIONS = ["Arts", "U.S.", "Business Day"]


def nonempty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def resolve_section(section: Column, subsection: Column,
                    parents: list[str] = PARENT_SECTIONS) -> Column:
    """The article's topic: its section, or under a parent section its subsection."""
    return F.when(section.isin(parents) & nonempty(subsection).isNotNull(),
                  subsection).otherwise(section)


def latest_copy(articles: DataFrame, id_col: str = "_id") -> DataFrame:
    """One row per article id: the copy from the latest (year, month), then archive id."""
    cols = [c for c in articles.columns if c != id_col]
    return (articles.groupBy(id_col)
            .agg(F.max_by(F.struct(*cols), F.struct("year", "month", "archive_id")).alias("a"))
            .select(id_col, "a.*"))


def project_articles(articles: DataFrame) -> DataFrame:
    """Article id, topic, text (abstract, else snippet), url and headline."""
    return articles.select(
        F.col("_id").alias("article_id"),
        resolve_section(F.col("section_name"), F.col("subsection_name")).alias("category"),
        F.coalesce(nonempty(F.col("abstract")), nonempty(F.col("snippet"))).alias("text"),
        F.col("web_url").alias("url"),
        F.col("headline.main").alias("headline"))


def keep_known_categories(df: DataFrame, taxonomy: DataFrame,
                          col: str = "category") -> DataFrame:
    """Keep rows whose topic is a taxonomy name (broadcast semi join on a fixed table)."""
    return df.join(F.broadcast(taxonomy.select(F.col("category").alias(col))), col, "left_semi")


def labelled_lines(corpus: DataFrame, sep: str = "  ") -> DataFrame:
    """``category <sep> text`` lines with embedded line breaks turned into spaces."""
    return corpus.select(F.concat_ws(sep, "category",
                                     F.regexp_replace("text", r"[\r\n]+", " ")).alias("value"))
