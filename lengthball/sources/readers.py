"""Readers for the feed and the two lookups, in Parquet or CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthball.sources.schemas import (
    BATTER_AVERAGES, DELIVERIES, RATING_COLUMNS, VENUE_DETAILS, conform,
)

# Tokens read as a missing value in hand-made CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, schema, required: tuple = (), multi_line: bool = True) -> DataFrame:
    """A CSV file with a header row, bound to ``schema`` by column name.

    Every field is read as text first (so a quoted comma stays inside its
    field and nothing is inferred), missing-value tokens become NULL, and each
    column is then cast to its declared type.  Other text is kept exactly.
    With ``multi_line``, fields may hold line breaks, and each file is one task;
    without it, Spark splits large files over many tasks.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    cleaned = raw.select([
        F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    return conform(cleaned, schema, required)


def read_deliveries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ball-by-ball feed, bound by name and cast to the declared schema."""
    if fmt == "csv":
        return read_csv_table(spark, path, DELIVERIES, RATING_COLUMNS, multi_line=False)
    return conform(spark.read.parquet(path), DELIVERIES, RATING_COLUMNS)


def read_batter_averages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return read_csv_table(spark, path, BATTER_AVERAGES, ("Player", "Average"))
    return conform(spark.read.parquet(path), BATTER_AVERAGES, ("Player", "Average"))


def read_venue_details(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return read_csv_table(spark, path, VENUE_DETAILS, ("venue_name", "pitch_surface_type"))
    return conform(spark.read.parquet(path), VENUE_DETAILS, ("venue_name", "pitch_surface_type"))


@dataclass(frozen=True)
class Inputs:
    """The three input tables of the rating job."""

    deliveries: DataFrame
    batters: DataFrame
    venues: DataFrame

    def with_deliveries(self, deliveries: DataFrame) -> "Inputs":
        return Inputs(deliveries, self.batters, self.venues)


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``deliveries``, ``batter_averages`` and ``venue_details`` from a folder of Parquet tables."""
    base = folder.rstrip("/")
    return Inputs(
        read_deliveries(spark, f"{base}/deliveries.parquet"),
        read_batter_averages(spark, f"{base}/batter_averages.parquet"),
        read_venue_details(spark, f"{base}/venue_details.parquet"),
    )
