"""Read the staged input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STAGED_TABLES = ("site_actions", "signups", "page_categories", "feed_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet`` (file or dataset folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Staged:
    """The staged inputs of a run: actions, signups and page lookup, as text."""

    actions: DataFrame
    signups: DataFrame
    pages: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Staged":
        return cls(read_table(spark, folder, "site_actions"),
                   read_table(spark, folder, "signups"),
                   read_table(spark, folder, "page_categories"))
