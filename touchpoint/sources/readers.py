"""Readers for the inputs, always with a declared schema.

Every reader takes the location as an argument. ``read_inputs`` expects the
usual layout of one Parquet dataset per table under a folder
(``<folder>/sessions.parquet`` and so on).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchpoint.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA

TABLE_SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "ya_ads": ADS_SCHEMA,
    "vk_ads": ADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with the columns and types of its files, for checking them."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sessions")


def read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def read_ad_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The spend feeds by name, in a fixed order."""
    return {name: read_table(spark, folder, name) for name in ("ya_ads", "vk_ads")}


@dataclass(frozen=True)
class Inputs:
    sessions: DataFrame
    leads: DataFrame
    ya_ads: DataFrame
    vk_ads: DataFrame

    @property
    def feeds(self) -> list[DataFrame]:
        return [self.ya_ads, self.vk_ads]


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        sessions=read_sessions(spark, folder),
        leads=read_leads(spark, folder),
        ya_ads=read_table(spark, folder, "ya_ads"),
        vk_ads=read_table(spark, folder, "vk_ads"),
    )
