"""Writing results as tables that readers never see half-written.

Each publish writes the data into a fresh folder under the table's root and
then points the catalog table at it with one metadata change
(``ALTER TABLE ... SET LOCATION``, or ``CREATE TABLE ... LOCATION`` the first
time). A run that stops before the switch leaves the table as it was; a run
that is repeated replaces it instead of appending. Earlier version folders
are kept for readers still using them; removing old versions is a retention
task outside this library.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The folder the cluster keeps its tables in (the warehouse location)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming and ranking jobs need a shared checkpoint folder")
    return folder.rstrip("/")


def new_version_path(root: str, name: str) -> str:
    return f"{root}/{name}/v-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def point_table_at(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Switch (or create) table ``name`` to read the files at ``path``."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def table_location(spark: SparkSession, name: str) -> str | None:
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def write_version(df: DataFrame, name: str, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a version of table ``name`` that no reader sees yet; return its folder."""
    path = new_version_path(root, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def publish_table(df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` as the new version of table ``name``; return its folder."""
    path = write_version(df, name, root)
    point_table_at(df.sparkSession, name, path)
    return path


def publish_together(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Switch several tables to versions already written: all of them, or none if a switch fails."""
    before = {name: table_location(spark, name) for name in paths}
    try:
        for name, path in paths.items():
            point_table_at(spark, name, path)
    except BaseException:
        for name, path in before.items():
            if path:
                point_table_at(spark, name, path)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise


def publish_partitioned(df: DataFrame, name: str, root: str, partition_by: Sequence[str]) -> DataFrame:
    """Write ``df`` in one folder per value of ``partition_by`` and point the view ``name`` at it.

    A view needs no list of partitions in the catalog, which a change of
    location would leave out of date; filters still read only their folders.
    """
    path = write_version(df, name, root, partition_by)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.read.table(name).select(*df.columns)
