"""Writing results: named tables with comments and properties, size-balanced folders, compaction.

A published table is an external Parquet table whose files live in a folder of their own
for each write. The catalog entry is switched to the new folder only after the write has
finished, so readers never see a half-written table, a restarted run simply writes again,
and no earlier files are deleted by the job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_location(root: str, name: str) -> str:
    """A fresh folder under ``root`` for one write of table ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{name.replace('.', '/')}/write={stamp}-{uuid.uuid4().hex[:8]}"


def _same_columns(spark: SparkSession, name: str, location: str) -> bool:
    """Whether ``name`` is an unpartitioned table with the columns of the files at ``location``."""
    if not spark.catalog.tableExists(name) or any(c.isPartition for c in spark.catalog.listColumns(name)):
        return False
    old, new = spark.read.table(name).schema, spark.read.parquet(location).schema
    return [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in new]


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Point the catalog table ``name`` at ``location``, with its comment and properties.

    An existing table with the same columns is switched to the new folder in one step, so readers
    always find it. With other columns, or partitions, it is dropped and created again; dropping an
    external table removes only its catalog entry, never its files.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    props = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in (properties or {}).items())
    if not partition_by and _same_columns(spark, name, location):
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_text(comment) if comment else 'NULL'}")
        if props:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_text(location)}")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    ddl += f" LOCATION {_sql_text(location)}"
    if comment:
        ddl += f" COMMENT {_sql_text(comment)}"
    if props:
        ddl += f" TBLPROPERTIES ({props})"
    spark.sql(ddl)
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to a fresh folder, then register it as table ``name``; returns the folder."""
    location = new_location(root, name)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    register_table(df.sparkSession, name, location, comment, properties, partition_by)
    return location


def add_partition(spark: SparkSession, name: str, schema: StructType, column: str, value: str, location: str) -> None:
    """Make the files at ``location`` one partition of table ``name``, in place of an earlier one of that value."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        home = location.rsplit("/", 1)[0] + "/partitions"
        spark.sql(
            f"CREATE TABLE {name} ({columns}, {column} string) USING parquet "
            f"PARTITIONED BY ({column}) LOCATION {_sql_text(home)}"
        )
    spec = f"PARTITION ({column} = {_sql_text(value)})"
    if spark.sql(f"SHOW PARTITIONS {name} {spec}").isEmpty():
        spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION {_sql_text(location)}")
    else:
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {_sql_text(location)}")
    spark.catalog.refreshTable(name)


def table_metadata(spark: SparkSession, name: str) -> dict[str, str]:
    """Comment and properties of a catalog table, as one dictionary ('comment' for the comment)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Comment":
            props["comment"] = row["data_type"]
    return props


def balanced_write(df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Write ``df`` to the new folder ``path`` as files of about ``target_bytes`` each.

    How many bytes rows take is known only once they are written. So they are first written as they
    come, in row groups small enough to be dealt out singly, and then compacted. This moves all rows as
    often as a shuffle would, and computes them once. The first copy is removed at the end.
    """
    spark = df.sparkSession
    draft = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex}"
    row_groups = str(max(target_bytes // 8, 1))
    df.write.mode("errorifexists").option("parquet.block.size", row_groups).parquet(draft)
    compact(spark, draft, path, target_bytes)
    folder = spark._jvm.org.apache.hadoop.fs.Path(draft)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def compact(spark: SparkSession, source: str, target: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Copy the Parquet table at ``source`` into files of about ``target_bytes`` at the new folder ``target``.

    Nothing is shuffled: each task reads small files, or row groups of large ones, up to the target size
    and writes them as one file. All files but the last take at least half of the target. A row group is
    never split, so the source's should be smaller than the target. The source is only read.
    """
    reader = spark.newSession()  # its settings end with it
    reader.conf.set("spark.sql.files.maxPartitionBytes", target_bytes)
    reader.conf.set("spark.sql.files.openCostInBytes", 0)
    reader.conf.set("spark.sql.files.minPartitionNum", 1)
    reader.read.parquet(source).write.mode("errorifexists").parquet(target)
