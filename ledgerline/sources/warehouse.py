"""Tables of the warehouse, kept in Spark's catalog, and intermediate results.

A published table is found by its name, in SQL as in ``spark.table``. A new
copy is written beside the old one and takes its name when it is complete, so
a job may read the table it replaces; the old copy is dropped.

``publish_and_read`` keeps an intermediate result of one run instead. Writing
it and reading it back cuts the lineage of long plans.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """True when a path or glob pattern matches at least one file or folder."""
    fs, p, _ = _hadoop_fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path`` that a job has written to the end."""
    fs, p, _ = _hadoop_fs(spark, f"{path}/*/_SUCCESS")
    return [status.getPath().getParent().getName() for status in fs.globStatus(p) or []]


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """Path, size, number of files and time of the last change of each source; any new load gives another text."""
    found = []
    for path in paths:
        fs, p, _ = _hadoop_fs(spark, path)
        summary = fs.getContentSummary(p)
        found.append(f"{path} {summary.getLength()} {summary.getFileCount()} {fs.getFileStatus(p).getModificationTime()}")
    return "; ".join(found)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create a warehouse schema in the shared work folder unless the catalog has it."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{new_run_dir(spark, schema)}'")


def publish(spark: SparkSession, df: DataFrame, table: str, source: str | None = None) -> DataFrame:
    """Publish ``df`` as ``schema.name``, replacing the copy before, and return the table.

    ``source`` tells what the table was computed from; see ``published_from``.
    """
    ensure_schema(spark, table.split(".")[0])
    fresh = f"{table}_{uuid.uuid4().hex}"
    df.write.saveAsTable(fresh)
    if source is not None:
        text = source.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {fresh} SET TBLPROPERTIES ('computed_from' = '{text}')")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return spark.table(table)


def published_from(spark: SparkSession, table: str, source: str) -> DataFrame | None:
    """The published table if it was computed from just this ``source``, else None."""
    if not spark.catalog.tableExists(table):
        return None
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return spark.table(table) if found.get("computed_from") == source else None


#: One lock per table, so that jobs side by side compute a shared table once.
_building: dict[str, Lock] = defaultdict(Lock)


def published_once(spark: SparkSession, table: str, paths: list[str], make: Callable[[], DataFrame]) -> DataFrame:
    """The published table, made anew only if the files at ``paths`` have changed since."""
    source = source_state(spark, paths)
    with _building[table]:
        found = published_from(spark, table, source)
        return found if found is not None else publish(spark, make(), table, source)


def publish_many(spark: SparkSession, tables: dict[str, DataFrame | Callable[[], DataFrame]], schema: str,
                 parallel: int = 4) -> dict[str, DataFrame]:
    """Publish independent tables, or what functions make, side by side and return each by name.

    The jobs share the cluster's executors, which stay busy while other jobs
    plan, write their last task or commit.
    """
    ensure_schema(spark, schema)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        found = pool.map(lambda item: publish(spark, item[1]() if callable(item[1]) else item[1], f"{schema}.{item[0]}"),
                         tables.items())
    return dict(zip(tables, found))


def publish_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of this run and return it read back."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
