"""Tables that grow by whole commits, and plain exports.

Every append writes a folder of its own, and its files count only once the table's list of commits names that
folder. A job that stops half-way therefore leaves nothing that readers see, and running it again
neither loses nor repeats rows. Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LIST = "_commits"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commits(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of every commit of ``table``, by the commit's name; empty for a table that does not exist yet."""
    fs, listed = _file_system(spark, f"{table}/{LIST}")
    if not fs.exists(listed):
        return {}
    names = sorted((entry.getPath().getName() for entry in fs.listStatus(listed)), reverse=True)
    return {name.rsplit(".", 1)[0]: f"{table}/commit={name}" for name in names}


def commit(df: DataFrame, table: str, name: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to ``table`` as one commit.

    A named commit is made once: when a replayed batch or a restarted run comes with the same name, nothing happens.
    """
    spark = df.sparkSession
    if name is not None and name in commits(spark, table):
        return
    folder = f"{name or 'rows-' + uuid.uuid4().hex}.{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{table}/commit={folder}")
    fs, entry = _file_system(spark, f"{table}/{LIST}/{folder}")
    fs.create(entry, True).close()


def read_commits(spark: SparkSession, table: str, names: Sequence[str] | None = None) -> DataFrame | None:
    """All committed rows of ``table``, or those of some commits; None if there are none."""
    known = commits(spark, table)
    folders = [known[name] for name in (known if names is None else names)]
    if not folders:
        return None
    return spark.read.option("basePath", table).parquet(*folders).drop("commit")


def new_rows(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not yet in ``table``. Only the table's key columns are read."""
    held = read_commits(df.sparkSession, table)
    return df if held is None else df.join(held.select(*keys).distinct(), list(keys), "left_anti").select(*df.columns)


def append_new(df: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = (), name: str | None = None) -> None:
    """Append the rows of ``df`` whose keys ``table`` does not hold yet, as one commit."""
    commit(new_rows(df, table, keys), table, name, partition_by)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines; NULL fields are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
