"""Where jobs keep what they write, and how they cut long lineage.

Everything a job writes must be readable by every executor. Lineage is cut with
``checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``, and job
outputs go below ``salesengine.output.dir``, or else below the checkpoint folder.
Only a session in local mode may leave both settings out; it then uses its own
warehouse folder. On a cluster that is an error.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "salesengine.output.dir"
ROWS_PER_PART = 500_000


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``."""
    folder = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A lost executor then costs a re-read of the checkpoint, not a recomputation
    of every stage before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    return (_conf(spark, OUTPUT_DIR_CONF) or shared_dir(spark) + "/salesengine").rstrip("/")


def dataset_dir(spark: SparkSession, input_path: str, name: str) -> str:
    """A stable output folder for ``name`` computed from the data at ``input_path``.

    Reruns over the same input land in the same folder, which is what makes
    idempotent appends and merges possible.
    """
    digest = hashlib.sha1(input_path.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{digest}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder for a one-off output such as an export."""
    return f"{output_root(spark)}/runs/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def save(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet into a new shared folder; return it reread, and the folder."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def parts_for(df: DataFrame, rows: int = ROWS_PER_PART) -> int:
    """Into how many partitions to deal saved rows, so that none holds more than about ``rows``, however many there are."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))


def remove_made(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``save`` made in this run and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
