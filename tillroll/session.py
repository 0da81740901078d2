"""Where a job keeps its outputs and lineage checkpoints.

Outputs go under ``tillroll.output.dir`` when the session sets it, else under
the session's warehouse folder.  Lineage checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; only a session without one gets a
folder under the output root.  Both are shared storage on a cluster, so a
lost executor never takes a checkpoint or an output with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"
DATABASE_CONF = "tillroll.database"
DEFAULT_DATABASE = "retail"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/tillroll_output"
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark).rstrip("/"), *parts])


def database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, None) or DEFAULT_DATABASE


def ensure_database(spark: SparkSession, name: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the store it lies in, however it was written."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return str(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    A session without one gets a folder under the output root.  On a cluster that
    root must name a shared store: a folder on one machine is refused, because
    other machines could not read the checkpoints.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = output_path(spark, "_checkpoints")
        local = configured.startswith("file:") or ("://" not in configured and _default_store(spark) == "file")
        if local and not sc.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder: {configured} is local to one machine")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _default_store(spark: SparkSession) -> str:
    """Scheme of the file system that paths without one refer to."""
    name = spark.conf.get("spark.hadoop.fs.defaultFS", None) or spark.conf.get("fs.defaultFS", None) or "file:///"
    return name.partition(":")[0]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read from there.

    Later steps then repeat none of its work, survive lost executors, read only the
    columns they need and know its size when a join is planned.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
