"""A Parquet table keyed by an id, updated by latest-wins upserts.

The table is partitioned by ``block = id >> block_bits``.  An upsert reads
only the blocks its batch touches, merges them with the batch (the row with
the greatest version wins; rows equal in key and version are copies) and
replaces just those blocks with a dynamic partition overwrite.  Transaction
ids rise with sale time, so a batch of new sales touches few blocks.

The merged blocks are first written to a staging folder named after the
batch.  If a run stops while blocks are being replaced, the rerun of that
batch finds the complete staging copy and replaces the blocks from it, so no
row is lost and none is counted twice.  Upserts are idempotent, which makes
them safe under the at-least-once replay of ``foreachBatch``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.sinks import free_name

BLOCK = "_block"
WIDEST_GAPS = 64  # runs of untouched blocks that a scan leaves out at most; it matches the rest block by block


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


_MADE_IN_THIS_RUN: set[str] = set()


def made_here(path: str) -> str:
    """Note that this process created ``path``, so it may remove it later."""
    _MADE_IN_THIS_RUN.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created earlier in this run; anything else is left alone."""
    if path not in _MADE_IN_THIS_RUN:
        return
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    _MADE_IN_THIS_RUN.discard(path)


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the one with the greatest version.

    Keys rarely repeat, so the rows are shuffled once by key and the newest
    kept with ``row_number`` (no map-side sort that would reduce nothing).
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


class KeyedTable:
    """Latest-wins table at ``path`` keyed by ``key``, versioned by ``version``.

    ``block_of`` names the id column the blocks are cut from (default: the
    key).  Rows whose ``block_of`` is NULL share one block.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        version: str,
        block_of: str | None = None,
        block_bits: int = 20,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.block_of = block_of or key
        self.block_bits = block_bits

    def block(self) -> F.Column:
        return F.shiftright(F.col(self.block_of), self.block_bits)

    def exists(self) -> bool:
        """Whether any block is stored; a first write that failed leaves a folder without blocks."""
        fs, blocks = _hadoop_path(self.spark, f"{self.path}/{BLOCK}=*")
        return bool(fs.globStatus(blocks))

    def read(self, schema: StructType) -> DataFrame:
        """The stored rows, without the block column; no rows if nothing has been stored."""
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path).drop(BLOCK)

    def register(self, name: str) -> str:
        """Name the table in the catalog (external, over its block folders)."""
        free_name(self.spark, name)
        self.spark.catalog.createTable(name, path=self.path, source="parquet")
        self.spark.catalog.recoverPartitions(name)
        return name

    def stored(self, touched_blocks: DataFrame) -> DataFrame:
        """Stored rows of the given blocks.

        A batch touches few blocks: mostly the newest, and some old ones where late rows belong.
        The scan is pruned to the folders between the lowest and the highest, without the widest
        gaps between touched blocks, then matched block by block.
        """
        if not self.exists():
            return None
        table = self.spark.read.parquet(self.path)
        wanted = touched_blocks.select(F.col(BLOCK).alias("_wanted")).distinct()
        low, high = wanted.agg(F.min("_wanted"), F.max("_wanted")).first()
        near = F.lit(False) if low is None else F.col(BLOCK).between(low, high)
        width = F.col("_wanted") - F.col("_after")
        gaps = wanted.where("_wanted IS NOT NULL").withColumn("_after", F.lag("_wanted").over(Window.orderBy("_wanted")))
        for gap in gaps.where(width > 1).orderBy(width.desc()).limit(WIDEST_GAPS).collect():
            near &= ~F.col(BLOCK).between(gap["_after"] + 1, gap["_wanted"] - 1)
        near |= F.col(BLOCK).isNull()
        return table.where(near).join(wanted, F.col(BLOCK).eqNullSafe(F.col("_wanted")), "left_semi")

    def merged(self, rows: DataFrame) -> DataFrame:
        """What the table keeps of all rows of some blocks: the newest row per key."""
        return latest_per_key(rows, self.key, self.version)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge ``batch`` into the table; rerunning the same batch is harmless."""
        staging = f"{self.path}_staging/batch={batch_id}"
        fresh = self.merged(batch).withColumn(BLOCK, self.block())
        if not self.exists():
            # nothing stored yet, so nothing can be lost: write the blocks
            # directly; a rerun after a stop merges with what was written
            self._replace_blocks(fresh)
            return
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if fresh.isEmpty():
                return
            if not path_exists(self.spark, staging + "/_SUCCESS"):
                touched = fresh.select(BLOCK).distinct()
                rows = self.merged(self.stored(touched).unionByName(fresh))
                self._write_blocks(rows, made_here(staging), dynamic=False)
            self._replace_blocks(self.spark.read.parquet(staging))
            remove_own_folder(self.spark, staging)
        finally:
            fresh.unpersist()

    def _write_blocks(self, rows: DataFrame, path: str, dynamic: bool) -> None:
        # Range slices of (block, key): each task writes one or two block
        # folders, and a large block is split over several tasks.
        slices = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartitionByRange(slices, BLOCK, self.key).write.mode("overwrite")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BLOCK).parquet(path)

    def _replace_blocks(self, rows: DataFrame) -> None:
        """Replace the blocks present in ``rows``; other blocks stay as they are."""
        self._write_blocks(rows, self.path, dynamic=True)
