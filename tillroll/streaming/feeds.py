"""Streaming jobs over the purchase and refund feeds.

Each job reads its feed as a file stream with a declared schema, processes
micro-batches and keeps its results in tables under one folder per job.
The stream's checkpoint lives beside its tables, so a restart resumes where
the stopped run left off and never pairs a checkpoint with foreign tables.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.calendar import seconds_between
from tillroll.functions.parsing import parse_sale_time
from tillroll.session import output_path
from tillroll.sources import schemas
from tillroll.sources.feeds import load_purchases, load_refunds
from tillroll.streaming.keyed_table import KeyedTable, is_file, latest_per_key, path_exists

LATE_AFTER = "INTERVAL 24 HOURS"


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a streaming job's tables and checkpoint, one per source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return output_path(spark, "streams", f"{name}-{tag}")


def read_feed_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """The feed at ``path`` (a file, folder or glob) as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if is_file(spark, path):
        # A single stored file: stream it through a one-name glob, with its
        # folder as the base path (a plain file path is not a valid base).
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent or "/")
        path = f"{parent}/{{{name}}}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def held_batch(fn):
    """Keep a micro-batch in memory (spilling to disk) while ``fn`` reads it several times."""

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return wrapped


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- ingest: upsert the sales table ----------------------------------------------


def sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/sales", "transaction_id", "received_at")


def ingest_purchases(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the purchase feed into a sales table keyed by transaction id.

    A row replaces the stored one only when its ``received_at`` is greater;
    late sales are never dropped.  Returns the table.
    """
    table = sales_table(spark, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(load_purchases(batch), batch_id)

    stream = read_feed_stream(spark, source, schemas.RAW_PURCHASES, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{folder}/_checkpoint")
    return table.read(load_purchases(spark.createDataFrame([], schemas.RAW_PURCHASES)).schema)


# ---- history: every version of every sale ------------------------------------------


class SaleHistory(KeyedTable):
    """All versions of each sale, with the period in which each was current.

    A version is valid from its arrival until that of the sale's next version; the latest one has no end.
    """

    def __init__(self, spark: SparkSession, folder: str, block_bits: int = 20):
        super().__init__(spark, f"{folder}/history", "transaction_id", "valid_from", block_bits=block_bits)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Every version once.  A sale's versions lie in one block, so their periods are right again after each merge."""
        in_order = Window.partitionBy(self.key).orderBy(self.version)
        repeat = F.lag(self.version).over(in_order).eqNullSafe(F.col(self.version))
        versions = rows.withColumn("_repeat", repeat).where("NOT _repeat").drop("_repeat")
        return versions.withColumn("valid_to", F.lead(self.version).over(in_order))


def sale_versions(purchases: DataFrame) -> DataFrame:
    """Typed purchase rows as versions whose end is not known yet."""
    return purchases.withColumnRenamed("received_at", "valid_from").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))


def record_sale_history(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Add the feed's new files to the stored history of sales; returns the whole history."""
    table = SaleHistory(spark, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(sale_versions(load_purchases(batch)), batch_id)

    stream = read_feed_stream(spark, source, schemas.RAW_PURCHASES, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{folder}/_checkpoint")
    return table.read(sale_versions(load_purchases(spark.createDataFrame([], schemas.RAW_PURCHASES))).schema)


def sales_as_of(history: DataFrame, instant: str) -> DataFrame:
    """The sales table as it stood at an instant, given as ``yyyy-MM-dd HH:mm:ss``."""
    at = F.lit(instant).cast("timestamp_ntz")
    stood = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return stood.drop("valid_to").withColumnRenamed("valid_from", "received_at")


# ---- per-day sales kept current -----------------------------------------------------


DAILY_SLOTS = 2
DAILY_SCHEMA = "sale_date date, sale_count bigint, amount decimal(28,2)"
MATCH_SCHEMA = (
    "refund_id bigint, transaction_id bigint, customer_id bigint, sold_at timestamp_ntz, refunded_at timestamp_ntz, "
    "total_amount decimal(18,2), refund_amount decimal(18,2)"
)
ALERT_SCHEMA = "transaction_id bigint, received_at timestamp_ntz, sold_at timestamp_ntz, delay_seconds bigint"


def _daily_slot(folder: str, batch_id: int) -> str:
    return f"{folder}/daily/slot={batch_id % DAILY_SLOTS}"


def _slot_batch(spark: SparkSession, slot: str):
    """The batch whose per-day table the slot holds, or None if it holds none."""
    marker = f"{slot}/committed"
    if not path_exists(spark, marker + "/_SUCCESS"):
        return None
    return spark.read.parquet(marker).first()["batch_id"]


def latest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day table of the newest committed batch.

    Batches write the two slots in turn; a slot's marker is written after its
    table, so a stop during a write leaves the other slot as the newest
    committed one.
    """
    committed = []
    for n in range(DAILY_SLOTS):
        slot = f"{folder}/daily/slot={n}"
        batch = _slot_batch(spark, slot)
        if batch is not None:
            committed.append((batch, slot))
    if not committed:
        return None
    _, slot = max(committed)
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{slot}/table")


def _commit_daily(spark: SparkSession, daily: DataFrame, folder: str, batch_id: int) -> None:
    slot = _daily_slot(folder, batch_id)
    daily.coalesce(1).write.mode("overwrite").parquet(f"{slot}/table")
    marker = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
    marker.write.mode("overwrite").parquet(f"{slot}/committed")


def daily_sales_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-day sale counts and amounts current as purchases stream in.

    For each batch the newest version of every transaction is compared with
    the stored one; a newer version removes the old version's contribution
    from its day and adds its own.  Exact repeats change nothing.  The per-day
    table is small (one row per day), so each batch writes it whole into the
    older of two slots, then marks the slot with its batch id, before the
    sales table is updated; a rerun of a batch whose slot is already marked
    only redoes the (idempotent) sales upsert.
    """
    table = KeyedTable(spark, f"{folder}/sales", "transaction_id", "received_at")

    @held_batch
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fresh = latest_per_key(load_purchases(batch), "transaction_id", "received_at")
        if _slot_batch(spark, _daily_slot(folder, batch_id)) != batch_id:
            touched = fresh.select(F.shiftright("transaction_id", table.block_bits).alias("_block")).distinct()
            old = table.stored(touched)
            new_side = fresh.select("transaction_id", "sold_at", "total_amount", "received_at")
            if old is None:
                changes = new_side.select(
                    F.to_date("sold_at").alias("sale_date"),
                    F.lit(1).cast("bigint").alias("dn"),
                    F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("da"),
                ).where(F.col("sale_date").isNotNull())
            else:
                o = old.select(
                    "transaction_id",
                    F.col("sold_at").alias("o_sold_at"),
                    F.col("total_amount").alias("o_amount"),
                    F.col("received_at").alias("o_received_at"),
                )
                cmp = new_side.join(o, "transaction_id", "left").where(
                    F.col("o_received_at").isNull() | (F.col("received_at") > F.col("o_received_at"))
                )
                added = cmp.select(
                    F.to_date("sold_at").alias("sale_date"),
                    F.lit(1).cast("bigint").alias("dn"),
                    F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("da"),
                )
                removed = cmp.where(F.col("o_received_at").isNotNull()).select(
                    F.to_date("o_sold_at").alias("sale_date"),
                    F.lit(-1).cast("bigint").alias("dn"),
                    (-F.coalesce("o_amount", F.lit(0))).cast("decimal(28,2)").alias("da"),
                )
                changes = added.unionByName(removed).where(F.col("sale_date").isNotNull())
            deltas = changes.groupBy("sale_date").agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"))
            previous = latest_daily(spark, folder)
            if previous is None:
                merged = deltas.select(
                    "sale_date", F.col("dn").alias("sale_count"), F.col("da").cast("decimal(28,2)").alias("amount")
                )
            else:
                merged = previous.join(deltas, "sale_date", "full").select(
                    "sale_date",
                    (F.coalesce("sale_count", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("sale_count"),
                    (F.coalesce("amount", F.lit(0)) + F.coalesce("da", F.lit(0))).cast("decimal(28,2)").alias("amount"),
                )
            _commit_daily(spark, merged.where(F.col("sale_count") > 0), folder, batch_id)
        table.upsert(fresh, batch_id)

    stream = read_feed_stream(spark, source, schemas.RAW_PURCHASES, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{folder}/_checkpoint")
    daily = latest_daily(spark, folder)
    return spark.createDataFrame([], DAILY_SCHEMA) if daily is None else daily


# ---- refunds matched to sales, whichever comes first ----------------------------


def refund_matching_stream(
    spark: SparkSession,
    purchases_source: str,
    refunds_source: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match streamed refunds to streamed sales, in either arrival order.

    Both feeds form one stream, so every batch sees sales and refunds
    together.  Sales and refunds are upserted into their own keyed tables;
    then the matches of every transaction the batch touched are recomputed
    from those tables and upserted into the match table, keyed by refund id.
    A refund that arrives before its sale is matched when the sale arrives; a
    corrected sale refreshes its matches.
    """
    sales = KeyedTable(spark, f"{folder}/sales", "transaction_id", "received_at")
    refunds = KeyedTable(
        spark, f"{folder}/refunds", "refund_id", "received_at", block_of="original_transaction_id"
    )
    matches = KeyedTable(spark, f"{folder}/matches", "refund_id", "sale_received_at", block_of="transaction_id")

    sale_cols = [f.name for f in schemas.RAW_PURCHASES.fields]
    refund_cols = [f.name for f in schemas.RAW_REFUNDS.fields]
    purchases = read_feed_stream(spark, purchases_source, schemas.RAW_PURCHASES, files_per_batch).select(
        F.lit("sale").alias("kind"),
        F.struct(*sale_cols).alias("sale"),
        F.lit(None).cast(schemas.RAW_REFUNDS).alias("refund"),
    )
    refund_rows = read_feed_stream(spark, refunds_source, schemas.RAW_REFUNDS, files_per_batch).select(
        F.lit("refund").alias("kind"),
        F.lit(None).cast(schemas.RAW_PURCHASES).alias("sale"),
        F.struct(*refund_cols).alias("refund"),
    )

    @held_batch
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new_sales = load_purchases(batch.where(F.col("kind") == "sale").select("sale.*"))
        # a refund without a sale id can never match, so it is not kept
        new_refunds = load_refunds(batch.where(F.col("kind") == "refund").select("refund.*")).where(
            F.col("original_transaction_id").isNotNull()
        )
        sales.upsert(new_sales, batch_id)
        refunds.upsert(new_refunds, batch_id)
        touched = (
            new_sales.select("transaction_id")
            .unionByName(new_refunds.select(F.col("original_transaction_id").alias("transaction_id")))
            .where(F.col("transaction_id").isNotNull())
            .distinct()
        )
        if not (sales.exists() and refunds.exists()):
            return
        blocks = touched.select(F.shiftright("transaction_id", sales.block_bits).alias("_block")).distinct()
        s = sales.stored(blocks).join(touched, "transaction_id", "left_semi").drop("_block")
        r = (
            refunds.stored(blocks)
            .drop("_block")
            .join(touched.withColumnRenamed("transaction_id", "original_transaction_id"), "original_transaction_id", "left_semi")
        )
        found = r.join(s, r["original_transaction_id"] == s["transaction_id"], "inner").select(
            r["refund_id"],
            s["transaction_id"],
            s["customer_id"],
            s["sold_at"],
            r["refunded_at"],
            s["total_amount"],
            r["refund_amount"],
            s["received_at"].alias("sale_received_at"),
        )
        # a refund's fields never change, so its match is as new as its sale
        matches.upsert(found, batch_id)

    combined = purchases.unionByName(refund_rows)
    run_to_end(combined.writeStream.foreachBatch(merge), f"{folder}/_checkpoint")
    if not matches.exists():
        return spark.createDataFrame([], MATCH_SCHEMA)
    return spark.read.parquet(matches.path).select(
        "refund_id", "transaction_id", "customer_id", "sold_at", "refunded_at", "total_amount", "refund_amount"
    )


# ---- alerts for late purchase records --------------------------------------------


def late_purchase_alerts(
    spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Store an alert for each purchase record received over a day after its sale.

    Copies of a record share ``transaction_id`` and ``received_at``.  Each batch drops those already
    stored by other batches, however long ago, and writes its own folder, so records may arrive in
    any order and a rerun of a batch replaces what it wrote.
    """
    out = f"{folder}/alerts"

    def stored_alerts() -> DataFrame:
        if not path_exists(spark, out):
            return spark.createDataFrame([], f"{ALERT_SCHEMA}, batch bigint")
        return spark.read.schema(f"{ALERT_SCHEMA}, batch bigint").parquet(out)

    def add(batch: DataFrame, batch_id: int) -> None:
        others = stored_alerts().where(F.col("batch") != batch_id)
        fresh = batch.distinct().join(others, ["transaction_id", "received_at"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    late = (
        read_feed_stream(spark, source, schemas.RAW_PURCHASES, files_per_batch)
        .select("transaction_id", "received_at", parse_sale_time("sold_text").alias("sold_at"))
        .where(F.col("received_at") > F.col("sold_at") + F.expr(LATE_AFTER))
        .withColumn("delay_seconds", seconds_between("sold_at", "received_at"))
    )
    run_to_end(late.writeStream.foreachBatch(add), f"{folder}/_checkpoint")
    return stored_alerts().drop("batch")
