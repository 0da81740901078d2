"""Publishing pipelines: the monthly sales table and the full retail report run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.jobs.retail import MONTH, RANK, TOP, YEAR
from tillroll.plans import reports
from tillroll.session import database, ensure_database, output_path, output_root, stored
from tillroll.sources import sinks
from tillroll.sources.feeds import FEED_CTES_SQL, FeedSet

FOLDERS_AT_A_TIME = 4

DISTRIBUTION_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("product_type", StringType()),
        StructField("row_count", LongType()),
        StructField("sale_count", LongType()),
    ]
)


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Current sales with the calendar ``sale_year`` and ``sale_month`` of ``sold_at``."""
    return sales.withColumn("sale_year", F.year("sold_at")).withColumn("sale_month", F.month("sold_at"))


def publish_purchases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish current sales partitioned by sale year and month; return the table.

    Readers filtering on a period then read only that period's folders.
    Rows are range-partitioned on (year, month, transaction id) before the
    write: each task holds a contiguous slice of the calendar and writes one
    or two month folders, and a busy month is split over several tasks
    instead of landing in one.
    """
    db = ensure_database(spark, database(spark))
    name = f"{db}.sales_by_month"
    feeds = FeedSet(spark, tables_dir)
    sales = with_sale_month(feeds.sales_from_feed())
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = sales.repartitionByRange(slices, "sale_year", "sale_month", "transaction_id")
    path = output_path(spark, "tables", "sales_by_month")
    return sinks.publish_table(clustered, name, path, ["sale_year", "sale_month"], feeds.source)


def publish_retail_reports(
    spark: SparkSession,
    products: DataFrame,
    customers: DataFrame,
    sales: DataFrame,
    refunds: DataFrame,
    database_name: str,
    out_root: str,
    year: int = YEAR,
    month: int = MONTH,
    rank: int = RANK,
    top: int = TOP,
    source: str | None = None,
) -> DataFrame:
    """Publish the retail reports and count the rows each output holds.

    ``sales`` is written once as the ``sales`` table and every report reads
    that table, so the sales are computed a single time.  The distribution is
    one CSV file with a header under ``out_root``; the other reports are
    catalog tables in ``database_name`` (created if missing).  A rerun
    replaces every output.  Returns ``(report, row_count)`` read back from
    the outputs.  ``source`` notes in the tables what they were built from.
    """
    db = ensure_database(spark, database_name)

    def publish(df: DataFrame, name: str) -> DataFrame:
        return sinks.publish_table(df, f"{db}.{name}", f"{out_root.rstrip('/')}/tables/{name}", source=source)

    stored_sales = publish(sales, "sales")
    csv_path = f"{out_root.rstrip('/')}/sales_distribution"
    sinks.write_csv(reports.sales_distribution(stored_sales, products), csv_path, single_file=True)
    outputs = {
        "sales_distribution": sinks.read_csv(spark, csv_path, DISTRIBUTION_SCHEMA),
        "top_customers": publish(reports.top_customers_by_name(stored_sales, customers, top), "top_customers"),
        "second_ranked_customers": publish(
            reports.nth_ranked_customers(stored_sales, refunds, customers, rank, year, month),
            "second_ranked_customers",
        ),
        "unsold_products": publish(reports.unsold_products(products, stored_sales), "unsold_products"),
        "yearly_sales": publish(reports.yearly_sales_count(stored_sales), "yearly_sales"),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, df in outputs.items()
    ]
    return stored(reduce(DataFrame.unionByName, counts))


def retail_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four retail feeds and publish the reports for May 2013, rank 2, top 100."""
    feeds = FeedSet(spark, tables_dir)
    return publish_retail_reports(
        spark,
        feeds.products(),
        feeds.customers(),
        feeds.sales_from_feed(),
        feeds.refunds(),
        database(spark),
        output_root(spark),
        source=feeds.source,
    )


#: The column of each report that counts sales or rows; unsold products have none.
COUNTS = {
    "sales_distribution": "row_count",
    "top_customers": "transaction_count",
    "second_ranked_customers": "transaction_count",
    "unsold_products": None,
    "yearly_sales": "sale_count",
}


def publish_folder_reports(spark: SparkSession, folder: str, label: str, year: int) -> None:
    """Publish the reports of a folder of delimited text feeds for one year, apart from those of other folders.

    The tables go to the database ``<database>_<label>`` and the CSV file to a folder of that name.
    """
    feeds = FeedSet(spark, folder, "text")
    publish_retail_reports(
        spark,
        feeds.products(),
        feeds.customers(),
        feeds.sales_from_feed(),
        feeds.refunds(),
        f"{database(spark)}_{label}",
        output_path(spark, label),
        year,
        source=feeds.source,
    )


def folder_report_figures(spark: SparkSession, label: str) -> DataFrame:
    """``(report, row_count, count_total)`` of the reports published for a folder."""
    figures = []
    for report, counted in COUNTS.items():
        if report == "sales_distribution":
            rows = sinks.read_csv(spark, output_path(spark, label, report), DISTRIBUTION_SCHEMA)
        else:
            rows = spark.table(f"{database(spark)}_{label}.{report}")
        total = F.coalesce(F.sum(counted), F.lit(0)) if counted else F.lit(None)
        figures.append(
            rows.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("count_total")).select(
                F.lit(report).alias("report"), "*"
            )
        )
    return reduce(DataFrame.unionByName, figures)


def reports_by_feed_folder(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """Publish the reports of several feed folders, given by year, and sum up what each of them published.

    A few folders are worked on at a time, so that the short last stages of one leave no machine idle.
    """
    with ThreadPoolExecutor(FOLDERS_AT_A_TIME) as pool:
        list(pool.map(lambda year: publish_folder_reports(spark, folders[year], f"feeds_{year}", year), folders))
    figures = [
        folder_report_figures(spark, f"feeds_{year}").select(F.lit(year).alias("feed_year"), "*") for year in folders
    ]
    return reduce(DataFrame.unionByName, figures)


# ---- SQL statements, for DuckDB over the stored feeds ----------------------------

PUBLISH_PURCHASES_BY_MONTH_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT *, CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month FROM sales
"""
