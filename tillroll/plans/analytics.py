"""Sales analytics over current sales, refunds, products and profiles.

Refunds are joined to sales at the transaction level after being reduced to
one row per refunded transaction, so each analytic is one join and one
aggregate.  Per-product and per-customer joins happen after the sales have
been aggregated to that grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import seconds_between
from tillroll.functions.parsing import parse_money, parse_sale_time
from tillroll.operators.relational import dense_rank_desc, drop_refunded, refund_totals_per_sale
from tillroll.sources.feeds import load_purchases


def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def _with_refunds(sales: DataFrame, unique_refunds: DataFrame) -> DataFrame:
    """Sales with ``refund_count`` and ``refunded_amount`` of the refunds naming them."""
    return sales.join(refund_totals_per_sale(unique_refunds), "transaction_id", "left")


def customer_lifetime_summary(sales: DataFrame, unique_refunds: DataFrame) -> DataFrame:
    """Per non-NULL customer id: sales, units, money, refunds credited, first and last sale."""
    rows = _with_refunds(sales.where(F.col("customer_id").isNotNull()), unique_refunds)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.coalesce(F.sum(F.col("total_quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum("total_amount"), _zero_money()).alias("gross_amount"),
        F.coalesce(F.sum("refund_count"), F.lit(0).cast("bigint")).alias("refund_count"),
        F.coalesce(F.sum("refunded_amount").cast("decimal(28,2)"), _zero_money()).alias("refunded_amount"),
        F.min("sold_at").alias("first_sale_at"),
        F.max("sold_at").alias("last_sale_at"),
    )


def monthly_net_revenue(sales: DataFrame, unique_refunds: DataFrame) -> DataFrame:
    """Per sale month: sales, gross money, money refunded against them, net."""
    dated = sales.where(F.col("sold_at").isNotNull())
    rows = _with_refunds(dated, unique_refunds)
    monthly = rows.groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.coalesce(F.sum("total_amount"), _zero_money()).alias("gross_amount"),
        F.coalesce(F.sum("refunded_amount").cast("decimal(28,2)"), _zero_money()).alias("refunded_amount"),
    )
    return monthly.withColumn(
        "net_amount", (F.col("gross_amount") - F.col("refunded_amount")).cast("decimal(28,2)")
    )


def product_refund_rates(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per non-NULL product id: sales, refunded sales (each once) and their share."""
    named = (
        refunds.where(F.col("original_transaction_id").isNotNull())
        .select(F.col("original_transaction_id").alias("transaction_id"))
        .distinct()
        .withColumn("_refunded", F.lit(1))
    )
    rows = sales.where(F.col("product_id").isNotNull()).join(named, "transaction_id", "left")
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count("_refunded").alias("refunded_sale_count"),
    )
    return per_product.withColumn(
        "refund_rate", F.col("refunded_sale_count").cast("double") / F.col("sale_count").cast("double")
    )


def daily_sales_by_type(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale day and product type: sales, units, money.

    Sales are first summed per (day, product id), which is far smaller than
    the sales and free of hot products, and only then joined to the products.
    """
    per_product_day = (
        sales.where(F.col("sold_at").isNotNull())
        .groupBy(F.to_date("sold_at").alias("sale_date"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("total_quantity").cast("bigint")).alias("_units"),
            F.sum("total_amount").alias("_amount"),
        )
    )
    typed = per_product_day.join(products.select("product_id", "product_type"), "product_id", "left")
    return typed.groupBy("sale_date", "product_type").agg(
        F.sum("_n").alias("sale_count"),
        F.coalesce(F.sum("_units"), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum("_amount").cast("decimal(28,2)"), _zero_money()).alias("amount"),
    )


def top_products_per_year(sales: DataFrame, refunds: DataFrame, top: int = 10) -> DataFrame:
    """Per year, products whose unrefunded revenue has dense rank ``top`` or better."""
    kept = sales.where(F.col("sold_at").isNotNull() & F.col("product_id").isNotNull())
    revenue = (
        drop_refunded(kept, refunds)
        .groupBy(F.year("sold_at").alias("sale_year"), "product_id")
        .agg(F.coalesce(F.sum("total_amount"), _zero_money()).alias("revenue"))
    )
    ranked = dense_rank_desc(revenue, ["sale_year"], "revenue", max_rank=top)
    return ranked.select("sale_year", "product_id", "revenue", F.col("rnk").cast("int").alias("rnk"))


def profile_segments(customer_base: DataFrame) -> DataFrame:
    """Distinct (customer id, normalised segment) pairs of the customer-base extract.

    The id is ``_col0`` without surrounding blanks read as an integer; the
    segment is ``_col2`` trimmed and lower-cased.
    """
    return (
        customer_base.select(
            F.trim("_col0").try_cast("bigint").alias("customer_id"),
            F.lower(F.trim("_col2")).alias("customer_segment"),
        )
        .where(F.col("customer_id").isNotNull() & F.col("customer_segment").isNotNull())
        .distinct()
    )


def sales_by_customer_segment(sales: DataFrame, customer_base: DataFrame) -> DataFrame:
    """Sales and money per customer segment; customers without one count under NULL.

    A customer with several segments counts under each.  Sales are summed per
    customer first, so the join with the profiles is one row per customer.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount")
    )
    segmented = per_customer.join(profile_segments(customer_base), "customer_id", "left")
    return segmented.groupBy("customer_segment").agg(
        F.sum("_n").alias("sale_count"),
        F.coalesce(F.sum("_amount").cast("decimal(28,2)"), _zero_money()).alias("amount"),
    )


def segment_age_summary(customer_base: DataFrame) -> DataFrame:
    """Customers and mean age per normalised segment and vintage group."""
    rows = customer_base.distinct()
    return rows.groupBy(
        F.lower(F.trim("_col2")).alias("customer_segment"), F.col("_col3").alias("customer_vintage_group")
    ).agg(
        F.count_distinct(F.trim("_col0")).alias("customer_count"),
        F.avg(F.col("_col1").cast("double")).alias("avg_age"),
    )


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Normalised full names shared by at least two customer ids, with the ids."""
    first = F.upper(F.trim("customer_first_name"))
    last = F.upper(F.trim("customer_last_name"))
    named = customers.select("customer_id", first.alias("first_name"), last.alias("last_name")).where(
        F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & (F.col("first_name") != "")
        & (F.col("last_name") != "")
    )
    grouped = named.groupBy("first_name", "last_name").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return grouped.where(F.col("customer_count") >= 2)


def late_purchase_arrivals(sales: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per sale month: sales, and those received more than ``late_after_hours`` after the sale."""
    late = F.col("received_at") > F.col("sold_at") + F.make_interval(hours=F.lit(late_after_hours))
    return (
        sales.where(F.col("sold_at").isNotNull())
        .groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("sale_count"), F.count(F.when(late, 1)).alias("late_count"))
    )


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month."""
    return (
        sales.where(F.col("sold_at").isNotNull())
        .groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))
    )


def approx_amount_quantiles_by_type(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sale amount per product type.

    ``percentile_approx`` keeps a bounded sketch per group and per task, so a
    hot type costs no more memory than a rare one; each answer is an amount
    that occurs in the group.
    """
    priced = sales.where(F.col("total_amount").isNotNull()).select("product_id", "total_amount")
    typed = priced.join(products.select("product_id", "product_type"), "product_id", "left")
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return typed.groupBy("product_type").agg(q.alias("_q")).select(
        "product_type",
        F.col("_q")[0].cast("decimal(18,2)").alias("median_amount"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90_amount"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sale_corrections_monthly(raw_purchases: DataFrame) -> DataFrame:
    """Per sale month: sales, sales re-sent as corrections, exact repeat rows, money changed.

    A transaction is corrected when the feed holds more than one version
    (distinct ``received_at``) of it; repeats are rows beyond one per version.
    ``amount_change`` is current minus first amount over corrected sales where
    both parse.  The month is that of the current version's sale time.
    """
    parsed = load_purchases(raw_purchases)
    per_sale = parsed.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("received_at").alias("_versions"),
        F.max_by("sold_at", "received_at").alias("sold_at"),
        F.max_by("total_amount", "received_at").alias("_current"),
        F.min_by("total_amount", "received_at").alias("_first"),
    )
    corrected = F.col("_versions") > 1
    return (
        per_sale.where(F.col("sold_at").isNotNull())
        .groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.count(F.when(corrected, 1)).alias("corrected_count"),
            F.sum(F.col("_rows") - F.col("_versions")).alias("repeated_rows"),
            F.coalesce(
                F.sum(F.when(corrected, F.col("_current") - F.col("_first"))).cast("decimal(28,2)"), _zero_money()
            ).alias("amount_change"),
        )
    )


def refund_delay_by_type(
    sales: DataFrame,
    unique_refunds: DataFrame,
    products: DataFrame,
    late_days: int = 30,
) -> DataFrame:
    """Per product type: refunds of current sales and how long after the sale they came.

    Delays are in days (fractional) from sale time to refund time, over refunds
    where both times parse.  ``late_count`` counts refunds more than
    ``late_days`` after the sale, ``early_count`` refunds dated before it.
    Refunds are joined to one row per sale, and products to the sales.
    """
    s = sales.select("transaction_id", "product_id", "sold_at")
    r = unique_refunds.where(F.col("original_transaction_id").isNotNull()).select(
        F.col("original_transaction_id").alias("transaction_id"), "refunded_at"
    )
    types = products.select("product_id", "product_type")
    linked = r.join(s, "transaction_id", "inner").join(types, "product_id", "left")
    delay = seconds_between("sold_at", "refunded_at").cast("double") / F.lit(86400.0)
    timed = linked.withColumn("_delay", F.when(F.col("refunded_at").isNotNull() & F.col("sold_at").isNotNull(), delay))
    return timed.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("refund_count"),
        F.avg("_delay").alias("avg_delay_days"),
        F.count(F.when(F.col("_delay") > late_days, 1)).alias("late_count"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("early_count"),
    )


def discounted_sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: priced sales, those below list price times quantity, and the discount given.

    Only sales with a parsed amount, a quantity of at least one and a known
    list price count.  Equal sales of a product are counted before the join, so
    a best seller brings one row per amount and quantity.
    """
    priced = sales.where(
        F.col("total_amount").isNotNull() & (F.col("total_quantity") >= 1) & F.col("product_id").isNotNull()
    ).groupBy("product_id", "total_amount", "total_quantity").agg(F.count(F.lit(1)).alias("sales"))
    list_prices = products.where(F.col("product_price").isNotNull()).select("product_id", "product_price")
    rows = priced.join(list_prices, "product_id")
    full = F.col("product_price") * F.col("total_quantity")
    below = F.col("total_amount") < full
    return rows.groupBy("product_id").agg(
        F.sum("sales").alias("sale_count"),
        F.sum(F.when(below, F.col("sales")).otherwise(0)).alias("discounted_count"),
        F.coalesce(F.sum(F.when(below, (full - F.col("total_amount")) * F.col("sales"))).cast("decimal(28,2)"), _zero_money()).alias(
            "discount_amount"
        ),
    )


def customer_refund_outliers(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per customer: refunded sales against those that the refund rates of the products bought explain.

    Each sale is expected to be refunded with its product's share of refunded sales; sales without a
    product count as one product.  ``excess_score`` is the surplus in standard deviations, NULL where
    nothing can vary.  Sales are counted per customer and product first, so neither a house account nor a
    best seller brings more than one row per partner to the join.
    """
    refunded = refunds.select(F.col("original_transaction_id").alias("transaction_id"), F.lit(1).alias("refunded"))
    refunded = refunded.where("transaction_id IS NOT NULL").distinct()
    counts = (
        sales.where(F.col("customer_id").isNotNull())
        .join(refunded, "transaction_id", "left")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.count("refunded").alias("refunds"))
    )
    shares = counts.groupBy(F.col("product_id").alias("_product")).agg((F.sum("refunds") / F.sum("sales")).alias("share"))
    rows = counts.join(shares, F.col("product_id").eqNullSafe(F.col("_product")))
    share = F.col("share")
    per_customer = rows.groupBy("customer_id").agg(
        F.sum("sales").alias("sale_count"),
        F.sum("refunds").alias("refunded_sale_count"),
        F.sum(F.col("sales") * share).alias("expected_refunds"),
        F.sum(F.col("sales") * share * (1 - share)).alias("_variance"),
    )
    surplus = F.col("refunded_sale_count") - F.col("expected_refunds")
    score = F.when(F.col("_variance") > 0, F.round(surplus / F.sqrt("_variance"), 6))
    return per_customer.withColumn("excess_score", score).drop("_variance")


def month_close(raw_purchases: DataFrame) -> DataFrame:
    """Per calendar month: its sales as known when the month ended, and as known today.

    A version of a sale stands from its arrival until the next one arrives.  One window per
    transaction gives that span; the version standing at the close and the latest one follow from it.
    """
    arrivals = Window.partitionBy("transaction_id").orderBy("received_at")
    versions = raw_purchases.withColumn("replaced_at", F.lead("received_at").over(arrivals)).select(
        parse_sale_time("sold_text").alias("sold_at"),
        parse_money("amount_text").alias("amount"),
        "received_at",
        "replaced_at",
    )
    close = F.add_months(F.trunc(F.to_date("sold_at"), "month"), 1).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    stood = (F.col("received_at") < close) & (current | (F.col("replaced_at") >= close))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), _zero_money()).cast("decimal(28,2)")
    return (
        versions.where(F.col("sold_at").isNotNull() & (stood | current))
        .groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month"))
        .agg(
            F.count_if(stood).alias("closed_count"),
            total(stood).alias("closed_amount"),
            F.count_if(current).alias("current_count"),
            total(current).alias("current_amount"),
        )
    )
