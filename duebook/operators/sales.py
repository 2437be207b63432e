"""Monthly sales: stand-in figures derived from invoices, merged with uploads.

Derived figures are per (month, customer, salesman) of each file's invoices;
a later file's group replaces an earlier one with the same key and keys a
later file lacks stay.  Uploaded figures always win for their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_KEY = ["month_start", "customer_code", "salesman_name"]


def file_sales(rows: DataFrame) -> DataFrame:
    """Invoices per month, customer and salesman of each file.

    ``rows``: deduplicated rows of every loadable file, with received_at."""
    inv = rows.filter(
        (F.col("document_type") == "INV")
        & F.col("salesman_name").isNotNull()
        & F.col("document_date").isNotNull()
    ).withColumn("month_start", F.trunc("document_date", "MM"))
    return inv.groupBy("file_name", "received_at", *SALES_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("invoice_count"),
        F.sum("amount").alias("total_amount"),
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Per key the rows of its latest upload file, exact repeats counted once and
    the rest added up.  An upload file arrives as a whole."""
    per_file = uploads.dropDuplicates().withColumn("month_start", F.trunc("sales_month", "MM")).groupBy(*SALES_KEY, "upload_file").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.max("category").alias("category"),
        F.sum("invoice_count").cast("bigint").alias("invoice_count"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
    )
    latest = F.struct("uploaded_at", "upload_file", "category", "invoice_count", "total_amount")
    return per_file.groupBy(*SALES_KEY).agg(F.max(latest).alias("latest"))


def merge_monthly_sales(up: DataFrame, derived: DataFrame) -> DataFrame:
    """Uploaded rows for their keys, derived rows for every other key."""
    rest = derived.join(up.select(*SALES_KEY), SALES_KEY, "left_anti").select(
        *SALES_KEY,
        "category",
        F.col("invoice_count").cast("bigint").alias("invoice_count"),
        "total_amount",
        "source",
    )
    return up.select(*SALES_KEY, "category", "invoice_count", "total_amount", "source").unionByName(rest)


def customer_sales(sales: DataFrame, months: int = 6) -> DataFrame:
    """Each customer's ``months`` most recent months of sales, all salesmen."""
    from pyspark.sql import Window

    per_month = sales.groupBy("customer_code", "month_start").agg(
        F.sum("total_amount").cast("decimal(24,2)").alias("amount"),
        F.sum("invoice_count").cast("bigint").alias("invoices"),
    )
    w = Window.partitionBy("customer_code").orderBy(F.col("month_start").desc())
    return (
        per_month.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= months)
        .drop("rn")
    )


def category_affinity(sales: DataFrame, categories: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which product categories the same customers buy, by sales.

    A row without a category takes its salesman's.  Customers with the same set
    of categories are counted together, so pairs are formed once per set."""
    known = categories.select("salesman_name", F.col("category").alias("implied"))
    baskets = (
        sales.join(known, "salesman_name", "left")
        .withColumn("category", F.coalesce("category", "implied"))
        .filter(F.col("category").isNotNull())
        .groupBy("customer_code")
        .agg(F.array_sort(F.collect_set("category")).alias("bought"))
        .groupBy("bought")
        .agg(F.count("*").alias("n"))
    )
    bought = baskets.select("n", "bought", F.explode("bought").alias("category"))
    buyers = bought.groupBy("category").agg(F.sum("n").alias("customers"))
    together = (
        bought.select("n", "category", F.explode("bought").alias("expects_category"))
        .filter("category <> expects_category")
        .groupBy("category", "expects_category")
        .agg(F.sum("n").alias("customers_both"))
    )
    listed = pairs.select("category", "expects_category").distinct().withColumn("is_listed", F.lit(True))
    return (
        together.join(buyers, "category")
        .join(buyers.select(F.col("category").alias("expects_category"), F.col("customers").alias("expected")), "expects_category")
        .join(listed, ["category", "expects_category"], "left")
        .crossJoin(F.broadcast(baskets.agg(F.sum("n").alias("everyone"))))
        .select(
            "category", "expects_category", "customers", "customers_both",
            (F.col("customers_both") / F.col("customers")).alias("confidence"),
            (F.col("customers_both") * F.col("everyone") / (F.col("customers") * F.col("expected"))).alias("lift"),
            F.coalesce("is_listed", F.lit(False)).alias("is_listed"),
        )
    )
