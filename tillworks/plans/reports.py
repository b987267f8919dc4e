"""The three standard reports over the sales fact table. Orders are included regardless of status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.functions.numbers import round_to_cents
from tillworks.lake import Table
from tillworks.operators.ranking import running_total
from tillworks.plans.star import FACT_SALES, build_temp_star


def total_sales(fact: DataFrame, *group_by: str) -> DataFrame:
    return fact.groupBy(*group_by).agg(F.sum("sales_amount").alias("total_sales"))


def category_report(fact: DataFrame) -> DataFrame:
    return total_sales(fact, "category")


def monthly_report(fact: DataFrame) -> DataFrame:
    return total_sales(fact, "order_year", "order_month")


def product_report(fact: DataFrame) -> DataFrame:
    """Rank product names by total sales, descending. Products that share a name are aggregated into one row."""
    order_by = [round_to_cents("total_sales").desc(), "product_name"]
    return running_total(
        total_sales(fact, "product_name"), order_by, lit(1), "position"
    ).orderBy("position")


REPORTS = {
    "sales_by_category": category_report,
    "monthly_sales_trend": monthly_report,
    "top_products": product_report,
}


def report_table(name: str) -> Table:
    return Table(name, f"reports/{name}")


def _build_temp_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_temp_star(spark, data_dir, FACT_SALES).table(FACT_SALES.name)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per product category."""
    return category_report(_build_temp_fact(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per calendar month of the order date."""
    return monthly_report(_build_temp_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product names ranked by total sales."""
    return product_report(_build_temp_fact(spark, data_dir))
