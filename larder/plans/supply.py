"""Plans for suppliers: what the customers nearest to each will want."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clickstream import ADD_TO_CART
from larder.functions.timecols import week_start
from larder.operators.asof import join_as_of
from larder.operators.clickstream import distinct_events
from larder.plans.clickstream import recipe_terms
from larder.plans.locations import nearest_suppliers
from larder.session import materialize, report_dir
from larder.sources import read_table, write_table


def supplier_stock_plan_report(activity: DataFrame, logins: DataFrame, recipe: DataFrame, cities: DataFrame,
                               customer_data: DataFrame, addresses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier, week and ingredient, the cart additions by customers it is nearest to.

    An addition belongs to the customer signed in to its session at that time,
    or else to the next one who signs in. Additions are counted per customer and recipe before
    they meet the ingredients, so a recipe's list is not repeated for each of them.
    """
    carts = distinct_events(activity).where(F.col("event_type") == ADD_TO_CART).join(
        recipe.select("recipe_id"), "recipe_id", "left_semi").select("session_id", "event_timestamp", "recipe_id")
    owned = join_as_of(carts, logins, "session_id", "event_timestamp", "login_at", "login_id", "customer_id")
    counts = owned.groupBy("customer_id", "recipe_id", week_start(F.to_date("event_timestamp")).alias("week_start")).agg(
        F.count("*").alias("n"))
    nearest = nearest_suppliers(cities, customer_data, addresses, suppliers).select("customer_id", "supplier_id")
    return counts.join(nearest, "customer_id").join(
        recipe_terms(recipe, "ingredients", "ingredient"), "recipe_id").groupBy("supplier_id", "week_start", "ingredient").agg(
        F.sum("n").alias("n_carts"), F.countDistinct("customer_id").alias("n_customers"))


def supplier_stock_plan(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weekly ingredient demand on each supplier; also replaces the plan table in ``output_dir``."""
    plan = materialize(supplier_stock_plan_report(*(read_table(spark, base_dir, t) for t in (
        "website_activity", "session_login", "recipe", "us_cities", "customer_data", "customer_address",
        "supplier_info"))), "stock-plan")
    write_table(plan, f"{output_dir or report_dir(spark)}/supplier_stock_plan")
    return plan
