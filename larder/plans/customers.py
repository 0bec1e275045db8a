"""Customer master and food-preference survey reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import blank_to_null, lower_trim, strip_whitespace, upper_trim
from larder.sources import read_table

# Exactly one '@', text before it, and a '.' somewhere after it.
EMAIL_PATTERN = r"^[^@]+@[^@]*\.[^@]*$"


def clean_customer_master(customer_data: DataFrame) -> DataFrame:
    """One row per customer_id with tidy names and a normalised email."""
    one = customer_data.dropDuplicates(["customer_id"])
    email = blank_to_null(F.lower(strip_whitespace("email")))
    return one.select(
        "customer_id",
        blank_to_null(strip_whitespace("first_name")).alias("first_name"),
        blank_to_null(strip_whitespace("last_name")).alias("last_name"),
        email.alias("email"),
        F.when(email.isNotNull(), F.regexp_like(email, F.lit(EMAIL_PATTERN))).alias("email_valid"))


def active_answers(survey: DataFrame) -> DataFrame:
    return survey.where(F.col("is_active"))


def active_preference_counts_report(survey: DataFrame) -> DataFrame:
    return active_answers(survey).groupBy("customer_id").agg(F.count("*").alias("food_pref_count"))


def preference_popularity_report(survey: DataFrame) -> DataFrame:
    s = active_answers(survey).withColumn("preference", lower_trim("preference")) \
                              .where(F.col("preference").isNotNull())
    return s.groupBy("preference").agg(F.countDistinct("customer_id").alias("n_customers"),
                                       F.count("*").alias("n_answers"),
                                       F.max("answered_at").alias("last_answered_at"))


def customers_without_active_preference_report(customer_data: DataFrame, survey: DataFrame) -> DataFrame:
    people = customer_data.dropDuplicates(["customer_id"]).select("customer_id", "first_name",
                                                                  "last_name", "email")
    active = active_answers(survey).select("customer_id")
    answers = survey.groupBy("customer_id").agg(F.count("*").alias("n_answers"))
    return (people.join(active, "customer_id", "left_anti")
                  .join(answers, "customer_id", "left")
                  .select("customer_id", "first_name", "last_name", "email",
                          F.coalesce("n_answers", F.lit(0)).alias("n_answers")))


def preference_by_state_report(survey: DataFrame, addresses: DataFrame) -> DataFrame:
    prefs = (active_answers(survey).select("customer_id", lower_trim("preference").alias("preference"))
             .where(F.col("preference").isNotNull()).distinct())
    states = (addresses.select("customer_id", upper_trim("customer_state").alias("state"))
              .where(F.col("state").isNotNull()).distinct())
    return (prefs.join(states, "customer_id").groupBy("state", "preference")
                 .agg(F.countDistinct("customer_id").alias("n_customers")))


# ---- path-level entry points -------------------------------------------------

def ingest_customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean customer table: one row per customer, tidy names, lower-case email."""
    return clean_customer_master(read_table(spark, base_dir, "customer_data"))


def active_preference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active food-preference answers per customer; customers with none absent."""
    return active_preference_counts_report(read_table(spark, base_dir, "customer_survey"))


def preference_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers and answers per active food preference."""
    return preference_popularity_report(read_table(spark, base_dir, "customer_survey"))


def customers_without_active_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no active food preference, for a survey reminder."""
    return customers_without_active_preference_report(read_table(spark, base_dir, "customer_data"),
                                                      read_table(spark, base_dir, "customer_survey"))


def preference_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per food preference and state."""
    return preference_by_state_report(read_table(spark, base_dir, "customer_survey"),
                                      read_table(spark, base_dir, "customer_address"))
