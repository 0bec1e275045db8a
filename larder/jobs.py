"""Batch jobs that write report tables.

``python -m larder.jobs NAME --input DIR --output DIR`` reads the raw tables
in ``DIR`` with their declared schemas and writes ``<output>/<NAME>`` as
Parquet. A rerun replaces the whole table, so nothing is appended twice and no
day stays that the input has lost. Jobs over the
clickstream also write the rows they could not parse to
``<output>/quarantine``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.plans import approx, clickstream, customers, learning, locations, orders
from larder.session import build_session
from larder.sources import write_table


@dataclass(frozen=True)
class Job:
    build: Callable[[SparkSession, str], DataFrame]
    partition_by: tuple[str, ...] = ()
    quarantine: bool = False


JOBS: dict[str, Job] = {
    "nearest_supplier": Job(locations.nearest_supplier),
    "regional_customer_distances": Job(locations.regional_customer_distances),
    "customer_profile": Job(locations.customer_profile),
    "geocode_customers": Job(locations.geocode_customers),
    "geocode_suppliers": Job(locations.geocode_suppliers),
    "dedupe_city_lookup": Job(locations.dedupe_city_lookup_table),
    "unmatched_customer_addresses": Job(locations.unmatched_customer_addresses),
    "hub_placement": Job(locations.hub_placement),
    "customer_hub_assignment": Job(locations.customer_hub_assignment),
    "hub_service_load": Job(locations.hub_service_load),
    "supplier_coverage_gaps": Job(locations.supplier_coverage_gaps),
    "ingest_customer_master": Job(customers.ingest_customer_master),
    "daily_session_report": Job(clickstream.daily_session_report, ("event_day",), quarantine=True),
    "ingest_website_activity": Job(clickstream.ingest_website_activity, ("event_day",), quarantine=True),
    "quarantine_malformed_events": Job(clickstream.quarantine_malformed_events),
    "session_summary": Job(clickstream.session_summary),
    "recipe_daily_views": Job(clickstream.recipe_daily_views, ("event_day",)),
    "daily_event_type_counts": Job(clickstream.daily_event_type_counts, ("event_day",)),
    "urgent_top_orders_parts": Job(orders.urgent_top_orders_parts),
    "urgent_top_lines": Job(orders.urgent_top_lines),
    "top_orders_parts_by_segment": Job(orders.top_orders_parts_by_segment, ("c_mktsegment",)),
    "approx_daily_distinct_sessions": Job(approx.approx_daily_distinct_sessions),
    "recipe_recommendations": Job(learning.recipe_recommendations),
    "recipe_similar_recipes": Job(learning.recipe_similar_recipes),
    "daily_views_forecast": Job(learning.daily_views_forecast),
}


def run(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> str:
    """Run job ``name`` and return the path of the table it wrote."""
    job = JOBS[name]
    out = f"{output_dir.rstrip('/')}/{name}"
    if job.quarantine:
        write_table(clickstream.quarantine_malformed_events(spark, input_dir), f"{output_dir.rstrip('/')}/quarantine")
    write_table(job.build(spark, input_dir), out, job.partition_by)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder to write the table into")
    args = parser.parse_args(argv)
    spark = build_session(app=f"larder-{args.name}")
    print(run(spark, args.name, args.input, args.output))


if __name__ == "__main__":
    main()
