"""Customer and supplier locations: geocoding, nearest suppliers, hubs and regions.

The city lookup has spelling variants and repeated names. Reports that need
one coordinate per spelling use :func:`dedupe_city_lookup`; the regional
reports join the raw lookup on purpose, so a repeated city multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import METRES_PER_KM, METRES_PER_MILE, great_circle_m, whole_units
from larder.functions.text import full_name, lower_trim, upper_trim
from larder.operators.geo import (anchor_points, attach_anchor, checked_lookup, dedupe_city_lookup,
                                  geocode, greatest_separation, nearest_site_per_key, region_predicate)
from larder.operators.clustering import place_hubs
from larder.operators.sizing import broadcast_if_small
from larder.session import materialize
from larder.sources import read_table

HUBS = {"chicago": ("CHICAGO", "IL"), "gary": ("GARY", "IN")}
SAME_DAY_RADIUS_MILES = 50.0
# A supplier farther than this from an address cannot deliver to it next day.
DELIVERY_RADIUS_KM = 250.0
HUB_COUNT = 10
# Addresses within this distance of their hub count as near in the hub load report.
HUB_NEAR_KM = 100.0
# Distance bands in km, lower bound inclusive.
DISTANCE_BANDS_KM = [("0-10", 0, 10), ("10-50", 10, 50), ("50-100", 50, 100),
                     ("100-500", 100, 500), ("500+", 500, None)]


def distinct_customers(customer_data: DataFrame) -> DataFrame:
    """One master row per customer_id; repeated rows are copies, so any serves."""
    return customer_data.dropDuplicates(["customer_id"])


def address_locations(addresses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Address rows with the coordinates of every lookup row matching
    ``upper(trim(city))``/``upper(trim(state))``; unmatched addresses drop."""
    return geocode(addresses, lookup, upper_trim("customer_city"), upper_trim("customer_state"))


def customer_locations(customer_data: DataFrame, addresses: DataFrame, lookup: DataFrame) -> DataFrame:
    """``customer_id, lat, long`` for every located address of a known customer."""
    ids = customer_data.select("customer_id").distinct()
    located = address_locations(addresses.select("customer_id", "customer_city", "customer_state"), lookup)
    return located.join(ids, "customer_id", "left_semi").select("customer_id", "lat", "long")


def supplier_sites(suppliers: DataFrame, lookup: DataFrame) -> DataFrame:
    """``site_id, lat, long`` per supplier and lookup match on the untrimmed
    ``upper(supplier_city)``/``upper(supplier_state)``; unmatched suppliers
    keep one row with NULL coordinates."""
    g = geocode(suppliers.select("supplier_id", "supplier_city", "supplier_state"), lookup,
                F.upper("supplier_city"), F.upper("supplier_state"), "left")
    return g.select(F.col("supplier_id").alias("site_id"), "lat", "long")


def nearest_suppliers(cities: DataFrame, customer_data: DataFrame, addresses: DataFrame,
                      suppliers: DataFrame, k: int = 1, **slack) -> DataFrame:
    """``customer_id, supplier_rank, supplier_id, distance_in_km`` for the k
    nearest suppliers of every located customer."""
    lookup = checked_lookup(cities)
    locs = customer_locations(customer_data, addresses, lookup)
    ranked = nearest_site_per_key(locs, supplier_sites(suppliers, lookup), "customer_id", k, **slack)
    return ranked.select("customer_id", F.col("site_rank").alias("supplier_rank"),
                         F.col("site_id").alias("supplier_id"),
                         (F.col("distance_m") / METRES_PER_KM).alias("distance_in_km"))


def nearest_supplier_report(cities: DataFrame, customer_data: DataFrame, addresses: DataFrame,
                            suppliers: DataFrame, **slack) -> DataFrame:
    best = nearest_suppliers(cities, customer_data, addresses, suppliers, 1, **slack).drop("supplier_rank")
    names = distinct_customers(customer_data).select(
        "customer_id", F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"), F.col("email").alias("customer_email"))
    out = (best.join(names, "customer_id")
               .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    return out.select("customer_id", "customer_first_name", "customer_last_name", "customer_email",
                      "supplier_id", "supplier_name", "distance_in_km") \
              .orderBy(F.col("customer_last_name").asc_nulls_last(),
                       F.col("customer_first_name").asc_nulls_last(), "customer_id")


def regional_customer_distances_report(addresses: DataFrame, customer_data: DataFrame,
                                       cities: DataFrame, survey: DataFrame) -> DataFrame:
    """Customers in the marketing regions with active preferences, their
    preference count and whole miles (1609 m) to the Chicago and Gary hubs.

    The raw lookup is joined, so a repeated city or hub row multiplies rows.
    """
    lk = broadcast_if_small(cities.select(F.col("city_name").alias("m_city"),
                                          F.col("state_abbr").alias("m_state"), "lat", "long"))
    a = addresses.select("customer_id", "customer_city", "customer_state")
    matched = a.join(lk, (upper_trim("customer_state") == upper_trim("m_state")) &
                     (lower_trim("customer_city") == lower_trim("m_city")))
    in_region = matched.where(region_predicate(F.col("customer_state"), F.col("m_city")))
    counts = (survey.where(F.col("is_active")).groupBy("customer_id")
                    .agg(F.count("*").alias("food_pref_count")))
    people = customer_data.select("customer_id", "first_name", "last_name")
    rows = in_region.join(people, "customer_id").join(counts, "customer_id")
    for name, (city, state) in HUBS.items():
        rows = attach_anchor(rows, anchor_points(cities, city, state), name)
    return rows.select(
        full_name("first_name", "last_name").alias("customer_name"),
        "customer_city", "customer_state", "food_pref_count",
        whole_units(great_circle_m("lat", "long", "chicago_lat", "chicago_long"), METRES_PER_MILE)
        .alias("chicago_distance_miles"),
        whole_units(great_circle_m("lat", "long", "gary_lat", "gary_long"), METRES_PER_MILE)
        .alias("gary_distance_miles"))


def distance_to_hubs_report(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    lk = broadcast_if_small(cities.select(F.col("city_name").alias("m_city"),
                                          F.col("state_abbr").alias("m_state"), "lat", "long"))
    a = addresses.select("address_id", "customer_id", "customer_city", "customer_state")
    rows = a.join(lk, (lower_trim("m_city") == lower_trim("customer_city")) &
                  (upper_trim("m_state") == upper_trim("customer_state")))
    for name, (city, state) in HUBS.items():
        rows = attach_anchor(rows, anchor_points(cities, city, state), name)
    return rows.select(
        "address_id", "customer_id", "lat", "long",
        whole_units(great_circle_m("lat", "long", "chicago_lat", "chicago_long"), METRES_PER_MILE)
        .alias("chicago_distance_miles"),
        whole_units(great_circle_m("lat", "long", "gary_lat", "gary_long"), METRES_PER_MILE)
        .alias("gary_distance_miles"))


def customers_within_radius_report(addresses: DataFrame, cities: DataFrame,
                                   radius_miles: float = SAME_DAY_RADIUS_MILES) -> DataFrame:
    located = address_locations(addresses.select("customer_id", "customer_city", "customer_state"),
                                checked_lookup(cities))
    hub_city, hub_state = HUBS["chicago"]
    rows = attach_anchor(located, anchor_points(cities, hub_city, hub_state), "hub")
    miles = great_circle_m("lat", "long", "hub_lat", "hub_long") / METRES_PER_MILE
    return (rows.select("customer_id", miles.alias("distance_miles"))
                .where(F.col("distance_miles") <= radius_miles)
                .groupBy("customer_id").agg(F.min("distance_miles").alias("distance_miles")))


def supplier_load_report(cities, customer_data, addresses, suppliers) -> DataFrame:
    best = nearest_suppliers(cities, customer_data, addresses, suppliers, 1)
    per = best.groupBy("supplier_id").agg(F.count("*").alias("n_customers"),
                                          F.avg("distance_in_km").alias("avg_distance_km"),
                                          F.max("distance_in_km").alias("max_distance_km"))
    out = suppliers.select("supplier_id").join(per, "supplier_id", "left")
    return out.select("supplier_id", F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
                      "avg_distance_km", "max_distance_km")


def distance_band(km) -> F.Column:
    expr = F.when(km.isNull(), F.lit("unknown"))
    for name, lo, hi in DISTANCE_BANDS_KM:
        cond = km >= lo if hi is None else (km >= lo) & (km < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def customer_distance_bands_report(cities, customer_data, addresses, suppliers) -> DataFrame:
    best = nearest_suppliers(cities, customer_data, addresses, suppliers, 1)
    return (best.groupBy(distance_band(F.col("distance_in_km")).alias("band"))
                .agg(F.count("*").alias("n_customers")))


def customer_profile_report(customer_data, addresses, survey, cities, suppliers) -> DataFrame:
    people = distinct_customers(customer_data).select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"), "email")
    n_addr = addresses.groupBy("customer_id").agg(F.count("*").alias("n_addresses"))
    prefs = (survey.where(F.col("is_active")).groupBy("customer_id")
                   .agg(F.count("*").alias("food_pref_count")))
    best = nearest_suppliers(cities, customer_data, addresses, suppliers, 1).drop("supplier_rank")
    out = (people.join(n_addr, "customer_id", "left").join(prefs, "customer_id", "left")
                 .join(best, "customer_id", "left"))
    return out.select("customer_id", "customer_name", "email",
                      F.coalesce("n_addresses", F.lit(0)).alias("n_addresses"),
                      F.coalesce("food_pref_count", F.lit(0)).alias("food_pref_count"),
                      "supplier_id", "distance_in_km")


def nearest_supplier_by_address_report(cities: DataFrame, addresses: DataFrame,
                                       suppliers: DataFrame) -> DataFrame:
    """``address_id, customer_id, supplier_id, distance_in_km`` for every
    located address; the distance is NULL when no supplier is located."""
    lookup = checked_lookup(cities)
    locs = address_locations(addresses.select("address_id", "customer_city", "customer_state"), lookup)
    best = nearest_site_per_key(locs.select("address_id", "lat", "long"),
                                supplier_sites(suppliers, lookup), "address_id", 1)
    return (best.join(addresses.select("address_id", "customer_id"), "address_id")
                .select("address_id", "customer_id", F.col("site_id").alias("supplier_id"),
                        (F.col("distance_m") / METRES_PER_KM).alias("distance_in_km")))


def supplier_coverage_gaps_report(cities: DataFrame, addresses: DataFrame, suppliers: DataFrame,
                                  radius_km: float = DELIVERY_RADIUS_KM) -> DataFrame:
    """``state, located_customers, customers_beyond_radius, share_beyond_radius,
    farthest_km`` per normalised address state.

    A customer counts in a state when it has a located address there, and as
    beyond the radius when one of those addresses has no supplier within
    ``radius_km`` (or no located supplier at all). States are ordered by the
    share beyond the radius, largest first.
    """
    nearest = nearest_supplier_by_address_report(cities, addresses, suppliers)
    states = addresses.select("address_id", upper_trim("customer_state").alias("state"))
    beyond = F.col("distance_in_km").isNull() | (F.col("distance_in_km") > F.lit(radius_km))
    per_customer = (nearest.join(states, "address_id")
                    .groupBy("state", "customer_id")
                    .agg(F.max(beyond).alias("_beyond"), F.max("distance_in_km").alias("_far")))
    summary = per_customer.groupBy("state").agg(
        F.count("*").alias("located_customers"),
        F.count(F.when(F.col("_beyond"), True)).alias("customers_beyond_radius"),
        F.max("_far").alias("farthest_km"))
    return (summary.select("state", "located_customers", "customers_beyond_radius",
                           (F.col("customers_beyond_radius") / F.col("located_customers")).alias("share_beyond_radius"),
                           "farthest_km")
                   .orderBy(F.col("share_beyond_radius").desc(), F.col("state").asc()))


def geocode_customers_report(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    lk = checked_lookup(cities)
    a = addresses.select("address_id", "customer_id", "customer_city", "customer_state")
    j = a.join(lk, (upper_trim("customer_city") == lk["city_name"]) &
               (upper_trim("customer_state") == lk["state_name"]))
    return j.select("address_id", "customer_id", "city_name", "state_name", "lat", "long")


def geocode_suppliers_report(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    g = geocode(suppliers.select("supplier_id", "supplier_name", "supplier_city", "supplier_state"),
                checked_lookup(cities), F.upper("supplier_city"), F.upper("supplier_state"), "left")
    return g.select("supplier_id", "supplier_name",
                    upper_trim("supplier_city").alias("supplier_city"),
                    F.upper("supplier_state").alias("supplier_state"), "lat", "long")


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def unmatched_customer_addresses_report(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    keys = (cities.groupBy(upper_trim("city_name").alias("k_city"), F.upper("state_abbr").alias("k_state"))
                  .agg(F.max(F.col("lat").isNotNull() & F.col("long").isNotNull()).alias("has_point")))
    keys = broadcast_if_small(keys)
    a = addresses.select("address_id", "customer_id", "customer_city", "customer_state")
    j = a.join(keys, (upper_trim("customer_city") == keys["k_city"]) &
               (upper_trim("customer_state") == keys["k_state"]), "left")
    reason = (F.when(_blank("customer_city") | _blank("customer_state"), F.lit("missing"))
               .when(F.col("has_point").isNull(), F.lit("unknown_place"))
               .when(~F.col("has_point"), F.lit("no_coordinates")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select("address_id", "customer_id", "customer_city", "customer_state", "reason"))


def city_lookup_conflicts_report(cities: DataFrame) -> DataFrame:
    """Normalised city keys listed with two or more distinct points.

    The greatest offset comes from ``greatest_separation``, which never pairs
    the points of one key, so a key listed many times costs no more than a
    few rounds over its points.
    """
    keyed = cities.select(upper_trim("city_name").alias("city_name"),
                          upper_trim("state_abbr").alias("state_name"),
                          F.col("city_name").alias("raw_city"), F.col("state_abbr").alias("raw_state"),
                          "lat", "long")
    stats = keyed.groupBy("city_name", "state_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("raw_city", "raw_state").alias("n_spellings"))
    spread = greatest_separation(keyed, ["city_name", "state_name"])
    return (spread.join(stats, ["city_name", "state_name"])
                  .select("city_name", "state_name", "n_rows", "n_points", "n_spellings",
                          (F.col("max_distance_m") / METRES_PER_KM).alias("max_offset_km")))


def state_customer_summary_report(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    keys = broadcast_if_small(cities.select(upper_trim("city_name").alias("k_city"),
                                            F.upper("state_abbr").alias("k_state")).distinct())
    a = addresses.select("address_id", "customer_id", "customer_city",
                         upper_trim("customer_state").alias("state"))
    j = a.join(keys, (upper_trim("customer_city") == keys["k_city"]) & (F.col("state") == keys["k_state"]),
               "left")
    return j.groupBy("state").agg(F.count("*").alias("n_addresses"),
                                  F.countDistinct("customer_id").alias("n_customers"),
                                  F.count("k_city").alias("n_located"))


# ---- path-level entry points -------------------------------------------------

def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def nearest_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every customer located through the city lookup, the closest supplier
    and the distance in km; sorted by last name, then first name."""
    return nearest_supplier_report(*_t(spark, base_dir, "us_cities", "customer_data",
                                       "customer_address", "supplier_info"))


def approx_nearest_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest supplier per located customer, accepting a supplier at most 1%
    or 1 km farther than the true nearest, which settles the search sooner."""
    return nearest_supplier_report(*_t(spark, base_dir, "us_cities", "customer_data",
                                       "customer_address", "supplier_info"),
                                   slack_ratio=0.01, slack_m=1000.0)


def nearest_three_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three closest suppliers of every located customer, in order."""
    return nearest_suppliers(*_t(spark, base_dir, "us_cities", "customer_data",
                                 "customer_address", "supplier_info"), k=3)


def nearest_supplier_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest supplier of every located customer address."""
    return nearest_supplier_by_address_report(*_t(spark, base_dir, "us_cities", "customer_address",
                                                  "supplier_info"))


def supplier_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, located customers whose nearest supplier is beyond the
    delivery radius, to show where a new supplier would help most."""
    return supplier_coverage_gaps_report(*_t(spark, base_dir, "us_cities", "customer_address", "supplier_info"))


def regional_customer_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers in the listed Kentucky, California, Texas and Brownsville
    cities with active preferences: preference count and whole miles to the
    Chicago IL and Gary IN hubs."""
    return regional_customer_distances_report(*_t(spark, base_dir, "customer_address", "customer_data",
                                                  "us_cities", "customer_survey"))


def distance_to_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-mile distances of every geocoded address to both hubs."""
    return distance_to_hubs_report(*_t(spark, base_dir, "customer_address", "us_cities"))


def region_rule_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer addresses inside the marketing regions, unchanged."""
    a = read_table(spark, base_dir, "customer_address")
    return a.where(region_predicate(F.col("customer_state"), F.col("customer_city")))


def customers_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with an address within 50 miles of the Chicago hub."""
    return customers_within_radius_report(*_t(spark, base_dir, "customer_address", "us_cities"))


def supplier_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier, how many customers it is nearest to and how far they are."""
    return supplier_load_report(*_t(spark, base_dir, "us_cities", "customer_data",
                                    "customer_address", "supplier_info"))


def customer_distance_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per band of distance to their nearest supplier."""
    return customer_distance_bands_report(*_t(spark, base_dir, "us_cities", "customer_data",
                                              "customer_address", "supplier_info"))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per customer: contact, address count, active preferences
    and nearest supplier."""
    return customer_profile_report(*_t(spark, base_dir, "customer_data", "customer_address",
                                       "customer_survey", "us_cities", "supplier_info"))


def dedupe_city_lookup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The geocoding reference: one row per raw city and state spelling."""
    return dedupe_city_lookup(read_table(spark, base_dir, "us_cities"))


def geocode_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer addresses with the coordinates of their lookup matches."""
    return geocode_customers_report(*_t(spark, base_dir, "customer_address", "us_cities"))


def geocode_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supplier with its lookup coordinates, NULL when unmatched."""
    return geocode_suppliers_report(*_t(spark, base_dir, "supplier_info", "us_cities"))


def unmatched_customer_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that cannot be geocoded, with the reason."""
    return unmatched_customer_addresses_report(*_t(spark, base_dir, "customer_address", "us_cities"))


def city_lookup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """City names the lookup lists with different coordinates."""
    return city_lookup_conflicts_report(read_table(spark, base_dir, "us_cities"))


def state_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: addresses, distinct customers and geocodable addresses."""
    return state_customer_summary_report(*_t(spark, base_dir, "customer_address", "us_cities"))


def address_points(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """``address_id, lat, long``: one point per located address, its lowest
    (lat, long) lookup match."""
    located = address_locations(addresses.select("address_id", "customer_city", "customer_state"),
                                checked_lookup(cities))
    located = located.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    first = located.groupBy("address_id").agg(F.min(F.struct("lat", "long")).alias("_p"))
    return first.select("address_id", F.col("_p.lat").alias("lat"), F.col("_p.long").alias("long"))


def hub_points(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """The points hubs are placed over: one per located address."""
    return address_points(addresses, cities).select("lat", "long")


def assign_to_hubs(points: DataFrame, hubs: DataFrame) -> DataFrame:
    """``address_id, hub_id, distance_km``: the nearest hub of every point
    (ties to the lower hub id), found by the same cube search as the nearest
    supplier, so no point is paired with every hub."""
    best = nearest_site_per_key(points, hubs.select(F.col("hub_id").alias("site_id"), "lat", "long"),
                                "address_id", 1)
    return best.select("address_id", F.col("site_id").alias("hub_id"),
                       (F.col("distance_m") / METRES_PER_KM).alias("distance_km"))


def hub_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten distribution hubs, each the centre of the located addresses nearest to it."""
    return place_hubs(hub_points(*_t(spark, base_dir, "customer_address", "us_cities")), HUB_COUNT)


def hub_assignment_report(addresses: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The placed hubs and ``address_id, customer_id, hub_id, distance_km``
    for every located address."""
    points = materialize(address_points(addresses, cities), "hub-address-points")
    # At most HUB_COUNT rows, written so the nearest-hub search reads them
    # rather than repeating the placement's final aggregate.
    hubs = materialize(place_hubs(points.select("lat", "long"), HUB_COUNT), "placed-hubs")
    assigned = (assign_to_hubs(points, hubs).join(addresses.select("address_id", "customer_id"), "address_id")
                .select("address_id", "customer_id", "hub_id", "distance_km"))
    return hubs, assigned


def hub_service_load_report(hubs: DataFrame, assigned: DataFrame) -> DataFrame:
    """``hub_id, lat, long, n_addresses, n_customers, mean_distance_km,
    max_distance_km, addresses_within_100km`` per placed hub."""
    per_hub = assigned.groupBy("hub_id").agg(
        F.count("*").alias("n_addresses"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        F.count_if(F.col("distance_km") <= F.lit(HUB_NEAR_KM)).alias("addresses_within_100km"))
    # hubs holds at most HUB_COUNT rows.
    return F.broadcast(hubs.select("hub_id", "lat", "long")).join(per_hub, "hub_id", "left").select(
        "hub_id", "lat", "long", F.coalesce("n_addresses", F.lit(0)).alias("n_addresses"),
        F.coalesce("n_customers", F.lit(0)).alias("n_customers"), "mean_distance_km", "max_distance_km",
        F.coalesce("addresses_within_100km", F.lit(0)).alias("addresses_within_100km"))


def customer_hub_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located customer address with its nearest placed hub and the
    distance, to route deliveries once the hubs are open."""
    return hub_assignment_report(*_t(spark, base_dir, "customer_address", "us_cities"))[1]


def hub_service_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per placed hub: addresses and customers it serves and how far they are,
    to size each hub's capacity."""
    return hub_service_load_report(*hub_assignment_report(*_t(spark, base_dir, "customer_address", "us_cities")))
