"""Geocoding by city name, nearest-site search, anchor distances and region rules.

Nearest-site search never pairs every point with every site. Points and
sites become 3-D unit vectors bucketed into cubes; each point is equi-joined
with the sites of its 27 surrounding cubes. A point whose k-th best site is
closer than any site outside those cubes could be is final; the rest are
retried with cubes twice as large, until a cube spans the whole sphere.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.geo import chord_to_metres, great_circle_m, unit_vector
from larder.functions.text import upper_trim
from larder.session import checkpoint_root, materialize
from larder.operators.ranking import first_per_group, top_n_per_group
from larder.operators.sizing import broadcast_if_small, deal_out

log = logging.getLogger(__name__)

# Distances closer than this (metres) count as ties, broken by site id.
TIE_MARGIN_M = 0.001
# Neighbour offsets of a cube, itself included.
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def dedupe_city_lookup(cities: DataFrame) -> DataFrame:
    """One lookup row per raw (city_name, state_abbr) spelling.

    The kept row has the lowest lat, then the lowest long, NULLs last. Keys
    are ``upper(trim(city_name))`` and ``upper(state_abbr)`` (state not
    trimmed), so spelling variants of one place keep separate rows that may
    share keys.
    """
    first = first_per_group(
        cities.select("city_name", "state_abbr", "lat", "long"),
        ["city_name", "state_abbr"],
        [F.col("lat").asc_nulls_last(), F.col("long").asc_nulls_last()])
    return first.select(upper_trim("city_name").alias("city_name"),
                        F.upper("state_abbr").alias("state_name"), "lat", "long")


def checked_lookup(cities: DataFrame) -> DataFrame:
    """The deduplicated lookup, marked for broadcast when its size is checked small."""
    return broadcast_if_small(dedupe_city_lookup(cities))


def geocode(df: DataFrame, lookup: DataFrame, city: Column, state: Column,
            how: str = "inner") -> DataFrame:
    """Attach ``lat``/``long`` of every lookup row whose keys equal (city, state).

    ``lookup`` is the output of :func:`dedupe_city_lookup`, ideally passed
    through :func:`checked_lookup` once per report so the join broadcasts it.
    """
    lk = lookup.select(F.col("city_name").alias("_lk_city"), F.col("state_name").alias("_lk_state"),
                       F.col("lat").alias("lat"), F.col("long").alias("long"))
    cond = (city == F.col("_lk_city")) & (state == F.col("_lk_state"))
    return df.join(lk, cond, how)


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def _with_cells(df: DataFrame, size: float, prefix: str) -> DataFrame:
    return (df.withColumn(f"{prefix}cx", _cell(F.col(f"{prefix}x"), size))
              .withColumn(f"{prefix}cy", _cell(F.col(f"{prefix}y"), size))
              .withColumn(f"{prefix}cz", _cell(F.col(f"{prefix}z"), size)))


def _start_cell_size(sites: DataFrame) -> float | None:
    """First cube side: twice the spacing the site locations would have if
    spread evenly over the area they span, so that the 27 searched cubes
    usually hold the nearest site; None when there are no sites."""
    row = sites.agg(F.count_distinct("s_lat", "s_long").alias("n"),
                    *[F.max(c) - F.min(c) for c in ("s_x", "s_y", "s_z")]).first()
    n = row[0]
    if not n:
        return None
    ex, ey, ez = (max(v or 0.0, 1e-4) for v in row[1:])
    area = max(ex * ey, ey * ez, ex * ez)
    return min(4.0, max(1e-5, 2 * math.sqrt(area / n)))


def k_nearest_sites(points: DataFrame, sites: DataFrame, k: int = 1, *,
                    slack_ratio: float = 0.0, slack_m: float = 0.0) -> DataFrame:
    """The ``k`` nearest sites of every point.

    ``points`` has ``lat, long``; ``sites`` has ``site_id, lat, long``. Rows
    with a NULL coordinate are ignored on both sides. Returns
    ``lat, long, site_rank, site_id, distance_m`` for every distinct point,
    ranked by distance to the millimetre, then ``site_id``.

    With ``slack_ratio``/``slack_m`` a round may accept a site up to that
    much farther than the true k-th nearest (``max(ratio * d, m)``), which
    settles most points in the first round.
    """
    spark: SparkSession = points.sparkSession
    checkpoint_root(spark)
    pts = (points.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
                 .select("lat", "long").distinct())
    # All sites at one location are equally far from any point, so only the
    # k smallest ids of each location can ever be chosen.
    st = top_n_per_group(
        sites.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
             .select("site_id", F.col("lat").alias("s_lat"), F.col("long").alias("s_long")),
        ["s_lat", "s_long"], [F.col("site_id").asc()], k, "_r").drop("_r")
    sx, sy, sz = unit_vector("s_lat", "s_long")
    st = materialize(st.select("site_id", "s_lat", "s_long", sx.alias("s_x"), sy.alias("s_y"),
                               sz.alias("s_z")), "nearest-sites")
    schema = "lat double, long double, site_rank int, site_id long, distance_m double"
    size = _start_cell_size(st)
    if size is None:
        return spark.createDataFrame([], schema)

    px, py, pz = unit_vector("lat", "long")
    pending = pts.select("lat", "long", px.alias("p_x"), py.alias("p_y"), pz.alias("p_z"))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in _OFFSETS])
    point = Window.partitionBy("lat", "long")
    done: list[DataFrame] = []
    rounds = 0
    while True:
        rounds += 1
        whole_sphere = size >= 2.0
        reach = chord_to_metres(size)
        cells = _with_cells(st, size, "s_")
        probe = (_with_cells(pending, size, "p_")
                 .withColumn("_o", F.explode(offsets))
                 .select("lat", "long",
                         (F.col("p_cx") + F.col("_o.dx")).alias("s_cx"),
                         (F.col("p_cy") + F.col("_o.dy")).alias("s_cy"),
                         (F.col("p_cz") + F.col("_o.dz")).alias("s_cz")))
        cand = (probe.join(cells, ["s_cx", "s_cy", "s_cz"])
                     .select("lat", "long", "site_id",
                             great_circle_m("lat", "long", "s_lat", "s_long").alias("distance_m")))
        best = top_n_per_group(cand, ["lat", "long"],
                               [F.round("distance_m", 3).asc(), F.col("site_id").asc()],
                               k, "site_rank")
        # Every pending point stays in the round's table, with no site when no
        # cube held one. A point is final when k sites were found and the worst
        # of them is nearer than any site outside the searched cubes can be.
        limit = max(reach * (1 + slack_ratio), reach + slack_m) - 2 * TIE_MARGIN_M
        final = F.lit(whole_sphere) | ((F.count("site_id").over(point) == k) &
                                       (F.max("distance_m").over(point) < F.lit(limit)))
        table = materialize(pending.join(best, ["lat", "long"], "left").withColumn("_final", final),
                            "nearest-round")
        done.append(table.where(F.col("_final") & F.col("site_id").isNotNull())
                         .select("lat", "long", F.col("site_rank").cast("int"), "site_id", "distance_m"))
        if whole_sphere:
            break
        pending = table.where(~F.col("_final")).select("lat", "long", "p_x", "p_y", "p_z").distinct()
        remaining = pending.count()
        log.info("nearest sites: round %d with cube %.5f left %d points", rounds, size, remaining)
        if remaining == 0:
            break
        size *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def nearest_site_per_key(locations: DataFrame, sites: DataFrame, key: str, k: int = 1, *,
                         slack_ratio: float = 0.0, slack_m: float = 0.0) -> DataFrame:
    """The ``k`` nearest sites of every key, over all of the key's locations.

    ``locations`` has ``key, lat, long`` (a key may have several rows, some
    with NULL coordinates); ``sites`` has ``site_id, lat, long``. A site's
    distance to a key is its smallest distance to any of the key's points.
    NULL distances rank after every number; ties (to the millimetre) go to the
    smaller ``site_id``. A key with no usable distance is given the sites
    without coordinates, or every site when the key itself has no
    coordinates, in ``site_id`` order. No sites gives no rows.
    Returns ``key, site_rank, site_id, distance_m``.
    """
    locations = materialize(locations.select(key, "lat", "long"), "locations")
    per_point = k_nearest_sites(locations, sites, k, slack_ratio=slack_ratio, slack_m=slack_m)
    # Each location meets k sites, so a task gets a bounded number of them.
    locations = deal_out(locations, key)
    located = locations.join(broadcast_if_small(per_point), ["lat", "long"])
    per_site = located.groupBy(key, "site_id").agg(F.min("distance_m").alias("distance_m"))

    located_sites = sites.where(F.col("lat").isNotNull() & F.col("long").isNotNull()).select("site_id")
    unlocated = sites.select("site_id").distinct().join(located_sites, "site_id", "left_anti")
    first_unlocated = _smallest_ids(unlocated, k)
    first_any = _smallest_ids(sites.select("site_id").distinct(), k)
    has_point = (locations.groupBy(key)
                 .agg(F.max(F.col("lat").isNotNull() & F.col("long").isNotNull()).alias("_has_point")))
    fallback = (has_point
                .select(key, F.explode(F.when(F.col("_has_point"), first_unlocated)
                                        .otherwise(first_any)).alias("site_id"))
                .withColumn("distance_m", F.lit(None).cast("double")))
    cand = per_site.unionByName(fallback)
    ranked = top_n_per_group(cand, [key],
                             [F.round("distance_m", 3).asc_nulls_last(), F.col("site_id").asc()],
                             k, "site_rank")
    return ranked.select(key, F.col("site_rank").cast("int"), "site_id", "distance_m")


def _smallest_ids(ids: DataFrame, k: int) -> Column:
    """Scalar subquery: the ``k`` smallest ``site_id`` values as a sorted array."""
    smallest = ids.orderBy("site_id").limit(k)
    return smallest.select(F.array_sort(F.collect_list("site_id"))).scalar()


def anchor_points(cities: DataFrame, city_name: str, state_abbr: str) -> DataFrame:
    """City lookup rows named exactly ``city_name``/``state_abbr``, as stored."""
    return cities.where((F.col("city_name") == city_name) & (F.col("state_abbr") == state_abbr)) \
                 .select("lat", "long")


def attach_anchor(df: DataFrame, anchors: DataFrame, prefix: str) -> DataFrame:
    """One output row per input row and anchor row, with ``{prefix}_lat``/``_long``.

    Every anchor row multiplies the rows; no anchor row empties the result.
    The anchors travel as one array in a scalar subquery; they are rows of the
    city lookup, whose size does not grow with the business.
    """
    arr = anchors.select(F.collect_list(F.struct("lat", "long"))).scalar()
    return (df.withColumn(f"_{prefix}", F.explode(arr))
              .withColumn(f"{prefix}_lat", F.col(f"_{prefix}.lat"))
              .withColumn(f"{prefix}_long", F.col(f"_{prefix}.long"))
              .drop(f"_{prefix}"))


# The marketing regions of the regional report: (state or None for any state,
# case-insensitive city substrings).
MARKETING_REGIONS: list[tuple[str | None, list[str]]] = [
    ("KY", ["concord", "georgetown", "ashland"]),
    ("CA", ["oakland", "pleasant hill"]),
    ("TX", ["arlington"]),
    (None, ["brownsville"]),
]


def region_predicate(state: Column, city: Column,
                     rules: Sequence[tuple[str | None, Sequence[str]]] = tuple(MARKETING_REGIONS)) -> Column:
    """True when a rule matches: the state equals the rule's (as stored) and the
    trimmed city holds one of its substrings, ignoring case."""
    c = F.lower(F.trim(city))
    pred = F.lit(False)
    for rule_state, names in rules:
        hit = F.lit(False)
        for name in names:
            hit = hit | c.contains(name.lower())
        if rule_state is not None:
            hit = (state == F.lit(rule_state)) & hit
        pred = pred | hit
    return F.coalesce(pred, F.lit(False))


# The first round of the separation search spans each key's points with about
# this many cubes per axis; each later round quarters the cube edge.
_SPREAD_GRID = 8
# Chords closer than this count as equal in the separation search (about 6 µm
# on the Earth's surface).
_CHORD_EPS = 1e-12
# Cube levels stop here; a cube of edge 2**-60 is far below _CHORD_EPS.
_MAX_LEVEL = 60


def greatest_separation(points: DataFrame, keys: Sequence[str],
                        lat: str = "lat", lon: str = "long") -> DataFrame:
    """``keys..., n_points, max_distance_m`` for every key with two or more
    distinct non-NULL points: the greatest great-circle distance between two
    of its points.

    Points of one key are never paired with each other. Each key's points
    become 3-D unit vectors in cubes sized so the key spans about eight cubes
    per axis, whatever its row count. For every pair of occupied cubes of a
    key, the bounding boxes of their points give an upper bound on any
    distance between them, and one actual point from each gives a lower bound
    on the answer. Cube pairs whose upper bound cannot beat the best actual
    distance are dropped; the points of the surviving cubes go round again in
    cubes a quarter the size, until no cube pair is left. The answer is then
    an actual pair at the greatest distance.
    """
    kc = list(keys)
    x, y, z = unit_vector(lat, lon)
    pts = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                 .select(*kc, lat, lon).distinct()
                 .select(*kc, F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
                         x.alias("_x"), y.alias("_y"), z.alias("_z")))
    extent = F.greatest(*[F.max(c) - F.min(c) for c in ("_x", "_y", "_z")])
    spans = pts.groupBy(*kc).agg(F.count("*").alias("n_points"), extent.alias("_extent")) \
               .where(F.col("n_points") >= 2)
    spans = materialize(spans, "separation-keys")
    level = F.least(F.lit(_MAX_LEVEL), F.greatest(F.lit(0), F.ceil(
        F.log2(F.lit(float(_SPREAD_GRID)) / F.greatest("_extent", F.lit(1e-18)))))).cast("int")
    active = materialize(pts.join(broadcast_if_small(spans.select(*kc, level.alias("_lvl"))), kc),
                         "separation-points")

    best = None
    for _ in range(_MAX_LEVEL):
        scale = F.pow(F.lit(2.0), F.col("_lvl"))
        cubes = (active.select(*kc, "_lvl", "_x", "_y", "_z", "_lat", "_lon",
                               *[F.floor(F.col(c) * scale).alias(c + "c") for c in ("_x", "_y", "_z")])
                       .groupBy(*kc, "_lvl", "_xc", "_yc", "_zc")
                       .agg(*[f(c).alias(f"{c}_{n}") for c in ("_x", "_y", "_z")
                              for f, n in ((F.min, "lo"), (F.max, "hi"))],
                            F.min(F.struct("_x", "_y", "_z", "_lat", "_lon")).alias("_rep")))
        cell = F.struct("_xc", "_yc", "_zc")
        a = cubes.select(*kc, *[F.col(c).alias("a" + c) for c in cubes.columns if c not in kc],
                         cell.alias("_a_cell"))
        b = cubes.select(*kc, *[F.col(c).alias("b" + c) for c in cubes.columns if c not in kc],
                         cell.alias("_b_cell"))
        reach = [F.greatest(F.col(f"a{c}_hi") - F.col(f"b{c}_lo"), F.col(f"b{c}_hi") - F.col(f"a{c}_lo"))
                 for c in ("_x", "_y", "_z")]
        apart = [F.col(f"a_rep.{c}") - F.col(f"b_rep.{c}") for c in ("_x", "_y", "_z")]
        pairs = materialize(
            a.join(b, kc).where(F.col("_a_cell") <= F.col("_b_cell"))
             .select(*kc, "_a_cell", "_b_cell",
                     F.sqrt(sum(F.pow(r, 2) for r in reach)).alias("_upper"),
                     F.struct(F.sqrt(sum(F.pow(d, 2) for d in apart)).alias("chord"),
                              great_circle_m("a_rep._lat", "a_rep._lon", "b_rep._lat", "b_rep._lon")
                              .alias("metres")).alias("_low")),
            "separation-pairs")
        found = pairs.groupBy(*kc).agg(F.max("_low").alias("_best"))
        if best is not None:
            found = found.unionByName(best).groupBy(*kc).agg(F.max("_best").alias("_best"))
        best = materialize(found, "separation-best")
        open_pairs = (pairs.join(best, kc)
                           .where(F.col("_upper") > F.col("_best.chord") + F.lit(_CHORD_EPS)))
        open_cells = (open_pairs.select(*kc, F.col("_a_cell").alias("_cell"))
                      .unionByName(open_pairs.select(*kc, F.col("_b_cell").alias("_cell"))).distinct())
        open_cells = materialize(open_cells, "separation-open")
        if open_cells.isEmpty():
            break
        in_open = (active.withColumn("_cell", F.struct(*[F.floor(F.col(c) * F.pow(F.lit(2.0), F.col("_lvl")))
                                                         .alias(c + "c") for c in ("_x", "_y", "_z")]))
                         .join(open_cells, [*kc, "_cell"], "left_semi").drop("_cell"))
        active = materialize(in_open.withColumn("_lvl", F.least(F.col("_lvl") + 2, F.lit(_MAX_LEVEL))),
                             "separation-points")
    return spans.join(best, kc).select(*kc, "n_points", F.col("_best.metres").alias("max_distance_m"))
