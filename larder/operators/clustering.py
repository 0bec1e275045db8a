"""Placing facilities: k-means on the sphere over weighted points.

Points are first reduced to distinct locations with a weight, so an
iteration costs one aggregate over at most the number of distinct
locations. Each point goes to the centre at the smallest great-circle
distance (ties to the lower id); a centre moves to the weighted mean latitude
and longitude of its points. Only the k centres travel to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import great_circle_m
from larder.session import materialize

log = logging.getLogger(__name__)


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Struct (distance_m, hub_id) of the closest centre; ties to the lower id."""
    options = [F.struct(great_circle_m("lat", "long", F.lit(la), F.lit(lo)).alias("d"), F.lit(i + 1).alias("hub"))
               for i, (la, lo) in enumerate(centres)]
    return F.array_min(F.array(*options))


def _farthest_point(points: DataFrame, centres: list[tuple[float, float]], skip: int = 0) -> tuple[float, float]:
    """The point farthest from its nearest centre (ties to lower lat, long).

    Without centres it is the heaviest point after the ``skip`` heaviest.
    """
    if centres:
        far = points.withColumn("_d", _nearest_centre(centres)["d"])
        order = [F.col("_d").desc(), F.col("lat").asc(), F.col("long").asc()]
    else:
        far = points
        order = [F.col("w").desc(), F.col("lat").asc(), F.col("long").asc()]
    row = far.orderBy(*order).select("lat", "long").offset(0 if centres else skip).first()
    return float(row[0]), float(row[1])


def _seeds(points: DataFrame, k: int, skip: int) -> list[tuple[float, float]]:
    centres: list[tuple[float, float]] = []
    for _ in range(k):
        centres.append(_farthest_point(points, centres, skip))
    return centres


def place_hubs(points: DataFrame, k: int = 10, tol_deg: float = 1e-9) -> DataFrame:
    """``hub_id, lat, long, n_points, cost_km`` for ``k`` hubs over ``points``
    (columns ``lat, long``, NULLs ignored). Seeds are spread farthest-first from
    the heaviest location; an emptied hub is re-seeded at the farthest point.

    The result is always settled: means of latitude and longitude need not
    converge under great-circle distance, so if hubs come back to places they
    have left, the search starts again from the next heaviest location. Should
    every start end in such a cycle, that is an error.
    """
    spark = points.sparkSession
    pts = materialize(points.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
                            .groupBy("lat", "long").agg(F.count("*").alias("w")), "hub-points")
    n_locations = pts.count()
    k = min(k, n_locations)
    if k == 0:
        return spark.createDataFrame([], "hub_id int, lat double, long double, n_points long, cost_km double")
    start = 0
    centres, visited = _seeds(pts, k, start), set()
    while True:
        assigned = pts.withColumn("_n", _nearest_centre(centres))
        stats = {r["hub"]: r for r in assigned.groupBy(F.col("_n.hub").alias("hub")).agg(
            (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"),
            (F.sum(F.col("long") * F.col("w")) / F.sum("w")).alias("long")).collect()}
        moved = 0.0
        new = []
        for i, (la, lo) in enumerate(centres):
            r = stats.get(i + 1)
            if r is None:
                new.append(None)
                continue
            moved = max(moved, abs(r["lat"] - la), abs(r["long"] - lo))
            new.append((r["lat"], r["long"]))
        if any(c is None for c in new):
            kept = [c for c in new if c is not None]
            for i, c in enumerate(new):
                if c is None:
                    new[i] = _farthest_point(pts, kept)
                    kept.append(new[i])
            moved = float("inf")
        centres = new
        log.info("hub placement: moved %.3g degrees", moved)
        if moved <= tol_deg:
            break
        places = tuple((round(la, 9), round(lo, 9)) for la, lo in centres)
        if places in visited:
            start += 1
            if start == n_locations:
                raise RuntimeError(f"no settled placement of {k} hubs was found from any location")
            centres, visited = _seeds(pts, k, start), set()
        else:
            visited.add(places)
    final = pts.withColumn("_n", _nearest_centre(centres))
    out = final.groupBy(F.col("_n.hub").alias("hub_id")).agg(
        (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"),
        (F.sum(F.col("long") * F.col("w")) / F.sum("w")).alias("long"),
        F.sum("w").alias("n_points"),
        (F.sum(F.col("_n.d") * F.col("w")) / 1000.0).alias("cost_km"))
    return out.select(F.col("hub_id").cast("int"), "lat", "long", "n_points", "cost_km")
