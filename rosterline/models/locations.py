"""K-means clustering of profile coordinates, treated as planar points.

Poor initialisation can trap k-means in a local optimum, such as one centre between two cities, and restarts over
all points are expensive. Restarts therefore run on a fixed-size grid aggregate. Only the best result is refined
with Lloyd's algorithm on the full dataset, which then typically converges in one or two passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.operators.messages import leaves
from rosterline.workspace import checkpoint_reliably

_GRID_SIDE = 256
_NUM_INITS = 8
_CANDIDATES_PER_CENTRE = 8
# Convergence threshold: the maximum distance in degrees between a centre and the mean of its points.
_TOLERANCE = 0.05
_MAX_ITERATIONS = 500


def extract_valid_coordinates(archive: DataFrame) -> DataFrame:
    """Return `archive_id`, `lat` and `lon` for profiles whose coordinates are plain decimals in the valid range."""

    def parse_degrees(column: str) -> Column:
        return F.when(
            F.col(column).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
            F.col(column).try_cast("double"),
        )

    return (
        archive.select("archive_id", *leaves("latitude", "longitude"))
        .select(
            "archive_id",
            parse_degrees("latitude").alias("lat"),
            parse_degrees("longitude").alias("lon"),
        )
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
    )


def cluster_points(points: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster points (`lat`, `lon`), adding the `cluster_no`, `centre_lat` and `centre_lon` of the nearest centre."""
    points = checkpoint_reliably(points)
    centres = _select_initial_centres(_aggregate_to_grid(points), num_clusters)
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("cluster_no", _nearest_centre_index(centres))
        means = centres.copy()
        for cluster_no, lat, lon in (
            assigned.groupBy("cluster_no").avg("lat", "lon").collect()
        ):
            means[cluster_no] = lat, lon
        if np.linalg.norm(means - centres, axis=1).max() <= _TOLERANCE:
            break
        centres = means
    else:
        raise RuntimeError(
            f"the centres still move after {_MAX_ITERATIONS} passes over the points"
        )
    centre_lat, centre_lon = (
        F.get(F.lit(axis), "cluster_no") for axis in centres.T.tolist()
    )
    return assigned.withColumns({"centre_lat": centre_lat, "centre_lon": centre_lon})


def _nearest_centre_index(centres: np.ndarray) -> Column:
    candidates_sql = ", ".join(
        f"struct((lat - {lat}D) * (lat - {lat}D) + (lon - {lon}D) * (lon - {lon}D) AS distance, {index} AS number)"
        for index, (lat, lon) in enumerate(centres.tolist())
    )
    return F.expr(f"array_min(array({candidates_sql})).number")


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Bin points into a grid over their extent and return each cell's mean latitude, mean longitude and count."""
    extent = points.selectExpr(
        "greatest(max(lat) - min(lat), max(lon) - min(lon), 1E-6)"
    ).first()[0]
    cell_size = extent / _GRID_SIDE
    cells = points.groupBy(
        F.floor(F.col("lat") / cell_size), F.floor(F.col("lon") / cell_size)
    ).agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count("*").alias("count"),
    )
    return np.array(
        sorted(cells.select("lat", "lon", "count").collect()) or [(0, 0, 1)],
        dtype=float,
    )


def _select_initial_centres(cells: np.ndarray, num_clusters: int) -> np.ndarray:
    points, weights = cells[:, :2], cells[:, 2]
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(0)
    candidates = [
        _settle(
            points, weights, _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        )
        for _ in range(_NUM_INITS)
    ]
    return min(
        candidates,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates by weighted squared distance and keep the one that minimises cost."""
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    min_sq_distances = _squared_distances(points, np.array(centres))[:, 0]
    while len(centres) < num_clusters:
        cost = weights * min_sq_distances
        candidates = points[
            rng.choice(len(points), _CANDIDATES_PER_CENTRE, p=cost / cost.sum())
        ]
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_distances(points, candidates)
        )
        best_index = (weights @ candidate_sq_distances).argmin()
        centres.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[:, best_index]
    return np.array(centres)


def _settle(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted grid cells until the centres converge."""
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        means = centres.copy()
        for label in np.unique(labels):
            means[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
        if np.linalg.norm(means - centres, axis=1).max() <= _TOLERANCE:
            return means
        centres = means
    raise RuntimeError(
        f"the centres still move after {_MAX_ITERATIONS} passes over the grid"
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(points[:, axis], centres[:, axis]) ** 2 for axis in (0, 1)
    )
