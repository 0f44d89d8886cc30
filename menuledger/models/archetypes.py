"""Cluster venues into archetypes with k-means, based on each course's share of sales.

A single random initialization can converge to a poor local optimum, and MLlib's initialization depends on partitioning.
Instead, many k-means++ restarts are seeded by hash and refined together with Lloyd's algorithm: each venue is
replicated per restart, and one aggregation per iteration updates all centroids. Only centroids are collected to the
driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from menuledger.functions.categories import COURSES
from menuledger.functions.sql import case_when, literals
from menuledger.operators.frames import SITE_KEY, aggregate, with_columns
from menuledger.workspace import store

NUM_ARCHETYPES = 4
NUM_RESTARTS = 40
# A restart has converged once an iteration reduces its sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3

_SHARE_CONDITIONS = {
    **{f"{course.lower()}_share": f"category = '{course}'" for course in COURSES},
    "other_share": f"category NOT IN ({literals(COURSES)})",
}
SHARE_COLUMNS = tuple(_SHARE_CONDITIONS)
# Sum as decimals so that the result does not depend on partition order.
_MEAN_SHARE_EXPRS = {
    name: f"CAST(sum(CAST({name} AS decimal(18,17))) AS double) / count(1)"
    for name in SHARE_COLUMNS
}

Centroids = list[list[float]]


def compute_course_shares(performance: DataFrame) -> DataFrame:
    """Compute each course's share of units sold, per venue with sales. A venue's shares sum to 1."""
    share_exprs = {
        name: f"sum(IF({condition}, units_sold, 0)) / sum(units_sold)"
        for name, condition in _SHARE_CONDITIONS.items()
    }
    return aggregate(performance.filter("units_sold > 0"), SITE_KEY, **share_exprs)


def _to_share_vector(row: Row) -> list[float]:
    return [row[name] for name in SHARE_COLUMNS]


def _squared_distance(centroid: list[str]) -> str:
    return " + ".join(
        f"pow({name} - {value}, 2)" for name, value in zip(SHARE_COLUMNS, centroid)
    )


def _with_nearest_centroid(
    shares: DataFrame, centroids: Mapping[int, Centroids]
) -> DataFrame:
    """Replicate venues per restart (``start``), adding the nearest centroid (``no``) and squared distance (``gap``)."""
    centroids_df = shares.sparkSession.createDataFrame(
        pa.table({"start": list(centroids), "centres": list(centroids.values())})
    )
    joined = with_columns(shares, start=f"explode(array({literals(centroids)}))").join(
        F.broadcast(centroids_df), "start"
    )
    distance_exprs = (
        _squared_distance(
            [f"centres[{index}][{axis}]" for axis in range(len(SHARE_COLUMNS))]
        )
        for index in range(max(map(len, centroids.values())))
    )
    assigned = with_columns(
        joined,
        gaps=f"array({', '.join(distance_exprs)})",
        gap="array_min(gaps)",
        no="array_position(gaps, gap)",
    )
    return assigned.drop("centres", "gaps")


def _init_centroids(
    shares: DataFrame, k: int, num_restarts: int
) -> dict[int, Centroids]:
    """Sample up to ``k`` distinct centroids per restart, weighted by squared distance to earlier ones (k-means++)."""
    centroids: dict[int, Centroids] = defaultdict(list)
    venues = with_columns(
        with_columns(shares, start=f"explode(sequence(1, {num_restarts}))"), gap="1D"
    )
    for step in range(k):
        uniform_expr = f"(shiftrightunsigned(xxhash64(site_id, start, {step}), 11) + 1) / pow(2, 53)"
        sample_expr = f"min_by(struct({', '.join(SHARE_COLUMNS)}), struct(-ln({uniform_expr}) / gap, site_id))"
        samples = aggregate(
            venues.filter("gap > 0"), ["start"], mix=sample_expr
        ).collect()
        if not samples:
            break
        for restart, sample in samples:
            centroids[restart].append(_to_share_vector(sample))
        venues = _with_nearest_centroid(shares, centroids)
    return centroids


def _fit_best_clustering(
    shares: DataFrame, active_centroids: Mapping[int, Centroids]
) -> tuple[Centroids, list[Row]]:
    """Iterate each restart until it converges or would empty a cluster. Return the lowest-cost centroids and clusters."""
    results: dict[int, tuple[float, Centroids, list[Row]]] = {}
    agg_exprs = {
        "cost": "sum(CAST(gap AS decimal(18,17)))",
        "first_site": "min(site_id)",
        **_MEAN_SHARE_EXPRS,
    }
    while active_centroids:
        clusters_by_restart = defaultdict(list)
        for cluster in sorted(
            aggregate(
                _with_nearest_centroid(shares, active_centroids),
                ["start", "no"],
                **agg_exprs,
            ).collect()
        ):
            clusters_by_restart[cluster.start].append(cluster)
        previous_centroids = active_centroids
        active_centroids = {}
        for restart, clusters in clusters_by_restart.items():
            if len(clusters) == len(previous_centroids[restart]):
                cost = float(sum(cluster.cost for cluster in clusters))
                if (
                    restart not in results
                    or cost < (1 - CONVERGENCE_TOLERANCE) * results[restart][0]
                ):
                    active_centroids[restart] = list(map(_to_share_vector, clusters))
                results[restart] = (cost, previous_centroids[restart], clusters)
    return min(results.values())[1:]


def assign_archetypes(
    shares: DataFrame, k: int = NUM_ARCHETYPES, num_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Add each venue's ``archetype``, numbered by lowest ``site_id``, and its ``distance`` from the cluster mean."""
    shares = store(shares, "course-shares")
    initial_centroids = _init_centroids(shares, k, num_restarts)
    if not initial_centroids:
        return with_columns(shares, archetype="1", distance="0D")
    centroids, clusters = _fit_best_clustering(shares, initial_centroids)
    clusters.sort(key=lambda cluster: cluster.first_site)
    means = {
        cluster.no: [f"{value!r}D" for value in _to_share_vector(cluster)]
        for cluster in clusters
    }
    return with_columns(
        _with_nearest_centroid(shares, {1: centroids}),
        archetype=case_when(
            (f"no = {cluster_id}", str(archetype_id))
            for archetype_id, cluster_id in enumerate(means, 1)
        ),
        distance=case_when(
            (f"no = {cluster_id}", f"sqrt({_squared_distance(mean)})")
            for cluster_id, mean in means.items()
        ),
    ).drop("start", "no", "gap")


def summarize_archetypes(assignments: DataFrame) -> DataFrame:
    """Return the venue count and mean course shares for each archetype."""
    return aggregate(
        assignments, ["archetype"], venue_count="count(1)", **_MEAN_SHARE_EXPRS
    )
