"""K-means clustering on box width and height to find typical box shapes."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from boxframe.frames import create_local_dataframe
from boxframe.functions.geometry import Box
from boxframe.operators.annotations import labelled_boxes
from boxframe.operators.ranking import with_position

Centroid = tuple[float, float]

# Resolution of the log-scale shape histogram, which covers side lengths from 1 to 2**16 pixels.
_CELLS_PER_DOUBLING = 24
_MAX_DOUBLINGS = 16
_HISTOGRAM_ITERATIONS = 100


def cluster_shapes(
    annotations: DataFrame, k: int = 9, tolerance: float = 0.01
) -> DataFrame:
    """Return up to `k` centroids in ascending order of area, each with `n_boxes` and its sum of squared errors `sse`.

    Centroids are initialized from `k` equal-frequency area bins, so no seed is needed, and the final SSE never
    exceeds that of the bins. Most iterations run on a bounded histogram. Exact passes over all boxes follow
    (usually one) until every centroid is within a relative `tolerance` of its cluster mean.
    """
    box = Box.of()
    size_cols = (
        box.width.alias("width"),
        box.height.alias("height"),
        box.area.alias("area"),
    )
    points = (
        labelled_boxes(annotations)
        .where(box.is_proper)
        .select("annotation_id", *size_cols)
    )

    rows = []
    if area_bins := _area_bands(points, k):
        initial_centroids = [
            (area_bin.width, area_bin.height) for area_bin in area_bins
        ]
        centroids, clusters = _run_kmeans(
            points, _refine_on_histogram(points, initial_centroids), k, tolerance
        )
        if _total_sse(clusters) > _total_sse(area_bins):
            centroids, clusters = _run_kmeans(points, initial_centroids, k, tolerance)
        rows = [
            (i, *centroids[cluster.no], cluster.n_boxes, cluster.sse)
            for i, cluster in enumerate(clusters)
        ]
    schema = "cluster_no INT, width DOUBLE, height DOUBLE, n_boxes BIGINT, sse DOUBLE"
    return create_local_dataframe(annotations.sparkSession, rows, schema)


def _means() -> list[Column]:
    """Average width and height, rounding to float32 to mask summation order. Exact if all values are equal."""
    mean_template = "if(min({0}) = max({0}), min({0}), double(float(avg({0})))) AS {0}"
    return [expr(mean_template.format(side)) for side in ("width", "height")]


def _total_sse(clusters: list[Row]) -> float:
    return sum(cluster.sse for cluster in clusters)


def _area_bands(points: DataFrame, k: int) -> list[Row]:
    size, remainder = divmod(points.count(), k)
    bin_id = expr(
        f"greatest((position - 1) div {size + 1}, (position - 1 - {remainder}) div {max(size, 1)})"
    )
    sse = expr("count(*) * (var_pop(width) + var_pop(height)) AS sse")
    return sorted(
        with_position(points, [], ["area", "annotation_id"])
        .groupBy(bin_id)
        .agg(sse, *_means())
        .collect()
    )


def _refine_on_histogram(
    points: DataFrame, initial_centroids: list[Centroid]
) -> list[Centroid]:
    cell_template = f"floor({_CELLS_PER_DOUBLING} * least(greatest(log2({{0}}), 0), {_MAX_DOUBLINGS})) AS {{0}}_cell"
    histogram = points.groupBy(
        *(expr(cell_template.format(side)) for side in ("width", "height"))
    )
    cells = (
        histogram.agg(count("*").alias("n"), *_means())
        .toArrow()
        .to_pandas()
        .sort_values(["width", "height"])
    )
    shapes = cells[["width", "height"]].to_numpy()
    weights = cells["n"].to_numpy()
    centroids = np.array(initial_centroids)
    for _ in range(_HISTOGRAM_ITERATIONS):
        nearest = ((centroids**2).sum(axis=1) - 2 * shapes @ centroids.T).argmin(axis=1)
        counts, *sums = (
            np.bincount(nearest, weights * values, len(centroids))
            for values in (1, *shapes.T)
        )
        centroids[counts > 0] = (
            np.transpose(sums)[counts > 0] / counts[counts > 0, None]
        )
    return [tuple(centroid) for centroid in centroids.tolist()]


def _run_kmeans(
    points: DataFrame, centroids: list[Centroid], k: int, tolerance: float
) -> tuple[list[Centroid], list[Row]]:
    """Run Lloyd's algorithm, reinitializing empty clusters. Each iteration is one aggregation to at most `k` rows."""
    while True:
        centroids = sorted(
            set(centroids),
            key=lambda centroid: (centroid[0] * centroid[1], centroid[0]),
        )
        assigned = _assign_clusters(points, centroids)
        agg_exprs = count("*").alias("n_boxes"), F.sum("distance").alias("sse")
        clusters = sorted(assigned.groupBy("no").agg(*agg_exprs, *_means()).collect())
        active_centroids = [centroids[c.no] for c in clusters]
        means = [(c.width, c.height) for c in clusters]
        if len(clusters) < k and _total_sse(clusters) > 0:
            farthest = assigned.sort(desc("distance"), "width", "height").first()
            centroids = [*active_centroids, (farthest.width, farthest.height)]
        elif np.allclose(active_centroids, means, rtol=tolerance, atol=0):
            return centroids, clusters
        else:
            centroids = means


def _assign_clusters(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index `no` of the nearest centroid and the squared `distance` to it."""
    squared_distances = ", ".join(
        f"power(width - {w!r}D, 2) + power(height - {h!r}D, 2)" for w, h in centroids
    )
    return points.selectExpr(
        "width", "height", f"array({squared_distances}) AS squares"
    ).selectExpr(
        "*",
        "array_min(squares) AS distance",
        "array_position(squares, array_min(squares)) - 1 AS no",
    )
