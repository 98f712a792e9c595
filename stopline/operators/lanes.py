"""Estimate each camera's lane positions from observed traffic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopline.scaling.tasks import repartition_across_cores

_LANE_SCHEMA = "camera_id string, lane_no int, centre_x double, n_blobs bigint, squared_error double"


def learn_lane_centres(vehicles: DataFrame, n_lanes: int = 4) -> DataFrame:
    """Fit lane centres per camera by minimizing the sum of squared distances to its vehicles' ``cx``.

    Spark first counts vehicles per pixel column, which reduces any amount of traffic to one row per
    column. Cameras with fewer distinct ``cx`` values than ``n_lanes`` produce no rows.
    """

    def fit(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cx")
        cx = histogram["cx"].to_numpy().astype(float)
        counts = histogram["count"].to_numpy()
        starts = (
            _find_optimal_splits(cx, counts, n_lanes)
            if len(cx) >= n_lanes
            else np.empty(0, int)
        )
        n_blobs = np.add.reduceat(counts, starts)
        centres = np.add.reduceat(counts * cx, starts) / n_blobs
        clusters = zip(starts, [*starts[1:], len(cx)], centres)
        squared_errors = [
            counts[start:end] @ (cx[start:end] - centre) ** 2
            for start, end, centre in clusters
        ]
        return pa.table(
            {
                "camera_id": pa.repeat(histogram["camera_id"][0], len(starts)),
                "lane_no": np.arange(1, len(starts) + 1, dtype=np.int32),
                "centre_x": centres,
                "n_blobs": n_blobs,
                "squared_error": np.array(squared_errors, float),
            }
        )

    histograms = vehicles.groupBy("camera_id", "cx").count()
    return (
        repartition_across_cores(histograms, "camera_id")
        .groupBy("camera_id")
        .applyInArrow(fit, _LANE_SCHEMA)
    )


def _find_optimal_splits(
    values: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return cluster start indices for the optimal weighted k-means of sorted values, using dynamic programming."""
    centred = values - values.mean()
    prefix_sums = np.array(
        [np.append(0, np.cumsum(weights * centred**power)) for power in range(3)]
    )

    # min_error[k, n] is the minimum error for the first n values in k clusters; the last cluster begins at starts[k, n].
    min_error = np.full((n_clusters + 1, len(values) + 1), np.inf)
    min_error[0, 0], starts = 0, np.zeros(min_error.shape, int)
    for end in range(1, len(values) + 1):
        total_weight, weighted_sum, sum_squares = (
            prefix_sums[:, end, None] - prefix_sums[:, :end]
        )
        errors = min_error[:-1, :end] + (sum_squares - weighted_sum**2 / total_weight)
        min_error[1:, end], starts[1:, end] = errors.min(axis=1), errors.argmin(axis=1)

    splits = [len(values)]
    for k in range(n_clusters, 0, -1):
        splits.insert(0, starts[k, splits[0]])
    return np.array(splits[:-1])
