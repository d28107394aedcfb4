"""Prompt clusters meet the quality bar: cost within 1.10 of the best of 10 seeded k-means runs."""

import numpy as np
import pytest

from fleetlens.plans import clusters
from fleetlens.sources.tables import scan_table


def lloyd_best_of(x: np.ndarray, k: int, restarts: int = 10, iters: int = 100) -> float:
    best = None
    for seed in range(restarts):
        rng = np.random.default_rng(seed)
        centres = [x[rng.integers(len(x))]]
        for _ in range(k - 1):
            d = np.min([((x - c) ** 2).sum(1) for c in centres], axis=0)
            centres.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(centres)
        for _ in range(iters):
            a = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
            c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
        cost = sum(((x[a == j] - c[j]) ** 2).sum() for j in range(k))
        best = cost if best is None else min(best, cost)
    return best


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_prompt_clusters_quality(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {r.trace_id: r.cluster for r in clusters.prompt_clusters_job(spark, base).collect()}
    points = {r.trace_id: r.features.toArray()
              for r in clusters.failed_prompt_vectors(scan_table(spark, base, "traces")).collect()}
    assert set(got) == set(points)
    ids = sorted(points)
    x = np.array([points[t] for t in ids])
    y = np.array([got[t] for t in ids])
    assert sorted(set(y)) == list(range(8))
    cost = sum(((x[y == j] - x[y == j].mean(0)) ** 2).sum() for j in set(y))
    assert cost <= 1.10 * lloyd_best_of(x, 8)
