"""Clusters of yearly courses against plain k-means."""

import numpy as np

from sellcast.models.clusters import product_clusters


def lowest_of_ten(x, k):
    best = np.inf
    for seed in range(10):
        centres = x[np.random.default_rng(seed).choice(len(x), k, False)]
        for _ in range(100):
            own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
        best = min(best, ((x - centres[own]) ** 2).sum())
    return best


def to_panel(spark, courses):
    return spark.createDataFrame([(k, 201901 + m, float(v)) for k, y in courses.items() for m, v in enumerate(y)],
                                 "product_id long, periodo int, tn double")


def test_clusters_are_as_tight_as_plain_k_means(spark):
    rng = np.random.default_rng(9)
    kinds = rng.dirichlet(np.ones(12) * 3, 9)
    courses = {i: rng.uniform(1, 1e4) * kinds[i % 9] * np.exp(0.2 * rng.normal(size=12)) for i in range(400)}
    odd = {1000: [5.0] * 11, 1001: [5.0] * 11 + [0.0], 1002: [5.0] * 11 + [-1.0]}
    found = {r.product_id: r for r in product_clusters(to_panel(spark, courses | odd)).collect()}
    assert all(found[i].cluster is None and found[i].distance is None for i in odd) and len(found) == 403
    x = np.array([courses[i] / courses[i].sum() for i in range(400)])
    own = np.array([found[i].cluster for i in range(400)])
    centres = np.array([x[own == c].mean(0) for c in range(1, 9)])
    away = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    distance = np.array([found[i].distance for i in range(400)])
    assert np.allclose(distance, away[np.arange(400), own - 1]) and (distance <= away.min(1) * 1.01 + 1e-6).all()
    assert (distance ** 2).sum() <= 1.05 * lowest_of_ten(x, 8)


def test_few_different_shapes_are_met_exactly(spark):
    courses = {i: (1 + i) * np.arange(1, 13) ** (i % 3) for i in range(30)}
    found = product_clusters(to_panel(spark, courses)).collect()
    assert max(r.distance for r in found) < 1e-6 and {r.cluster for r in found} == {1, 2, 3}
    assert product_clusters(to_panel(spark, courses).limit(0)).isEmpty()
    assert product_clusters(to_panel(spark, {1: [3.0]})).first().cluster is None
