"""Products grouped by the course of their sales over the year."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.functions.columns import let
from sellcast.session import materialize

MONTHS = 12


def yearly_shapes(panel: DataFrame, year: int) -> DataFrame:
    """(product_id, shape) for every product: the share of each month in its sales
    of ``year``, null unless it sold something in all twelve."""
    months = [F.max(F.when(F.col("periodo") == 100 * year + m, F.col("tn"))) for m in range(1, MONTHS + 1)]
    sums = panel.groupBy("product_id").agg(F.array(*months).alias("tn"))
    whole = F.aggregate("tn", F.lit(0.0), lambda total, v: total + v)
    sold = F.forall("tn", lambda v: F.coalesce(v > 0, F.lit(False)))
    return sums.select("product_id", F.when(sold, let(whole, lambda w: F.transform("tn", lambda v: v / w))).alias("shape"))


def _distance(shape, centre):
    squares = F.zip_with(shape, centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, v: total + v))


def _nearest(shapes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``cluster``, from 1 on, and its centre and distance."""
    given = F.array(*[F.struct(F.lit(i).alias("cluster"), F.array(*map(F.lit, map(float, c))).alias("centre")) for i, c in enumerate(centres, 1)])
    near = F.array_min(F.transform(given, lambda c: F.struct(_distance("shape", c["centre"]).alias("distance"), c["cluster"].alias("cluster"))))
    return shapes.select("product_id", "shape", near.alias("near")).select("product_id", "shape", "near.cluster", "near.distance")


def _means(assigned: DataFrame) -> list[list[float]]:
    rows = assigned.groupBy("cluster").agg(F.array(*[F.avg(F.get("shape", F.lit(i))) for i in range(MONTHS)]).alias("c"))
    return [r["c"] for r in rows.orderBy("cluster").collect()]  # one row per cluster


def product_clusters(panel: DataFrame, year: int = 2019, k: int = 8, starts: int = 10, seed: int = 11) -> DataFrame:
    """(product_id, cluster, distance) for every product of ``panel``.

    k-means over the yearly shapes, the best of several starts.  The centres are then moved until they are
    the means of their products.  Products without a shape have no cluster.  If there are only ``k``
    different shapes or fewer, each is a cluster."""
    every = materialize(yearly_shapes(panel, year))
    shapes = every.where("shape is not null")
    different = shapes.select(F.transform("shape", lambda v: F.round(v, 9)).alias("s")).distinct().limit(k + 1).collect()
    if len(different) <= k:
        centres = [r["s"] for r in different]
    else:
        points = materialize(shapes.select(array_to_vector("shape").alias("features")))
        runs = [KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-9).fit(points) for i in range(starts)]
        centres = min(runs, key=lambda m: m.summary.trainingCost).clusterCenters()
    if len(centres):
        for _ in range(100):  # as a rule one or two turns
            before, centres = np.array(centres), _means(_nearest(shapes, centres))
            if len(centres) == len(before) and np.abs(before - centres).max() < 1e-12:
                break
        shapes = _nearest(shapes, centres)
    else:
        shapes = shapes.withColumn("cluster", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    return every.select("product_id").join(shapes.select("product_id", "cluster", "distance"), "product_id", "left")
