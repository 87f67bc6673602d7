"""Connected components of a graph of links, by smallest label and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.sources.snapshot import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is joined to.

    In each step an id takes the smallest label among its neighbours and itself, then the
    label that this label's own id has. The labels are written after each step; the steps
    grow with the logarithm of the longest path. Links with a null end are left out.
    """
    links = links.filter("a is not null and b is not null and a <> b")
    both = materialize(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("far"))
        found = materialize(
            stepped.join(jump, "new", "left").select("id", "old", F.least("new", F.coalesce("far", "new")).alias("component")),
            "labels",
        )
        labels = found.select("id", "component")
        if found.filter("component <> old").isEmpty():
            return labels
