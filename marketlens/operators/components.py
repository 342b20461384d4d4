"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has the columns a and b (long, not null), in either order and with
    repeats allowed. Returns id and component for every id in a link. In each
    step every id takes the smallest component among its neighbours and then
    that component's own component, so long chains shorten by more than half.
    Every step is written to the shared folder.
    """
    edges = written(links.select("a", "b").unionAll(links.select("b", "a")).toDF("id", "other")
                    .filter("id <> other").distinct(), "component-edges")
    found = written(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "components")
    while True:
        near = (edges.join(found.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        nearer = written(found.join(near, "id").select("id", F.least("component", "near").alias("component"),
                                                       F.col("component").alias("before")), "components")
        up = nearer.select(F.col("id").alias("component"), F.col("component").alias("up"))
        jumped = written(nearer.join(up, "component", "left")
                         .select("id", F.least("component", "up").alias("component"), "before"), "components")
        found = jumped.select("id", "component")
        if jumped.filter("component <> before").isEmpty():
            return found
