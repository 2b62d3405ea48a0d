"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from cardsift.llm.lookups import skew_join
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize


def connected_components(pairs_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node id in its component.

    `pairs_df` is an edge list with two id columns. Every step is materialized in `scratch_dir`, and
    no step collects all of a node's neighbours in one task. Long chains shrink geometrically.
    """
    endpoints = greatest(*pairs_df.columns).alias("node"), least(
        *pairs_df.columns
    ).alias("root")
    edges_df = materialize(
        pairs_df.select(*endpoints).filter("node != root").distinct(), scratch_dir
    )
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df, scratch_dir), scratch_dir)
    return edges_df.unionByName(
        edges_df.select(col("root").alias("node"), "root").distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("larger"), count("*").alias("n")
    )
    return degrees_df.filter("larger = 1 AND n > 1").count() == 0


def _min_neighbours(edges_df: DataFrame, scratch_dir: Location) -> DataFrame:
    return materialize(
        edges_df.groupBy("node").agg(F.min("root").alias("least")), scratch_dir
    )


def _large_star(edges_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df, scratch_dir).withColumnRenamed(
        "node", "root"
    )
    joined_df = skew_join(edges_df, min_neighbours_df, "root", col("node"), how="left")
    return materialize(
        joined_df.select("node", coalesce("least", "root").alias("root")), scratch_dir
    )


def _small_star(edges_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges_df, _min_neighbours(edges_df, scratch_dir), "node", col("root")
    )
    new_edges_df = joined_df.select(
        explode(array("node", "root")).alias("node"), col("least")
    )
    return materialize(
        new_edges_df.toDF("node", "root").filter("node != root").distinct(), scratch_dir
    )
