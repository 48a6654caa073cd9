"""Find connected components of similar texts without all-pairs comparison within buckets.

Near-duplicate detection first links each bucket's members to its center, which connects most
duplicates. Any missing edge must join two components in the same bucket, so one of its endpoints
lies outside that bucket's largest component. Only these members (the "outsiders") are compared
again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from poolflow.llm.lookup import Lookup
from poolflow.operators.graph_algorithms import build_star_forest
from poolflow.operators.joins import skew_aware_join


@dataclass(frozen=True)
class Components:
    """Connected components, stored as a chain of lookups from a component to its merge target."""

    mergers: tuple[Lookup, ...] = ()

    def joined_by(self, links: DataFrame) -> "Components":
        """Return the components after adding edges from a higher `source` to a lower `target` ID.

        Both endpoints must be current component IDs. A node without edges is its own component.
        """
        links = Lookup.write(links.select("source", "target").distinct(), row_bytes=16)
        if not links.row_count:
            return self
        # Contraction never adds edges, so their measured size is an upper bound for the forest.
        forest = build_star_forest(links.rows).toDF("component", "merged_into")
        return Components(
            (*self.mergers, Lookup(forest, links.is_small, links.row_count))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the `component` of each row's `node`."""
        df = df.withColumn("component", col("node"))
        for mapping in self.mergers:
            df = mapping.join(df, "component", "left")
            df = df.withColumn("component", coalesce("merged_into", "component"))
            df = df.drop("merged_into")
        return df


def get_unresolved_members(members: DataFrame, bucket_col: str) -> DataFrame:
    """Return the members of multi-component buckets, with an `is_outsider` flag."""
    sizes = members.groupBy(bucket_col, "component").agg(count("*").alias("size"))
    largest = F.max(struct("size", "component"))["component"].alias("largest")
    mixed = (
        sizes.groupBy(bucket_col)
        .agg(largest, count("*").alias("parts"))
        .filter("parts > 1")
    )
    joined = skew_aware_join(members, mixed.drop("parts"), [bucket_col])
    return joined.withColumn("is_outsider", col("component") != col("largest")).drop(
        "largest"
    )
