"""Companies linked through shared partners.

Two companies are linked when the same partner name (neither NULL nor '')
sits in both. A name held by more than ``max_companies`` companies is too
common to mean a relationship (a frequent personal name, a public body) and
links nothing; that rule also bounds the pairs any one name can produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.stats import named_partner_companies
from firmlake.plans.registry import Registry
from firmlake.session import ensure_checkpoint_dir

MAX_COMPANIES_PER_NAME = 100


def linking_names(reg: Registry, max_companies: int = MAX_COMPANIES_PER_NAME) -> DataFrame:
    """(partner_name, company_id) of names held by 2..max_companies companies.

    Names are sized with a partial count, then kept by a semi join, so a name
    shared by millions of companies is never gathered in one task.
    """
    held = named_partner_companies(reg)
    sizes = held.groupBy("partner_name").agg(F.count(F.lit(1)).alias("n"))
    keep = sizes.filter((F.col("n") >= 2) & (F.col("n") <= max_companies)).select("partner_name")
    return held.join(keep, on="partner_name", how="left_semi")


def companies_sharing_partners(reg: Registry, max_companies: int = MAX_COMPANIES_PER_NAME) -> DataFrame:
    """Linked company pairs (company_a < company_b) and how many names link them."""
    held = linking_names(reg, max_companies)
    a = held.select("partner_name", F.col("company_id").alias("company_a"))
    b = held.select("partner_name", F.col("company_id").alias("company_b"))
    pairs = a.join(b, on="partner_name").filter(F.col("company_a") < F.col("company_b"))
    return pairs.groupBy("company_a", "company_b").agg(F.count(F.lit(1)).alias("shared_partners"))


def _oriented(df: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges as (a, b) with a > b, no self loops, each once."""
    return (
        df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        edges.select(F.col("b").alias("x"), F.col("a").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
    out = both.filter(F.col("y") > F.col("x")).join(smallest, on="x").select(F.col("y").alias("p"), F.col("m").alias("q"))
    return _oriented(out, "p", "q")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, on="a").select(F.col("b").alias("p"), F.col("m").alias("q"))
    centre = smallest.select(F.col("a").alias("p"), F.col("m").alias("q"))
    return _oriented(moved.unionByName(centre), "p", "q")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every leaf has one centre and no centre is itself a leaf."""
    leaves_with_two = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if leaves_with_two:
        return False
    centres = edges.select(F.col("b").alias("a")).distinct()
    return edges.select("a").join(centres, on="a", how="left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Connected components of an undirected edge list, labelled by their smallest node.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need
    O(log^2 n) rounds; each round is a few aggregates and joins, and its
    edges are checkpointed to the shared checkpoint folder to cut lineage
    and survive lost executors. Returns (node, component) for every node
    that has an edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _oriented(edges, x, y).checkpoint()
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return leaves.unionByName(centres)


def partner_linked_groups(reg: Registry, max_companies: int = MAX_COMPANIES_PER_NAME) -> DataFrame:
    """Groups of companies connected through chains of shared partners.

    Each linking name contributes a star (every holder tied to the name's
    smallest company id) instead of all its pairs: the same components with
    at most ``max_companies - 1`` edges per name.
    """
    held = linking_names(reg, max_companies)
    hub = F.min("company_id").over(Window.partitionBy("partner_name"))
    edges = held.select(F.col("company_id").alias("x"), hub.alias("y"))
    groups = connected_components(edges).select(F.col("node").alias("company_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, on="group_id").select("company_id", "group_id", "group_size")
