"""Financial statement, cost-centre and profit-centre hierarchies."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import explode_key_values
from tallyhouse.operators.hierarchies import (
    build_member_bridge,
    with_descendant_counts,
    with_labels,
    with_paths,
    prune_subtrees,
)
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset

STATEMENT = "FSV"
COST_CENTERS = "COST"
PROFIT_CENTERS = "PROFIT"

# Maps each hierarchy type to the journal column that contains its member codes.
MEMBER_COLUMNS = {STATEMENT: "racct", COST_CENTERS: "rcntr", PROFIT_CENTERS: "prctr"}

FLATTENED_DATASET = "hierarchy_flatten"
PRUNED_NODES = ((STATEMENT, "EXPENSES"), (COST_CENTERS, "CC_LEGAL05"))


def latest_extract_dates(context: Context, *kinds: str) -> dict[str, str]:
    """Return the latest extract date on or before the hierarchy date for each given hierarchy type that has one."""
    is_candidate = F.col("hier_type").isin(*kinds) & (
        F.col("extract_date") <= F.lit(context.settings.current_extract)
    )
    extracts = context.table("hierarchy_nodes").filter(is_candidate)
    return dict(
        extracts.groupBy("hier_type")
        .agg(F.max("extract_date").cast("string"))
        .collect()
    )


def current_nodes(context: Context, *kinds: str) -> DataFrame:
    """Return the nodes from the extracts selected by :func:`latest_extract_dates`."""
    extract_dates = latest_extract_dates(context, *kinds)
    predicates = (
        (F.col("hier_type") == kind)
        & (F.col("extract_date") == extract_dates.get(kind))
        for kind in kinds
    )
    return context.table("hierarchy_nodes").filter(reduce(or_, predicates))


def current_trees(context: Context, *kinds: str) -> DataFrame:
    """Return the given hierarchy types' current nodes that are reachable from a root, with ``path`` and ``depth``."""
    nodes = current_nodes(context, *kinds)
    return with_paths(
        nodes.select("hier_type", "node", "parent", "ranges", "texts"), "hier_type"
    )


def explode_hierarchy_members(*kinds: str) -> Column:
    """Explode a journal line into one row per hierarchy type, with ``hier_type`` and the posted ``member`` code."""
    return explode_key_values(
        {kind: MEMBER_COLUMNS[kind] for kind in kinds}, "hier_type", "member"
    )


def hierarchy_flatten(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each node with its root, depth, leaf flag, and node and parent labels per language."""
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(FLATTENED_DATASET)
    _write_hierarchies(context, dataset, current_trees(context, *MEMBER_COLUMNS))
    return dataset.read(FLATTENED_DATASET)


def ancestor_bridge(members: DataFrame, trees: DataFrame) -> DataFrame:
    """Build a bridge table linking each member to itself at distance 0 and to every ancestor except the root."""
    self_link = F.struct(F.col("member").alias("node"), F.lit(0).alias("distance"))
    ancestor_link = F.when(
        F.col("node") != F.col("root_node"), F.struct("node", "distance")
    )
    return (
        build_member_bridge(members, trees, "hier_type")
        .select(
            "hier_type",
            "root_node",
            "member",
            F.inline(F.array_compact(F.array(self_link, ancestor_link))),
        )
        .groupBy("hier_type", "root_node", "member", "node")
        .agg(F.min("distance").alias("distance"))
    )


def hierarchy_member_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the bridge table for rolling up any posted account or centre to a node with a single equi-join."""
    context = Context(spark, data_dir, settings)
    members = context.table("journal_lines").select(
        explode_hierarchy_members(*MEMBER_COLUMNS)
    )
    bridge = ancestor_bridge(members, current_trees(context, *MEMBER_COLUMNS))
    return context.publish("hierarchy_member_bridge", bridge)


def hierarchy_prune(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    nodes: Collection[tuple[str, str]] = PRUNED_NODES,
) -> DataFrame:
    """Prune the subtrees at the given (hierarchy type, node) pairs and return the remaining nodes.

    Pruning updates the stored flattened table, which is rebuilt from the full hierarchies for each new extract.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(FLATTENED_DATASET)
    is_current = dataset.progress("extracts") == latest_extract_dates(
        context, *MEMBER_COLUMNS
    )
    trees = (
        dataset.read("nodes") if is_current else current_trees(context, *MEMBER_COLUMNS)
    )
    _write_hierarchies(context, dataset, prune_subtrees(trees, "hier_type", nodes))
    remaining_nodes = with_descendant_counts(dataset.read("nodes"), "hier_type")
    return remaining_nodes.select("hier_type", "node", "parent", "depth", "descendants")


def _write_hierarchies(context: Context, dataset: Dataset, trees: DataFrame) -> None:
    """Overwrite the nodes table (including paths) and the derived labelled table in one commit."""
    with dataset.update() as update:
        update.replace_all(
            {
                "nodes": trees,
                FLATTENED_DATASET: with_labels(
                    trees, "hier_type", context.settings.languages
                ),
            }
        )
        update.note_progress("extracts", latest_extract_dates(context, *MEMBER_COLUMNS))
