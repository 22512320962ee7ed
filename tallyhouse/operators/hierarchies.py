"""Parent-child and prefix-coded hierarchies. ``scope_col`` identifies the hierarchy that each row belongs to."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.lists import null_to_empty_array, get_localized_text
from tallyhouse.functions.logic import explode_literals
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sinks.folders import materialize

HOPS_PER_PASS = 3


def with_paths(nodes: DataFrame, scope_col: str) -> DataFrame:
    """Return the nodes reachable from a root, with their ``path`` (root to node) and ``depth``.

    Uses pointer jumping: each node prepends its ancestors' partial paths, so paths grow fourfold per pass
    and the number of passes is logarithmic in the depth. A node is dropped when its path reaches a
    missing parent or revisits a node, which removes orphans, cycles and all their descendants.
    """
    paths = nodes.withColumns({"path": F.array("node"), "_above": F.col("parent")})
    extended_path = F.concat(null_to_empty_array("_upper"), "path").alias("path")
    while True:
        ancestor_paths = paths.select(
            scope_col,
            F.col("node").alias("_above"),
            F.col("path").alias("_upper"),
            F.col("_above").alias("_next"),
        )
        for _ in range(HOPS_PER_PASS):
            paths = (
                paths.join(ancestor_paths, [scope_col, "_above"], "left")
                .filter(F.col("_above").isNull() | ~F.arrays_overlap("_upper", "path"))
                .select(*nodes.columns, extended_path, F.col("_next").alias("_above"))
            )
        unresolved = Observation()
        paths = materialize(paths.observe(unresolved, F.count("_above").alias("nodes")))
        if not unresolved.get["nodes"]:
            return paths.drop("_above").withColumn("depth", F.size("path") - 1)


def with_labels(
    tree: DataFrame, scope_col: str, languages: Collection[str]
) -> DataFrame:
    """Expand :func:`with_paths` output to one row per node and language, with its root, leaf flag and texts."""
    parents = tree.select(
        scope_col, F.col("node").alias("parent"), F.col("texts").alias("parent_texts")
    )
    child_counts = tree.groupBy(scope_col, F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    return (
        join_lookup(
            tree.join(child_counts, [scope_col, "node"], "left"),
            parents,
            [scope_col, "parent"],
        )
        .withColumn("spras", explode_literals(languages))
        .select(
            scope_col,
            "node",
            "spras",
            F.col("path")[0].alias("root_node"),
            "parent",
            "depth",
            F.col("children").isNull().alias("is_leaf"),
            get_localized_text("texts", F.col("spras")).alias("node_text"),
            get_localized_text("parent_texts", F.col("spras")).alias("parent_text"),
        )
    )


def prune_subtrees(
    tree: DataFrame, scope_col: str, subtree_roots: Collection[tuple[str, str]]
) -> DataFrame:
    """Remove each (scope, node) in ``subtree_roots`` and its descendants from :func:`with_paths` output."""
    for hierarchy, node in subtree_roots:
        tree = tree.filter(
            ~((F.col(scope_col) == hierarchy) & F.array_contains("path", node))
        )
    return tree


def with_descendant_counts(tree: DataFrame, scope_col: str) -> DataFrame:
    """Add ``descendants``, each node's number of direct and indirect descendants, to :func:`with_paths` output."""
    path_nodes = tree.select(scope_col, F.explode("path").alias("node"))
    return tree.join(
        path_nodes.groupBy(scope_col, "node").agg(
            (F.count("*") - 1).alias("descendants")
        ),
        [scope_col, "node"],
    )


def build_member_bridge(
    members: DataFrame, tree: DataFrame, scope_col: str
) -> DataFrame:
    """Build a bridge table: one row per ``member`` code and ancestor, with ``root_node`` and minimum ``distance``.

    A code is a direct child of every node with a range that contains it. Any code within a range starts with
    the common prefix of the range's bounds, so codes are matched to ranges with an equi-join on that prefix.
    """
    low, high = F.col("valfrom"), F.col("valto")
    common_prefix = F.array_max(F.array_intersect(_prefixes(low), _prefixes(high)))
    ranges = tree.select(scope_col, "path", F.inline("ranges")).withColumn(
        "_prefix", common_prefix
    )
    codes = (
        members.select(scope_col, "member")
        .distinct()
        .withColumn("_prefix", F.explode(_prefixes(F.col("member"))))
    )
    matched_members = codes.join(ranges, [scope_col, "_prefix"]).filter(
        F.col("member").between(low, high)
    )
    ancestors = F.posexplode(F.reverse("path")).alias("_steps", "node")
    return (
        matched_members.select(
            scope_col, F.col("path")[0].alias("root_node"), "member", ancestors
        )
        .groupBy(scope_col, "root_node", "member", "node")
        .agg((F.min("_steps") + 1).alias("distance"))
    )


def with_prefix_lineage(nodes: DataFrame, scope_col: str, level_col: str) -> DataFrame:
    """Add a root-first ``lineage`` to the nodes of a prefix-coded hierarchy, dropping nodes with missing ancestors.

    A node's parent is the node one level up whose code is the longest prefix of its own. The lineage contains
    full rows and ends with the node itself. The number of candidate ancestors is bounded by the code's length.
    """
    attributes = [name for name in nodes.columns if name not in (scope_col, "node")]
    entries = nodes.select(
        scope_col,
        F.col("node").alias("_prefix"),
        F.struct("node", *attributes).alias("_entry"),
    )
    candidates = (
        nodes.select(
            scope_col,
            "node",
            level_col,
            F.explode(_prefixes(F.col("node"))).alias("_prefix"),
        )
        .join(entries, [scope_col, "_prefix"])
        .groupBy(scope_col, "node", level_col)
        .agg(F.sort_array(F.collect_list("_entry"), asc=False).alias("_longest_first"))
    )

    def prepend_ancestor(acc: Column, entry: Column) -> Column:
        is_next_level = entry[level_col] == F.col(level_col) - F.size(acc)
        return F.when(
            is_next_level & (entry[level_col] >= 1), F.array_prepend(acc, entry)
        ).otherwise(acc)

    lineage = F.aggregate(
        "_longest_first",
        F.slice(F.array(F.get("_longest_first", 0)), 1, 0),
        prepend_ancestor,
    )
    reaches_root = (F.size("lineage") == F.col(level_col)) & (F.col(level_col) >= 1)
    rooted_nodes = candidates.withColumn("lineage", lineage).filter(reaches_root)
    node_entry = F.try_element_at("lineage", F.lit(-1))
    return rooted_nodes.select(
        scope_col,
        "node",
        *(node_entry[name].alias(name) for name in attributes),
        "lineage"
    )


def _prefixes(code: Column) -> Column:
    """Return all prefixes of a code, from the empty string to the full code."""
    return F.transform(
        F.sequence(F.lit(0), F.length(code)), lambda length: F.left(code, length)
    )
