"""Match ad groups to product categories by text or embedding similarity."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import (
    filter_near_best,
    rerank,
    top_k_per_query,
    with_share,
)
from tallyhouse.operators.text_similarity import score_categories
from tallyhouse.operators.vector_index import (
    DEFAULT_PROBE_FRACTION,
    approximate_top_matches,
)
from tallyhouse.operators.vectors import top_matches, filter_valid_vectors
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.products import as_categories, current_products
from tallyhouse.plans.marketing.targeting import ADGROUP_KEY, build_targeting_texts
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize

MAX_CANDIDATES = 5
# Score thresholds relative to each query's best score, for the retrieval and reranking stages.
FIRST_CLOSENESS, SECOND_CLOSENESS = 0.95, 0.9


def has_targeting_conflict(
    negative_path: Column, positive_paths: Column | str
) -> Column:
    """Return whether any targeted category is the excluded category or one of its descendants."""
    return F.exists(positive_paths, lambda path: path.startswith(negative_path))


def match_texts(
    texts: DataFrame, group_keys: Sequence[str], products: DataFrame
) -> DataFrame:
    """Match each group's positive and ``negative`` ``text`` to its top categories, with weights that sum to 1."""
    query_keys = [*group_keys, "negative"]
    scored = score_categories(texts, query_keys, as_categories(products))
    scored = join_lookup(scored, products.select("node", "full_path"), ["node"])
    candidates = filter_near_best(
        top_k_per_query(scored, query_keys, "node", MAX_CANDIDATES),
        query_keys,
        FIRST_CLOSENESS,
    )
    positive_paths = F.collect_list(
        F.when(~F.col("negative"), F.col("full_path"))
    ).over(Window.partitionBy(*group_keys))
    valid_matches = candidates.withColumn("sought", positive_paths).where(
        ~(F.col("negative") & has_targeting_conflict(F.col("full_path"), "sought"))
    )
    weighted = with_share(
        top_k_per_query(valid_matches, query_keys, "node", MAX_CANDIDATES),
        query_keys,
        "score",
        "weight",
    )
    return weighted.select(*query_keys, "node", "match_rank", "weight")


def adgroup_category_matching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each ad group's targeting to product categories and append the mapping to a log with the run timestamp."""
    context = Context(spark, data_dir, settings)
    texts = build_targeting_texts(context.table("ad_api_records")).withColumnRenamed(
        "group_text", "text"
    )
    mapping = match_texts(texts, ADGROUP_KEY, materialize(current_products(context)))
    with context.dataset("adgroup_category_matching").update() as update:
        return update.append(
            "mapping_log", mapping.withColumn("run_at", F.current_timestamp())
        ).drop("run_at")


def match_embeddings(
    queries: DataFrame, categories: DataFrame, dimensions: int
) -> DataFrame:
    """Return the top categories for each query by dot product, with weights that sum to 1.

    Both inputs need ``id`` and ``vector`` columns. Vectors with the wrong dimension or non-finite values are ignored.
    """
    matches = top_matches(
        filter_valid_vectors(queries, dimensions),
        filter_valid_vectors(categories, dimensions),
        MAX_CANDIDATES,
    )
    weighted = with_share(
        filter_near_best(matches, ["query_id"], FIRST_CLOSENESS),
        ["query_id"],
        "score",
        "weight",
    )
    return weighted.select(
        "query_id",
        F.col("item_id").alias("category_id"),
        "match_rank",
        "score",
        "weight",
    )


def shortlist_embeddings(
    queries: DataFrame,
    categories: DataFrame,
    dimensions: int,
    probed_share: float = DEFAULT_PROBE_FRACTION,
) -> DataFrame:
    """Find each query's approximate nearest categories by probing the top ``probed_share`` of category clusters."""
    queries = filter_valid_vectors(queries, dimensions)
    categories = filter_valid_vectors(categories, dimensions)
    matches = approximate_top_matches(queries, categories, MAX_CANDIDATES, probed_share)
    return matches.select(
        "query_id", F.col("item_id").alias("category_id"), "match_rank", "score"
    )


def adgroup_embedding_matching(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    dimensions: int = 64,
    probed_share: float | None = None,
) -> DataFrame:
    """Match the ``adgroup_embeddings`` table against ``category_embeddings`` and publish the result.

    If ``probed_share`` is set, use approximate nearest neighbor search instead of exact search.
    """
    context = Context(spark, data_dir, settings)
    match_args = (
        context.table("adgroup_embeddings"),
        context.table("category_embeddings"),
        dimensions,
    )
    matches = (
        match_embeddings(*match_args)
        if probed_share is None
        else shortlist_embeddings(*match_args, probed_share)
    )
    return context.publish("adgroup_embedding_matching", matches)


def rerank_matches(
    matches: DataFrame,
    queries: DataFrame,
    categories: DataFrame,
    score_pair: Callable[[Column, Column], Column],
) -> DataFrame:
    """Rerank the output of :func:`match_embeddings` with a model too expensive to run on all pairs.

    Args:
        score_pair: Scores a query row against a category row, both passed as structs. For example, a
            cross-encoder wrapped in a pandas UDF.
    """
    pairs = matches
    for df, side in ((queries, "query"), (categories, "category")):
        lookup_df = df.select(
            F.col("id").alias(f"{side}_id"), F.struct(*df.columns).alias(side)
        )
        pairs = join_lookup(pairs, lookup_df, [f"{side}_id"], "inner")
    pair_score = score_pair(F.col("query"), F.col("category")).alias("pair_score")
    scored = pairs.select("query_id", "category_id", "weight", pair_score)
    return rerank(scored, ["query_id"], SECOND_CLOSENESS).drop("weight")
