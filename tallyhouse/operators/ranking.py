"""Per-query ranking, filtering and weighting of candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_query(
    scored: DataFrame, query_keys: Sequence[str], candidate_col: str, k: int
) -> DataFrame:
    """Return each query's top ``k`` rows by ``score``, with ``match_rank``. Ties go to the lowest ``candidate_col``."""
    rank_window = Window.partitionBy(*query_keys).orderBy(
        F.desc("score"), candidate_col
    )
    return scored.withColumn("match_rank", F.row_number().over(rank_window)).filter(
        F.col("match_rank") <= k
    )


def filter_near_best(
    ranked: DataFrame, query_keys: Sequence[str], threshold_ratio: float
) -> DataFrame:
    """Keep rows scoring above ``threshold_ratio`` times their query's best score, provided that score is positive."""
    best_score = F.col("_best")
    with_best = ranked.withColumn(
        "_best", F.max("score").over(Window.partitionBy(*query_keys))
    )
    return with_best.filter(
        (best_score > 0) & (F.col("score") > threshold_ratio * best_score)
    ).drop("_best")


def with_share(
    df: DataFrame, query_keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its query's ``value_col`` total, using equal shares if that total is 0."""
    query_window = Window.partitionBy(*query_keys)
    share = F.try_divide(value_col, F.sum(value_col).over(query_window))
    return df.withColumn(
        output_col, F.coalesce(share, 1 / F.count("*").over(query_window))
    )


def rerank(
    candidates: DataFrame, query_keys: Sequence[str], threshold_ratio: float
) -> DataFrame:
    """Combine the first-stage ``weight`` with a second model's ``pair_score`` into a ``final_weight``.

    Each query's pair scores are shifted to be non-negative if necessary, then multiplied by the weight.
    Candidates with at least ``threshold_ratio`` times the query's best product are kept, and their
    products are normalized to sum to 1.
    """
    query_window = Window.partitionBy(*query_keys)
    score_offset = F.least(F.min("pair_score").over(query_window), F.lit(0.0))
    combined = candidates.withColumn(
        "_product", (F.col("pair_score") - score_offset) * F.col("weight")
    )
    with_best = combined.withColumn("_best", F.max("_product").over(query_window))
    filtered = with_best.filter(F.col("_product") >= threshold_ratio * F.col("_best"))
    return with_share(filtered, query_keys, "_product", "final_weight").drop(
        "_product", "_best"
    )
