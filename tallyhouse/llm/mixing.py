"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, documents are sorted by size and assigned consecutive intervals as long as their expected copy counts.
The intervals are shifted by a single random offset, and a document is emitted once per integer in its interval. Each
copy count is its expectation rounded up or down, and a source's word count differs from its target by less than the
size of its longest document.

The prefix sum is computed at three levels (size buckets, strata by size and salt, documents), so that no task
holds an entire source.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    key_columns,
    unpack_rows,
)
from tallyhouse.operators.joins import join_lookup

STRATUM = ["source", "size", "salt"]
SIZE_BUCKETS_PER_DOUBLING = 8
# Exact decimal arithmetic keeps the sampling intervals contiguous regardless of the number of documents.
EXPECTATION_TYPE = "decimal(18,14)"
RANK_TYPE = "decimal(16,0)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    share: float = 1.0,
    seed: int = 0,
    salts: int = 64,
) -> DataFrame:
    """Return a sampling plan with each row's ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    A budget of ``share`` times the corpus word count is allocated to sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. Documents
    with the same source and size are salted into ``salts`` groups. The plan is deterministic for a given ``seed``,
    regardless of partitioning.

    A null source is treated as a separate source, and null text has size 0. Sources with no positive weight or no
    words get zero copies. Duplicate rows are counted and sampled individually. Empty input gives empty output, and
    output columns overwrite input columns of the same name. ``text`` is dropped to avoid shuffling it.
    """
    return _build_mix_plan(
        docs, F.struct("*").dropFields("text"), weights, max_copies, share, seed, salts
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    share: float = 1.0,
    seed: int = 0,
    salts: int = 64,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to its copy count from :func:`plan_mix`."""
    plan = _build_mix_plan(
        docs,
        F.struct(F.struct("*").alias("row")),
        weights,
        max_copies,
        share,
        seed,
        salts,
    )
    return unpack_rows(
        plan.select("row", F.explode(F.array_repeat(F.lit(True), "copies")))
    )


def _build_mix_plan(
    docs: DataFrame,
    payload: Column,
    weights: DataFrame,
    max_copies: int,
    share: float,
    seed: int,
    salts: int,
) -> DataFrame:
    if not 0 < max_copies < 10_000 or share < 0:
        raise ValueError(
            "max_copies must lie between 1 and 9999, and share must not be negative"
        )
    salted_docs = docs.select(
        payload.alias("row"),
        *key_columns(),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(salts)).alias("salt"),
    )
    strata = checkpoint_table(
        salted_docs.groupBy(STRATUM).agg(F.count("*").alias("documents"))
    )
    targets = _compute_source_targets(strata, weights, max_copies, share)
    strata_with_targets = join_lookup(
        _with_stratum_offsets(strata), targets, ["source"], match_nulls=True
    )

    stratum_window = Window.partitionBy(STRATUM).orderBy(
        F.xxhash64("id", F.lit(seed)), *DOCUMENT_KEY
    )
    ranked = join_lookup(
        salted_docs, checkpoint_table(strata_with_targets), STRATUM, match_nulls=True
    )
    ranked = ranked.withColumn(
        "rank", F.col("before") + F.row_number().over(stratum_window)
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        EXPECTATION_TYPE
    )
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**30)) / 2**30).cast(
        EXPECTATION_TYPE
    )

    def cumulative_copies(rank: Column) -> Column:
        return F.floor(offset + rank.cast(RANK_TYPE) * expected_copies).cast("long")

    copies = cumulative_copies(F.col("rank")) - cumulative_copies(F.col("rank") - 1)
    plan_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(ranked, **plan_columns, copies=copies.cast("int"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by name with nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = checkpoint_table(sources.withColumn("part", F.spark_partition_id()))
    sizes = dict(sources.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    start_index = F.lit([offset % len(weights) for offset in partition_offsets])[
        F.col("part")
    ]
    index = (
        start_index + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    return sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[index % len(weights)].alias(
            "weight"
        ),
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, max_copies: int, share: float
) -> DataFrame:
    """Compute targets by water-filling: increase words per unit weight until uncapped sources absorb the excess."""
    sizes = strata.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = checkpoint_table(
        join_lookup(sizes, positive_weights, ["source"], match_nulls=True).fillna(
            0.0, "weight"
        )
    )
    capacity = F.col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * scale
        capped_words_col = F.when(is_capped, capacity).otherwise(0)
        uncapped_weight_col = F.when(~is_capped, F.col("weight"))
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, ("source_size", capped_words_col, uncapped_weight_col))
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _with_stratum_offsets(strata: DataFrame) -> DataFrame:
    """Add ``before``, the number of documents in preceding strata of the same source."""

    def count_preceding(partition_by: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("documents").over(window) - F.col("documents")

    bucket_key = ["source", "size_class"]
    bucketed = strata.withColumn(
        "size_class", F.floor(F.log2(F.col("size") + 1) * SIZE_BUCKETS_PER_DOUBLING)
    )
    buckets = bucketed.groupBy(bucket_key).agg(F.sum("documents").alias("documents"))
    buckets = buckets.select(
        *bucket_key, count_preceding(["source"], "size_class").alias("before_class")
    )
    joined = join_lookup(bucketed, buckets, bucket_key, match_nulls=True)
    return joined.select(
        *STRATUM,
        (F.col("before_class") + count_preceding(bucket_key, "size", "salt")).alias(
            "before"
        ),
    )
