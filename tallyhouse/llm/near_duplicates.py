"""Cluster near-duplicate documents using similarity sketches, LSH banding and verification on full shingle sets.

A single LSH bucket can hold a third of the corpus, so all-pairs comparison is avoided. Documents with identical shingle
sets are represented by the first of them, and each bucket member is compared with the bucket's first member. This
resolves buckets whose members fall into one connected component. Remaining matches between components are found
exactly by prefix filtering (Xiao et al., 2008), which prunes documents with too many unshared shingles.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import records, to_list_array
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    MAX_ID,
    select_key_and_text,
    unpack_rows,
    join_findings,
)
from tallyhouse.llm.sketches import band_keys, shingle_sets, similarity_sketches
from tallyhouse.llm.words import text_udf
from tallyhouse.operators.joins import join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of the shingle sets for two documents to match.
        band_rows: Sketch values per band. Higher values give fewer false positives but require more bands.
        miss_rate: Probability that a pair exactly at the threshold shares no band; it drops sharply above that.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The number of bands needed to stay within ``miss_rate``."""
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the given overlap and set sizes meet the Jaccard threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap.cast("long") * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (true for its first document).

    Text shorter than a shingle counts as one shingle. Null texts and texts without words never match. Duplicate rows
    count as one document and share ``kept``. A cluster with only null ids has a null ``component_id``. See
    :mod:`tallyhouse.llm.documents` for the handling of ties and other columns.
    """
    return unpack_rows(
        join_findings(docs, _cluster_documents(docs, similarity)),
        n_shingles=F.col("size"),
        component_id=F.nullif(F.col("component.id"), F.lit(MAX_ID)),
        kept=F.col("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one unchanged row for the first document in each cluster from :func:`group_near_duplicates`."""
    representatives = join_findings(docs, _cluster_documents(docs, similarity)).filter(
        "kept"
    )
    row_number = F.row_number().over(Window.partitionBy(DOCUMENT_KEY).orderBy("id"))
    return unpack_rows(
        representatives.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_key_and_text(docs).select(
        F.struct(*DOCUMENT_KEY).alias("node"), "text"
    )
    signatures = checkpoint_table(
        texts.select("node", _shingle_signature(similarity).alias("profile")).select(
            "node", "profile.*"
        )
    )
    digest_groups = signatures.filter(F.col("size") > 0).groupBy("digest")
    representatives = checkpoint_table(
        digest_groups.agg(F.min("node").alias("node"), F.first("keys").alias("keys"))
    )
    buckets = checkpoint_table(_find_colliding_buckets(representatives))
    candidates = texts.join(
        buckets.select("node").distinct(), "node", "left_semi"
    ).dropDuplicates(["node"])
    doc_shingles = checkpoint_table(
        candidates.select("node", _shingles(similarity).alias("shingles"))
    )

    initial_pairs = buckets.filter(F.col("node") != F.col("first")).select(
        "node", F.col("first").alias("other")
    )
    components = connected_components(
        _verify_pairs(initial_pairs, doc_shingles, similarity)
    )
    remaining_pairs = _remaining_pairs(
        checkpoint_table(_find_unresolved_documents(buckets, components)),
        doc_shingles,
        similarity,
    )
    components = connected_components(
        _verify_pairs(remaining_pairs, doc_shingles, similarity).union(components)
    )

    components_by_digest = _with_component(representatives, components).select(
        "digest", "component"
    )
    clustered = join_lookup(
        signatures.select("node", "size", "digest").distinct(),
        components_by_digest,
        ["digest"],
    )
    component = F.coalesce("component", "node")
    return clustered.select(
        "node.*",
        "size",
        component.alias("component"),
        (component == F.col("node")).alias("kept"),
    )


def _shingle_signature(similarity: SimilarityConfig) -> Column:
    """Compute the size, digest and LSH band keys of each text's shingle set."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(texts, similarity.shingle_words)
        keys = band_keys(
            similarity_sketches(doc_shingles, similarity.bands * similarity.band_rows),
            similarity.bands,
        )
        return records(
            size=np.array([len(shingles) for shingles in doc_shingles]),
            digest=pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in doc_shingles
                ]
            ),
            keys=to_list_array(
                keys.ravel(), np.full(len(doc_shingles), similarity.bands)
            ),
        )

    return text_udf(
        compute_signatures,
        "struct<size: long, digest: binary, keys: array<long>>",
        slice_bytes=1 << 21,
    )("text")


def _shingles(similarity: SimilarityConfig) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(texts, similarity.shingle_words)
        return to_list_array(
            np.concatenate(doc_shingles).view(np.int64),
            np.array([len(shingles) for shingles in doc_shingles]),
        )

    return text_udf(compute_shingles, "array<long>")("text")


def _find_colliding_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, each with the bucket's minimum node as ``first``."""
    members = representatives.select("node", F.explode("keys").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("members")
    )
    return join_lookup(
        members,
        bucket_stats.filter(F.col("members") > 1).drop("members"),
        ["bucket"],
        "inner",
    )


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    joined = (
        pairs.distinct()
        .join(doc_shingles, "node")
        .join(doc_shingles.toDF("other", "other_shingles"), "other")
    )
    sizes = (F.size(name).cast("long") for name in ("shingles", "other_shingles"))
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return joined.filter(similarity.is_reached(overlap, *sizes)).select("node", "other")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_documents(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return documents that have not yet been compared with a member of their bucket from another component."""
    members = _with_component(
        buckets.filter(F.col("node") != F.col("first")), components
    )
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_divided")
    )
    unresolved = join_lookup(
        members, bucket_flags.filter("is_divided"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "component").distinct()


def _remaining_pairs(
    unresolved: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of unresolved documents from different components that could still meet the threshold.

    Each shingle's largest component is on only one side of the self-join, so its members are never joined together.
    """
    prefixes = checkpoint_table(
        _prefix_filter_shingles(
            doc_shingles.join(unresolved, "node", "left_semi"), similarity
        ).join(unresolved, "node")
    )
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.count("*").alias("groups"),
    )
    candidates = join_lookup(
        prefixes, shingle_stats.filter(F.col("groups") > 1), ["shingle"], "inner"
    )
    candidates = checkpoint_table(
        candidates.filter(
            similarity.is_reached(F.col("rest"), F.col("size"), F.col("least_size"))
        )
    )

    aliases = {
        "node": "other",
        "component": "other_component",
        "size": "other_size",
        "rest": "other_rest",
    }
    other_candidates = candidates.select(
        "shingle", *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    pairs = candidates.filter(F.col("component") != F.col("largest")).join(
        other_candidates, "shingle"
    )
    is_canonical_order = (F.col("other_component") == F.col("largest")) | (
        F.col("other_component") < F.col("component")
    )
    can_meet_threshold = similarity.is_reached(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )
    return pairs.filter(is_canonical_order & can_meet_threshold).select("node", "other")


def _prefix_filter_shingles(
    doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix of rarest shingles, with the length of the suffix starting at each one as ``rest``.

    The overlap of two sets is at most ``rest`` at their rarest shared shingle, so matching sets share a prefix shingle.
    """
    postings = doc_shingles.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared = join_lookup(
        postings,
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node.id", "node.version").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = shared.select(
        "node", "size", "shingle", F.row_number().over(frequency_window).alias("rest")
    )
    return ranked.filter(
        similarity.is_reached(F.col("rest"), F.col("size"), F.col("rest"))
    )
