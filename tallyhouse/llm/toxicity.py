"""Toxic passage detection using the maximal-scoring segments of per-token log-odds.

Each token is scored by its log-odds of appearing in toxic versus clean documents, smoothed by a Dirichlet prior. Tokens
without significant evidence share a slightly negative background score. In a clean text of n tokens, the top segment
score then follows a Gumbel distribution: about ``rate * n * exp(-S)`` segments reach score S. This gives each passage
a length-adjusted p-value, and the significant passages are combined into a document-level probability.
"""

import math
import string
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    records,
    to_list_array,
)
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import pack_rows, sanitize_text, unpack_rows
from tallyhouse.llm.segments import (
    gumbel_p_value,
    joint_neg_log_p_value,
    maximal_segments,
)
from tallyhouse.llm.sketches import band_keys, shingle_sets, similarity_sketches
from tallyhouse.llm.training import sample_labelled_documents
from tallyhouse.llm.words import split_words, text_udf
from tallyhouse.operators.joins import join_lookup

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# Token prefixes of these lengths are also used as features, so that unseen forms of a toxic stem still match.
STEM_BYTES = (4, 6)
NEAR_DUPLICATE_KEYS = 7
LOOKUP_BITS = 20
PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
FINDINGS_SCHEMA = """struct<tokens: long, segments: long, surprise: double,
    passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"""


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Model parameters fitted by :func:`fit_toxicity`. The default model has no toxic features.

    Attributes:
        features: Sorted hashes of the toxic words and stems.
        log_odds: Score of each feature.
        background: Score of all other tokens.
        rate: Rate constant of the Gumbel distribution.
        significance: Maximum p-value for a segment to be reported as a passage.
        intercept: Logit of a document with no passages.
        slope: Logistic coefficient of ``log1p(surprise)``, where ``surprise`` is the joint negative log p-value.
    """

    features: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    log_odds: np.ndarray = field(default_factory=lambda: np.empty(0))
    background: float = -1.0
    rate: float = 1.0
    significance: float = 0.2
    intercept: float = -5.0
    slope: float = 0.0

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, maximal segment count, passages and their joint negative log p-value."""
        features, token_counts = _token_features(texts)
        scores = self._scores(features).max(axis=0)
        token_offsets = sizes_to_offsets(token_counts)
        hit_indices = np.flatnonzero(scores > 0)
        hit_offsets = np.searchsorted(hit_indices, token_offsets)
        segment_counts = np.zeros(len(texts), np.int64)
        neg_log_p = np.zeros(len(texts))
        passages = [[]] * len(texts)
        for i in np.flatnonzero(np.diff(hit_offsets)):
            text_hits = hit_indices[hit_offsets[i] : hit_offsets[i + 1]]
            scored_hits = zip(
                (text_hits - token_offsets[i]).tolist(),
                scores[text_hits].tolist(),
                strict=True,
            )
            segments = maximal_segments(scored_hits, self.background)
            gumbel_loc = math.log(self.rate * token_counts[i])
            candidates = [
                (start, end, score, gumbel_p_value(score - gumbel_loc))
                for start, end, score in segments
            ]
            passages[i] = [
                passage for passage in candidates if passage[3] <= self.significance
            ]
            segment_counts[i] = len(segments)
            neg_log_p[i] = joint_neg_log_p_value(
                [passage[2] - gumbel_loc for passage in passages[i]]
            )
        return records(
            tokens=token_counts,
            segments=segment_counts,
            surprise=neg_log_p,
            passages=pa.array(passages, pa.list_(PASSAGE_TYPE)),
        )

    def _scores(self, features: np.ndarray) -> np.ndarray:
        """Look up feature scores. A bitmap of the low hash bits filters out most misses before the binary search."""
        bit_mask = (1 << LOOKUP_BITS) - 1
        bitmap = np.zeros(bit_mask + 1, bool)
        bitmap[self.features & bit_mask] = True
        scores = np.full(features.shape, self.background)
        is_candidate = bitmap[features & bit_mask]
        idx = np.searchsorted(self.features, features[is_candidate]).clip(
            max=len(self.features) - 1
        )
        scores[is_candidate] = np.where(
            self.features[idx] == features[is_candidate],
            self.log_odds[idx],
            self.background,
        )
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    prior_count: float = 5.0,
    min_log_odds: float = 2.0,
    significance: float = 0.2,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 1 (toxic) or 0 (clean) in ``labels[label_col]``.

    The Dirichlet prior adds a neutral pseudocount of ``prior_count`` to every token. A token is toxic if its log-odds
    reach ``min_log_odds`` and are significant after correcting for the number of tokens tested. Near-duplicates count
    as one example. If either class is missing, the model has no toxic features and scores everything near 0.
    """
    sample = checkpoint_table(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    )
    model = _fit_token_log_odds(
        checkpoint_table(_feature_counts(sample)), prior_count, min_log_odds
    )
    if not len(model.features):
        return model

    clean_findings = sample.filter(F.col("label") == 0).select(
        _compute_findings(model).alias("found")
    )
    num_segments, num_tokens = clean_findings.agg(
        F.sum("found.segments"), F.sum("found.tokens")
    ).first()
    # The theoretical rate assumes independent tokens. Use the empirical rate if bursty clean texts make it higher.
    rate = max(
        -model.background, num_segments / num_tokens * math.exp(model.log_odds.min())
    )
    model = replace(model, rate=rate, significance=significance)

    evidence = F.round(F.log1p(_compute_findings(model)["surprise"]), 2).alias(
        "evidence"
    )
    histogram = np.array(
        sorted(
            sample.select(evidence, "label")
            .groupBy("evidence", "label")
            .count()
            .collect()
        )
    )
    intercept, slope = _fit_logistic(*histogram.T)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, and all of its significant ``passages``.

    Each passage has ``start``, ``end`` (exclusive), ``log_odds`` and ``p_value``. Offsets are zero-based and counted
    in tokens (alphanumeric runs). Null and empty texts have no passages and get the same score as any other such text.
    Rows are scored independently, without a shuffle. Existing ``score`` and ``passages`` columns are overwritten.
    """
    packed_df = pack_rows(docs, _compute_findings(model).alias("found"))
    return unpack_rows(
        packed_df,
        score=_toxicity_probability(model, F.col("found")),
        passages=F.col("found.passages"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(
        _toxicity_probability(model, _compute_findings(model)) < threshold
    )


def _compute_findings(model: ToxicityModel) -> Column:
    return text_udf(model.examine, FINDINGS_SCHEMA)(sanitize_text())


def _toxicity_probability(model: ToxicityModel, findings: Column) -> Column:
    return 1 / (
        1 + F.exp(-model.intercept - model.slope * F.log1p(findings["surprise"]))
    )


def _token_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash matrix (one row for full tokens, one per stem length) and the token count of each text."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_PUNCTUATION_PATTERN, " "
        ),
        PUNCTUATION_TO_SPACE,
    )
    stem_hashes = [words.hashes(length) + np.uint64(length) for length in STEM_BYTES]
    return np.stack([words.hashes(), *stem_hashes]).view(np.int64), words.counts


def _feature_counts(sample: DataFrame) -> DataFrame:
    """Compute weighted ``toxic`` and ``clean`` counts per feature, counting each distinct word once per text."""

    def distinct_word_features(texts: pa.Array) -> pa.Array:
        features, token_counts = _token_features(texts)
        text_idx = sizes_to_parent_indices(token_counts)
        first_idx = np.sort(
            np.unique(features[0] ^ mix64(text_idx).view(np.int64), return_index=True)[
                1
            ]
        )
        return to_list_array(
            features[:, first_idx].T.ravel(),
            len(features) * np.bincount(text_idx[first_idx], minlength=len(texts)),
        )

    weighted_sample = sample.join(
        F.broadcast(_near_duplicate_weights(sample)), "doc_id"
    )
    feature = F.explode(text_udf(distinct_word_features, "array<long>")("text"))
    occurrences = weighted_sample.select("label", "weight", feature.alias("feature"))
    return occurrences.groupBy("feature").agg(
        F.sum(F.col("weight") * F.col("label")).alias("toxic"),
        F.sum(F.col("weight") * (1 - F.col("label"))).alias("clean"),
    )


def _near_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Weight each example by the inverse of its near-duplicate count.

    Without this, every rare word in a heavily duplicated toxic text would look toxic. Weights are integer multiples
    of a power of two, so their sums do not depend on summation order.
    """

    def compute_lsh_keys(texts: pa.Array) -> pa.Array:
        keys = band_keys(
            similarity_sketches(shingle_sets(texts, 3), NEAR_DUPLICATE_KEYS),
            NEAR_DUPLICATE_KEYS,
        )
        return to_list_array(keys.ravel(), np.full(len(texts), NEAR_DUPLICATE_KEYS))

    doc_keys = checkpoint_table(
        sample.select(
            "doc_id",
            F.explode(text_udf(compute_lsh_keys, "array<long>")("text")).alias("key"),
        )
    )
    bucket_sizes = join_lookup(doc_keys, doc_keys.groupBy("key").count(), ["key"])
    return bucket_sizes.groupBy("doc_id").agg(
        (F.ceil(2**16 / F.avg("count")) / 2**16).alias("weight")
    )


def _fit_token_log_odds(
    counts: DataFrame, prior_count: float, min_log_odds: float
) -> ToxicityModel:
    toxic, clean = F.col("toxic"), F.col("clean")
    total_toxic, total_clean, num_features = counts.agg(
        F.sum(toxic), F.sum(clean), F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return ToxicityModel()
    toxic_share = total_toxic / (total_toxic + total_clean)

    def log_likelihood_term(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / expected_share)
        ).otherwise(0)

    log_odds = F.log(toxic / toxic_share + prior_count) - F.log(
        clean / (1 - toxic_share) + prior_count
    )
    is_significant = log_likelihood_term(toxic, toxic_share) + log_likelihood_term(
        clean, 1 - toxic_share
    ) >= math.log(num_features)
    toxic_features = counts.withColumn("log_odds", log_odds).filter(
        (log_odds >= min_log_odds) & is_significant
    )
    table = toxic_features.toArrow().sort_by("feature")
    other_toxic = (
        total_toxic - table["toxic"].to_numpy().sum()
    ) / toxic_share + prior_count
    other_clean = (total_clean - table["clean"].to_numpy().sum()) / (
        1 - toxic_share
    ) + prior_count
    return ToxicityModel(
        table["feature"].to_numpy(),
        table["log_odds"].to_numpy(),
        math.log(other_toxic / other_clean),
    )


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the fit finite when the classes are separable."""
    num_toxic = counts @ labels
    num_clean = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + 0.1 * np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (counts * (predicted - targets)))
    return float(weights[0]), float(weights[1])
