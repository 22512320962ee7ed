"""Compact reports that run the operators on a directory's ``documents``, ``labels`` and ``embeddings`` tables.

Texts, tokens and spans are reported as counts and SHA-256 digests, so that two runs are easy to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.credentials import FORMAT_RULES, rank_words, scan_secrets
from tallyhouse.llm.documents import sanitize_text, extract_words
from tallyhouse.llm.graph_search import search_graph
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tallyhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyhouse.llm.neighbour_graph import build_graph
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.substrings import remove_repeated_spans
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhouse.llm.training import in_fold
from tallyhouse.sources.tables import read_table

QUALITY_FOLD = (3, 1)
QUALITY_THRESHOLD = 0.5
TOXICITY_FOLD = (4, 2)
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. The ``held_out`` third is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_FOLD)
    network = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_quality(docs, network), held_out, QUALITY_THRESHOLD
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and digest after removing 20-word spans that occur earlier in the corpus."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=20
    )
    remaining_text = F.array_join(extract_words(sanitize_text()), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, excluding the embedding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights 1, 2, 3, 1, ... and at most three copies."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=3)
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = bpe.load_tokenizer(TOKENIZER_FILE)
    # to_json serializes the ids without allocating a string for each one.
    serialized_ids = F.replace(
        F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, with counts and a digest of those matched by format rules."""
    docs = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in FORMAT_RULES]

    def filter_secrets(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs, rank_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_cost").alias("least_guess_cost"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Training ignores the labels of the ``held_out`` quarter."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scored,
        in_fold(*TOXICITY_FOLD),
        TOXICITY_THRESHOLD,
        F.size("passages").alias("n_passages"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), max_edits=1
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def sql_definition(name: str) -> str:
    """Return the DuckDB query equivalent to the report ``name``. Only reports expressible in SQL have one."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
