"""Build a tokenized training mix from raw documents: toxicity filter, line dedup, near dedup, source mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import unpack_rows
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import (
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.tables import read_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``. Drop documents that lose every line."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_lines(packed_df).filter(
        (F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0)
    )
    return unpack_rows(
        deduped_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity) and all wordless texts."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights. Copies keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and SHA-256 of the decoded text. Null texts have no tokens."""
    tokenizer = bpe.load_tokenizer(TOKENIZER_FILE)
    encoded_df = bpe.encode(docs, tokenizer).select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("ids").alias("token_ids"),
        "ids",
    )
    return (
        bpe.decode(encoded_df, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("source_mix", mixed_by_source),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored under ``spark.checkpoint.dir`` and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
