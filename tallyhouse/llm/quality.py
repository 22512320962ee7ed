"""A byte-level quality classifier that needs no tokenizer and works with any language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.convnet import CHUNK_BYTES, Network, cut_chunks, train
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.training import sample_labelled_documents
from tallyhouse.llm.words import text_udf


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    max_chunks: int = 24,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train the classifier on documents labelled 1 (good) or 0 in the ``label_col`` column of ``labels``.

    Training runs in the calling process on a sample of at most ``max_examples`` documents, each represented by at
    most ``max_chunks`` evenly spaced chunks (under 37 MB in total with the defaults). Training is deterministic.
    If there are no valid labels, the network scores every document 0.5.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        doc_chunks = map(cut_chunks, texts.cast(pa.binary()).to_pylist())
        sampled = (
            chunks[
                np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks), dtype=int)
            ]
            for chunks in doc_chunks
        )
        return pa.array([chunks.tobytes() for chunks in sampled], pa.binary())

    examples = sample_labelled_documents(docs, labels, label_col, max_examples).select(
        "doc_id",
        F.struct(
            text_udf(sample_chunks, "binary")("text").alias("chunks"),
            F.octet_length("text").alias("length"),
            "label",
        ).alias("example"),
    )
    sample = sorted(
        examples.groupBy("doc_id")
        .agg(F.min("example").alias("example"))
        .select("example.*")
        .collect()
    )
    doc_chunks = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    lengths = np.array([row.length for row in sample])
    targets = np.array([row.label for row in sample])
    return train(doc_chunks, lengths, targets, steps, seed)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, computed from its full text without a shuffle.

    A null or empty text is scored as one chunk of padding. Identical texts get identical scores, an empty table stays
    empty, and an existing ``score`` column is overwritten.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(texts.cast(pa.binary()).to_pylist()).round(9)
        )

    return docs.withColumn("score", text_udf(score, "double")(sanitize_text()))
