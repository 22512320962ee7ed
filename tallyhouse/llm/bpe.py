"""Byte-pair encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Words repeat often in a corpus, so BPE merges run once per distinct word and the ids are joined back by position.
Word frequencies are heavily skewed, so the most common words use a map-side join against a size-bounded broadcast,
and only occurrences of the remaining words are shuffled. The broadcast is keyed by hash, so it excludes any word
whose hash collides with that of another word in the corpus.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_offsets, list_sizes, to_list_array
from tallyhouse.llm.checkpoints import checkpoint_table, checkpointed_briefly
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    most_common_words,
    key_columns,
    select_key_and_text,
    pack_rows,
    sanitize_text,
    unpack_rows,
    word_counts,
)
from tallyhouse.llm.words import split_words, text_udf

COMMON_WORD_BYTES = 32
WORDS_SLICE_BYTES = 1 << 16
RARE_WORD_SLOT = -1
# Passing a row to Python costs more than a token lookup, so the decoding join batches several tokens per row.
TOKENS_PER_ROW = 8
SPACING_PROBE = ["One", "word's", "ids,", "2", "Ünits."]


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load tokenizer file ``name`` from ``directory`` (default ``$TOKENIZER_DIR``), disabling truncation and padding.

    The tokenizer must discard whitespace and have no decoder. A vocabulary whose pieces span or encode spaces cannot
    be applied word by word and raises ``ValueError``. Only the calling process reads the file.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [" \n".join(SPACING_PROBE), *SPACING_PROBE], add_special_tokens=False
    )
    if tokenizer.decoder is not None or text_encoding.ids != [
        token for encoding in word_encodings for token in encoding.ids
    ]:
        raise ValueError(
            f"{name} does not encode words independently of the white space between them"
        )
    return tokenizer


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its occurrence count (``uses``) and token ``ids``."""

    def encode_words(words: pa.Array) -> pa.Array:
        # A task has one core; the tokenizer would otherwise start a thread for every core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encodings = tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return word_counts(docs).withColumn(
        "ids", text_udf(encode_words, "array<int>", WORDS_SLICE_BYTES)("word")
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, common_words: int = 400_000
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without adding special tokens.

    Up to ``common_words`` words of at most 32 bytes are broadcast; this limit does not affect the result. Null and
    empty texts have no tokens. See :mod:`tallyhouse.llm.documents` for null ids, duplicate rows and other columns.
    """
    with checkpointed_briefly(build_word_table(docs, tokenizer)) as words_df:
        common = most_common_words(
            words_df.where(F.octet_length("word") <= COMMON_WORD_BYTES), common_words
        )
        common, common_hashes = _index_common_words(common, words_df)
        rare_ids_df = _encode_rare_words(docs, words_df, common_hashes)

    slots = text_udf(partial(_compress_word_slots, common=common_hashes), "binary")(
        sanitize_text()
    )
    joined_df = pack_rows(docs, *key_columns(), slots.alias("slots")).join(
        rare_ids_df, DOCUMENT_KEY, "left"
    )
    assemble_udf = text_udf(
        partial(_assemble_token_ids, common_ids=common["ids"].combine_chunks()),
        "array<int>",
    )
    return unpack_rows(joined_df, ids=assemble_udf("slots", "rare_ids"))


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a vocabulary table mapping each ``token`` id to its text ``piece``."""
    vocabulary = tokenizer.get_vocab()
    token_ids = pa.array(vocabulary.values(), pa.int32())
    return checkpoint_table(
        spark.createDataFrame(pa.table({"token": token_ids, "piece": list(vocabulary)}))
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the token pieces joined by spaces.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    The vocabulary is broadcast, which avoids a shuffle and keeps each row's tokens contiguous and in order.
    """
    packed_row = F.struct("*").withField("ids", F.lit(False)).alias("row")
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(TOKENS_PER_ROW)
    )
    chunks_df = encoded_df.select(
        packed_row, "ids", F.explode(chunk_starts).alias("first")
    ).select(
        F.when(F.col("first") == 0, F.col("row")).alias("row"),
        *(
            F.get("ids", F.col("first") + i).alias(f"token_{i}")
            for i in range(TOKENS_PER_ROW)
        ),
    )
    vocab_df = build_vocab_table(encoded_df.sparkSession, tokenizer)
    piece_cols = [f"piece_{n}" for n in range(TOKENS_PER_ROW)]
    for i, piece_col in enumerate(piece_cols):
        chunks_df = chunks_df.join(
            F.broadcast(vocab_df.toDF(f"token_{i}", piece_col)), f"token_{i}", "left"
        )
    chunks_df = chunks_df.select(
        "row",
        F.when(
            F.coalesce(*piece_cols).isNotNull(), F.concat_ws(" ", *piece_cols)
        ).alias("piece"),
    )
    decoded_df = chunks_df.mapInArrow(
        _join_pieces, StructType([chunks_df.schema["row"]]).add("decoded", StringType())
    )
    return unpack_rows(decoded_df, decoded=F.col("decoded")).drop("ids")


def _index_common_words(
    common: pa.Table, words_df: DataFrame
) -> tuple[pa.Table, pd.Index]:
    """Return the ``common`` words that have no hash collision in ``words_df``, and an index of their hashes."""
    hashes = split_words(common["word"].combine_chunks()).hashes()
    slots, unique_hashes = pd.Index(hashes).factorize()

    def lookup_slots(words: pa.Array) -> pa.Array:
        return pa.array(
            unique_hashes.get_indexer(split_words(words).hashes()), pa.int32()
        )

    slots_df = words_df.select(text_udf(lookup_slots, "int")("word").alias("slot"))
    colliding_slots = (
        slots_df.groupBy("slot").count().where(F.col("count") > 1).toArrow()["slot"]
    )
    is_unique = ~np.isin(slots, colliding_slots.to_numpy())
    return common.filter(is_unique), pd.Index(hashes[is_unique])


def _encode_rare_words(
    docs: DataFrame, words_df: DataFrame, common: pd.Index
) -> DataFrame:
    """Return each document's token ids for words not in ``common``, ordered by position."""
    rare_words = text_udf(partial(_extract_rare_words, common=common), "array<string>")(
        "text"
    )
    occurrences_df = select_key_and_text(docs).select(
        *DOCUMENT_KEY, F.posexplode(rare_words).alias("position", "word")
    )
    encoded_df = occurrences_df.join(words_df, "word").select(
        *DOCUMENT_KEY, F.struct("position", "ids").alias("use")
    )
    with checkpointed_briefly(encoded_df) as checkpointed_df:
        return checkpoint_table(
            checkpointed_df.groupBy(DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set("use"))["ids"].alias("rare_ids")
            )
        )


def _extract_rare_words(texts: pa.Array, common: pd.Index) -> pa.Array:
    words = split_words(texts)
    rare_indices = np.flatnonzero(common.get_indexer(words.hashes()) == RARE_WORD_SLOT)
    return to_list_array(
        words.texts(rare_indices),
        np.diff(np.searchsorted(rare_indices, sizes_to_offsets(words.counts))),
    )


def _compress_word_slots(texts: pa.Array, common: pd.Index) -> pa.Array:
    """Encode each text as compressed indices into ``common``, cutting the join payload to a third of the text size."""
    words = split_words(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    slots = common.get_indexer(words.hashes()).astype(np.int32)
    return pa.array(
        map(compress, np.split(slots, sizes_to_offsets(words.counts)[1:-1])),
        pa.binary(),
    )


def _assemble_token_ids(
    packed_slots: pa.Array, rare_ids: pa.Array, common_ids: pa.Array
) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    slots_per_text = [
        np.frombuffer(decompress(part), np.int32) for part in packed_slots.to_pylist()
    ]
    slots = np.concatenate(slots_per_text)
    rare_word_ids = rare_ids.flatten().cast(common_ids.type)
    slots[slots == RARE_WORD_SLOT] = len(common_ids) + np.arange(len(rare_word_ids))
    ids_per_word = pa.concat_arrays([common_ids, rare_word_ids]).take(slots)
    word_offsets = sizes_to_offsets(np.array([len(part) for part in slots_per_text]))
    return to_list_array(
        ids_per_word.flatten(),
        np.diff(sizes_to_offsets(list_sizes(ids_per_word))[word_offsets]),
    )


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's pieces. A non-null ``row`` starts a new document, which may span batches."""

    def concat_pieces(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows, pieces = pa.concat_batches(parts).columns
        starts = np.flatnonzero(rows.is_valid())
        counts = np.add.reduceat(np.asarray(pieces.is_valid()), starts, dtype=np.int64)
        decoded = pc.binary_join(
            to_list_array(pieces.drop_null(), counts), pa.scalar(" ", pieces.type)
        )
        return pa.record_batch({"row": rows.take(starts), "decoded": decoded})

    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["row"].is_valid())
        if len(starts) and (pending or starts[-1] > 0):
            yield concat_pieces([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield concat_pieces(pending)
