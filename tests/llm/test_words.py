"""Tests for the vectorised word kernels against plain Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.checkpoints import SHUFFLE_CLEANUP_CONF, checkpoint_table
from tallyhouse.llm.words import split_words, text_udf
from tallyhouse.sinks.folders import get_shared_folder
from tests.builders import values
from tests.llm.corpora import documents, words


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é😀 \t\n\x0b\x1c\xa0", max_size=60), min_size=1, max_size=6)
)
def test_split_matches_python_and_hashes_uniquely_identify_words(texts):
    tokenized = split_words(pa.array(["skipped", *texts])[1:])
    actual_words = [
        bytes(tokenized.data[start:end]).decode()
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    assert actual_words == [word for text in texts for word in words(text)]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(actual_words, hashes, strict=True)))
        == len(set(actual_words))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_block_order():
    long_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 5000,
        "a" * 4999 + "b",
        "a" * 5001,
    ]
    assert len(set(split_words(pa.array(long_words)).hashes())) == len(long_words)


def test_kernels_receive_whole_texts_in_small_slices(spark):
    slice_row_count_udf = text_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "long", slice_bytes=100
    )
    assert (
        values(
            documents(*["x" * 150] * 4)
            .coalesce(1)
            .select(slice_row_count_udf("text").alias("n")),
            "n",
        )
        == [1] * 4
    )


def test_checkpoint_writes_to_shared_folder_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    files = checkpoint_table(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_setting
