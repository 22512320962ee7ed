"""Tests that BPE encoding via the word table matches tokenizing the full text directly."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import decode, encode, load_tokenizer, build_word_table
from tallyhouse.llm.queries import TOKENIZER_FILE, token_round_trip
from tallyhouse.llm.words import split_words
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
)

# Synthetic word-splitting edge cases: special tokens, combining marks, unusual whitespace, context-sensitive casing.
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "it's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "e",
        "́",
        "ß",
        "2024",
        "日本語",
    ],
    *[
        "😀",
        "...",
        "x" * 40,
        " ",
        " ",
        " ",
        "\n",
        "\t\r",
        "\x0b",
        "\xa0",
        " ",
        "\x1c",
        "\x85",
        "\0",
    ],
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(TOKENIZER_FILE)


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_token_ids_are_independent_of_broadcast_word_count(
    spark, tokenizer, common_words
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(200)]
    encoded_df = encode(documents(*texts).repartition(3), tokenizer, common_words)
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, encode_without_special_tokens(tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("common_words", [1, 10])
def test_encode_handles_word_hash_collisions(spark, tokenizer, common_words):
    # The second word is crafted to have the same hash as the first.
    word = "responsibilities"
    colliding_word = "issfsbgcjHVQ5omc"
    assert len(set(split_words(pa.array([word, colliding_word])).hashes())) == 1
    text = f"{word} {colliding_word} and {word}"
    assert values(encode(documents(text), tokenizer, common_words), "ids") == [
        encode_without_special_tokens(tokenizer, text)
    ]


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    word_table_df = build_word_table(documents("to be or\nnot to be", "to"), tokenizer)
    assert values(word_table_df, "word", "uses") == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 3),
    ]


def test_decoding_keeps_special_tokens_and_skips_unknown_ids(spark, tokenizer):
    token_ids_df = make_df(
        "n int, ids array<int>",
        (1, [49406, 320, None, 10**6, 49407]),
        (2, []),
        (3, None),
        (4, [10**6]),
    )
    assert values(decode(token_ids_df, tokenizer)) == [
        (1, "<|startoftext|> a</w> <|endoftext|>"),
        (2, ""),
        (3, ""),
        (4, ""),
    ]
    assert values(decode(token_ids_df.select("ids").limit(0), tokenizer)) == []


def test_round_trip_handles_edge_case_rows(spark, tokenizer):
    long_text = " ".join(generate_random_words(random.Random(2), 60_000))
    rows = [
        (None, "no id"),
        (1, "other"),
        (1, "twice over"),
        (1, "twice over"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "end"),
    ]
    docs_df = with_conflicting_columns(make_docs_with_ids(*rows)).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(0)}
    )
    decoded_df = decode(encode(docs_df, tokenizer, common_words=50), tokenizer)
    expected = [
        (
            doc_id,
            tokenizer.decode(
                encode_without_special_tokens(tokenizer, text),
                skip_special_tokens=False,
            ),
        )
        for doc_id, text in rows
    ]
    assert values(decoded_df, "doc_id", "decoded") == expected
    assert_conflicting_columns_preserved(decoded_df)
    assert decode(encode(documents(), tokenizer), tokenizer).collect() == []


def test_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer("byte_bpe_50k.json")


def test_round_trip_report_matches_tokenizer(spark, medium_data, tokenizer):
    def compute_expected_summary(text):
        token_ids = encode_without_special_tokens(tokenizer, text)
        texts = (
            " ".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        return len(token_ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in texts
        )

    docs = values(read_table(spark, medium_data, "documents"), "doc_id", "text")
    assert values(token_round_trip(spark, medium_data)) == [
        (doc_id, *compute_expected_summary(text)) for doc_id, text in docs
    ]
