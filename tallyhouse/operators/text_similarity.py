"""Score free text against category names using an inverted index. No text model is required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum score boost for also matching a category's ancestors.
CONTEXT_WEIGHT = 0.1
# Controls how much more a repeated term scores than a single occurrence, like BM25's k1.
TERM_FREQUENCY_SATURATION = 0.2


def score_categories(
    texts: DataFrame, keys: Sequence[str], categories: DataFrame
) -> DataFrame:
    """Compute a positive ``score`` for every ``text`` and category (``node``, ``name``, ``context``) sharing a term.

    Terms are lowercase unigrams and bigrams. The score is the fraction of the category name that the text
    covers, with rare terms weighted higher, so long texts are not penalized and a full name match outranks
    any partial match. Sums use decimals and are rounded, so equal coverage ties exactly.
    """
    fields = F.inline(
        F.array(
            F.struct(F.col("name").alias("text"), F.lit(1.0).alias("part_weight")),
            F.struct(
                F.col("context").alias("text"),
                F.lit(CONTEXT_WEIGHT).alias("part_weight"),
            ),
        )
    )
    postings = _extract_terms(
        categories.select("node", fields), ["node", "part_weight"]
    ).distinct()
    idf = postings.groupBy("term").agg(
        (1 / F.sqrt(F.count("*"))).cast("decimal(10,9)").alias("rarity")
    )
    normalized_idf = F.col("rarity") / F.sum("rarity").over(
        Window.partitionBy("node", "part_weight")
    )
    index = postings.join(idf, "term").select(
        "term", "node", (normalized_idf * F.col("part_weight")).alias("weight")
    )

    term_counts = _extract_terms(texts, keys).groupBy(*keys, "term").count()
    term_score = (
        F.col("weight") * F.col("count") / (F.col("count") + TERM_FREQUENCY_SATURATION)
    )
    return (
        join_lookup(term_counts, index, ["term"], "inner")
        .groupBy(*keys, "node")
        .agg(
            F.round(F.sum(term_score.cast("decimal(15,14)")), 9)
            .cast("double")
            .alias("score")
        )
    )


def _extract_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    tokenized = df.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")
    )
    return tokenized.select(
        *keys, F.explode(F.concat("words", _bigrams(F.col("words")))).alias("term")
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.greatest(F.size(words), F.lit(0)))
    return F.array_compact(
        F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )
