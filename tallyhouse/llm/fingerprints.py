"""Document fingerprints based on closed syncmers (Edgar, 2021), implemented as native column expressions.

A k-mer is a sequence of ``k`` consecutive tokens. It is a closed syncmer if its first or last s-mer has the smallest
hash of all its s-mers. This depends only on the k-mer, so a passage gets the same anchors regardless of document or
position. About ``2 / (k - s + 1)`` of all k-mers are anchors, and every shared passage of ``2k - s - 1`` tokens
contains at least one.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WORD_PATTERN

# Character-level tokens, for scripts without word separators and for very short texts.
CHARACTER_PATTERN = r"(?s)."


def closed_syncmers(
    text: Column | str, k: int = 8, s: int = 2, token_pattern: str = WORD_PATTERN
) -> Column:
    """Return a text's anchors in order, each with its zero-based token ``position`` and the ``hash`` of its k-mer.

    ``token_pattern`` is a regex matching one token. A text too short to contain a syncmer gets a single anchor for
    the whole text. A text that is null or has no tokens gets no anchors.
    """
    if not 0 < s < k:
        raise ValueError(f"s must lie between 0 and k, not k={k} and s={s}")

    def make_anchor(position: Column, *content: Column) -> Column:
        return F.struct(position.alias("position"), F.hash(*content).alias("hash"))

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_min_at(start: Column, edge_offset: int) -> Column:
            other_offsets = (
                offset for offset in range(k - s + 1) if offset != edge_offset
            )
            return reduce(
                and_,
                (
                    smer_hashes[start + edge_offset] <= smer_hashes[start + offset]
                    for offset in other_offsets
                ),
            )

        starts = F.filter(
            _window_starts(smer_hashes, k - s + 1),
            lambda start: is_min_at(start, 0) | is_min_at(start, k - s),
        )
        return F.transform(
            starts,
            lambda start: make_anchor(
                start, *_window_items(smer_hashes, start, k - s + 1)
            ),
        )

    def extract_anchors(tokens: Column) -> Column:
        smer_hashes = F.transform(
            _window_starts(tokens, s),
            lambda start: F.xxhash64(*_window_items(tokens, start, s)),
        )
        fallback = F.array_repeat(
            make_anchor(F.lit(0), tokens), F.least(F.size(tokens), F.lit(1))
        )
        return _bind_once(
            _bind_once(smer_hashes, select_syncmers),
            lambda syncmers: F.when(F.size(syncmers) > 0, syncmers).otherwise(fallback),
        )

    return _bind_once(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0),
        extract_anchors,
    )


def fingerprint_text(anchors: Column | str) -> Column:
    """Concatenate the anchor hashes in order, as eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(anchors, _hex_digits), ""))


def with_fingerprints(
    docs: DataFrame, k: int = 8, s: int = 2, token_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add the ``anchors`` and ``fingerprint`` string of each full text, without a shuffle.

    Identical texts have identical fingerprints, and null or empty texts have an empty one. Tied s-mers all count as
    the minimum. Empty input produces empty output, and existing columns with the result names are replaced.
    """
    anchored_df = docs.withColumn(
        "anchors", closed_syncmers("text", k, s, token_pattern)
    )
    return anchored_df.withColumn("fingerprint", fingerprint_text("anchors"))


def likeness(anchors: Column, others: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' k-mers from their anchors. Return 1 if neither has anchors."""
    intersection_size = F.size(F.array_intersect(anchors["hash"], others["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(anchors["hash"], others["hash"]))
        ),
        F.lit(1.0),
    )


def matching_positions(anchors: Column, others: Column) -> Column:
    """Return each shared anchor's ``position`` in the first text and ``other_position`` in the second, sorted.

    A moved passage appears as consecutive matches with a constant offset between the two positions. A repeated anchor
    is matched once, pairing its last occurrence in the first text with its first occurrence in the second.
    """

    def tag_side(side: int, side_anchors: Column) -> Column:
        return F.transform(
            side_anchors,
            lambda a: F.struct(
                a.hash.alias("hash"), F.lit(side).alias("side"), a.alias("anchor")
            ),
        )

    def find_matches(merged: Column) -> Column:
        def is_match(index: Column) -> Column:
            return (merged[index].hash == merged[index + 1].hash) & (
                merged[index].side < merged[index + 1].side
            )

        def get_positions(index: Column) -> Column:
            first, second = (
                entry.anchor.position for entry in _window_items(merged, index, 2)
            )
            return F.struct(first.alias("position"), second.alias("other_position"))

        return F.sort_array(
            F.transform(F.filter(_window_starts(merged, 2), is_match), get_positions)
        )

    return _bind_once(
        F.sort_array(F.concat(tag_side(0, anchors), tag_side(1, others))), find_matches
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _window_starts(items: Column, length: int) -> Column:
    return F.when(
        F.size(items) >= length, F.sequence(F.lit(0), F.size(items) - length)
    ).otherwise(F.array())


def _window_items(items: Column, start: Column, length: int) -> list[Column]:
    return [items[start + offset] for offset in range(length)]


def _hex_digits(anchor: Column) -> Column:
    return F.lpad(F.hex(anchor.hash.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")
