"""Exact and fuzzy line deduplication using a deletion-neighbourhood join.

Two lines within k edits become equal when at most k characters are deleted from each (Bocek, Hunt and Stiller, 2007).
These deletion variants are hashed, lines are joined on the hashes, and each candidate pair's edit distance is verified.

Three optimisations reduce the cost without losing matches. Exact duplicates are represented by their first occurrence.
At least one of a line's k + 1 segments is unchanged by k edits, so lines that share no segment are skipped. Only the
existence of an earlier match matters, so each variant is joined only to the earliest line that produces it.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, to_list_array
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_key_and_text,
    sanitize_text,
    unpack_rows,
    join_findings,
)
from tallyhouse.llm.words import text_udf
from tallyhouse.operators.joins import join_lookup

LINE_KEY = [*DOCUMENT_KEY, "number"]
LENGTH_STEP = 8
VARIANTS_PER_BATCH = 200_000


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 24
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. An edit inserts, deletes or substitutes one character. Lines are ordered by document,
    then line number, and are compared against the original input. Lines shorter than ``min_length`` must match exactly,
    since one edit can change their meaning. Blank lines are preserved and not counted. Each candidate line generates
    about ``length ** max_edits`` variants, so more than two edits is only practical for short lines.

    Null and empty texts are unchanged. Duplicate rows count as one document and are not matched against each other.
    See :mod:`tallyhouse.llm.documents` for the handling of null ids, ties and other columns.
    """
    if not 0 <= max_edits < LENGTH_STEP:
        raise ValueError(
            f"max_edits must lie between 0 and {LENGTH_STEP - 1}, not {max_edits}"
        )
    texts = select_key_and_text(docs)
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).filter(_has_content("line"))
    blocking_keys = F.when(F.col("length") >= min_length, _blocking_keys(max_edits))
    hashed_lines = lines.withColumn("length", F.length("line")).select(
        F.unhex(F.md5("line")).alias("digest"),
        F.struct(*LINE_KEY, blocking_keys.alias("pieces")).alias("line"),
    )
    unique_lines = checkpoint_table(
        hashed_lines.groupBy("digest").agg(F.min("line").alias("line")).select("line.*")
    )
    if max_edits:
        candidates = checkpoint_table(_find_candidate_lines(texts, unique_lines))
        unique_lines = unique_lines.join(
            checkpoint_table(_find_near_duplicate_lines(candidates, max_edits)),
            LINE_KEY,
            "left_anti",
        )
    return _keep_lines(
        docs,
        unique_lines.groupBy(DOCUMENT_KEY).agg(F.collect_list("number").alias("kept")),
    )


def _has_content(line: Column | str) -> Column:
    return F.regexp_like(line, F.lit(WORD_PATTERN))


def _blocking_keys(max_edits: int) -> Column:
    """Hash segments of ``line`` so that any two lines within ``max_edits`` share at least one hash.

    Segment sizes are based on the rounded line length, and similar lengths share one of the two roundings. The first
    segment is a prefix, the last is a suffix, and the inner segments are hashed at every possible shift.
    """

    def hash_segments(length: Column) -> Column:
        size = F.floor(
            F.floor(length / LENGTH_STEP) * LENGTH_STEP / (max_edits + 1)
        ).cast("int")
        shifts = range(-max_edits, max_edits + 1)
        inner = [
            (n, F.substring("line", n * size + shift + 1, size))
            for n in range(1, max_edits)
            for shift in shifts
        ]
        segments = [
            (0, F.left("line", size)),
            *inner,
            (max_edits, F.right("line", size)),
        ]
        return F.array(
            *(F.xxhash64(F.lit(index), segment) for index, segment in segments)
        )

    length = F.col("length")
    all_keys = F.concat(hash_segments(length), hash_segments(length - max_edits))
    return F.array_distinct(
        F.when(length % LENGTH_STEP < max_edits, all_keys).otherwise(
            hash_segments(length)
        )
    )


def _find_candidate_lines(texts: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return the key and text of each distinct line that shares a blocking key with another line."""
    blocking_keys = unique_lines.select(*LINE_KEY, F.explode("pieces").alias("piece"))
    shared_keys = join_lookup(
        blocking_keys,
        blocking_keys.groupBy("piece").count().filter(F.col("count") > 1),
        ["piece"],
        "left_semi",
    )
    line_numbers = shared_keys.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("number").alias("numbers")
    )
    unique_docs = texts.join(line_numbers, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    split_docs = unique_docs.select(
        *DOCUMENT_KEY, "numbers", F.split("text", "\n").alias("lines")
    )
    exploded = split_docs.select(
        *DOCUMENT_KEY, "lines", F.explode("numbers").alias("number")
    )
    return exploded.select(*LINE_KEY, F.col("lines")[F.col("number")].alias("line"))


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of candidate lines that are within ``max_edits`` of an earlier line."""

    def verify_edit_distance(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        return pa.array(
            map(
                partial(within_edits, edits=max_edits),
                lines.to_pylist(),
                earlier_lines.to_pylist(),
            )
        )

    repartitioned = candidates.repartition(
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")), *LINE_KEY
    )
    emit = partial(_emit_variants, max_edits=max_edits)
    variants = checkpoint_table(
        repartitioned.mapInArrow(
            emit, "id long, version long, number int, variant long, gaps array<int>"
        )
    )
    shared_variants = (
        variants.groupBy("variant")
        .count()
        .filter(F.col("count") > 1)
        .hint("shuffle_hash")
    )
    alignments = checkpoint_table(
        _expand_edit_alignments(
            join_lookup(variants, shared_variants, ["variant"], "left_semi"), max_edits
        )
    )

    earliest = alignments.groupBy("reading", "deleted").agg(
        F.min("place").alias("earlier")
    )
    pairs = join_lookup(alignments.drop("deleted"), earliest, ["reading"], "inner")
    pairs = pairs.filter(
        (F.col("earlier") < F.col("place"))
        & (F.col("edits") + F.col("deleted") <= max_edits)
    )
    lines = candidates.select(F.struct(*LINE_KEY).alias("place"), "line")
    earlier_lines = lines.toDF("earlier", "model")
    line_pairs = (
        pairs.select("place", "earlier")
        .distinct()
        .join(lines, "place")
        .join(earlier_lines, "earlier")
    )
    return line_pairs.filter(
        text_udf(verify_edit_distance, "boolean")("line", "model")
    ).select("place.*")


def _expand_edit_alignments(variants: DataFrame, max_edits: int) -> DataFrame:
    """Expand each variant into all alignments that treat each gap as either a substitution or a deletion.

    For two lines with the same alignment key (``reading``), the edit distance is at most the alignment's substitutions
    plus both lines' deletions. Joining on the variant alone is not enough: "ab" and "ba" share a variant but are two
    edits apart, so the earliest line could be a false positive that masks a true match.
    """
    edits = F.size("gaps")

    def build_alignment(substitutions: tuple[int, ...]) -> Column:
        key = F.xxhash64("variant", *(F.get("gaps", gap) for gap in substitutions))
        fields = F.struct(
            key.alias("reading"), (edits - len(substitutions)).alias("deleted")
        )
        return F.when(edits > max(substitutions, default=-1), fields)

    gap_subsets = (
        subset
        for count in range(max_edits + 1)
        for subset in combinations(range(max_edits), count)
    )
    alignments = F.inline(F.array_compact(F.array(*map(build_alignment, gap_subsets))))
    return variants.select(
        F.struct(*LINE_KEY).alias("place"), edits.alias("edits"), alignments
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (hashes, gaps) for the variants of ``line`` with up to ``max_edits`` characters deleted.

    Each variant has one row of gaps, where a gap is the number of remaining characters before a deleted one. The hash
    is a position-weighted sum of characters, so two running sums give all variants with one more deletion.
    """
    char_hashes = mix64(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    weights = mix64(~np.arange(len(char_hashes))) | np.uint64(1)
    yield (char_hashes * weights).sum(keepdims=True), np.empty((1, 0), np.int32)
    stack = [(char_hashes, ())] if max_edits else []
    while stack:
        variant, gaps = stack.pop()
        unshifted = variant[:-1] * weights[: len(variant) - 1]
        shifted = variant[1:] * weights[: len(variant) - 1]
        hashes = np.cumsum(
            np.concatenate([shifted.sum(keepdims=True), unshifted - shifted])
        )
        positions = np.arange(max(gaps, default=0), len(variant), dtype=np.int32)
        yield hashes[positions], np.column_stack(
            [*(np.full_like(positions, gap) for gap in gaps), positions]
        )
        if len(gaps) + 1 < max_edits:
            stack += [
                (np.delete(variant, position), (*gaps, position))
                for position in positions[:-1]
            ]


def within_edits(line: str, other: str, edits: int) -> bool:
    """Check that the edit distance is at most ``edits``. Linear in line length, unlike Spark's ``levenshtein``."""
    if not (line and other and edits):
        return line == other or max(len(line), len(other)) <= edits
    prefix_length = len(os.path.commonprefix([line, other]))
    line = line[prefix_length:]
    other = other[prefix_length:]
    suffix_pairs = ((line[1:], other[1:]), (line[1:], other), (line, other[1:]))
    return any(within_edits(*pair, edits - 1) for pair in suffix_pairs)


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        batch: pa.RecordBatch, chunks: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        row_indices, hashes, gaps = zip(*chunks, strict=True)
        counts, widths = np.array([chunk.shape for chunk in gaps]).T
        line_keys = batch.select(LINE_KEY).take(np.repeat(row_indices, counts))
        gap_lists = to_list_array(
            np.concatenate([chunk.ravel() for chunk in gaps]), np.repeat(widths, counts)
        )
        return line_keys.append_column(
            "variant", np.concatenate(hashes).view(np.int64)
        ).append_column("gaps", gap_lists)

    for batch in batches:
        chunks, n_buffered = [], 0
        for row_index, line in enumerate(batch["line"].to_pylist()):
            for hashes, gaps in deletion_variants(line, max_edits):
                chunks.append((row_index, hashes, gaps))
                n_buffered += len(hashes)
                if n_buffered >= VARIANTS_PER_BATCH:
                    yield to_record_batch(batch, chunks)
                    chunks, n_buffered = [], 0
        if chunks:
            yield to_record_batch(batch, chunks)


def _keep_lines(docs: DataFrame, retained_line_numbers: DataFrame) -> DataFrame:
    split_docs = join_findings(docs, retained_line_numbers).select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        F.split(sanitize_text("row.text"), "\n").alias("lines"),
    )
    blank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, number: F.when(~_has_content(line), number))
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blanks")), lambda number: F.col("lines")[number]
    )
    n_lines = (F.size("lines") - F.size("blanks")).cast("long")
    return unpack_rows(
        split_docs.withColumn("blanks", blank_line_numbers),
        text=F.when(F.col("row.text").isNotNull(), F.array_join(output_lines, "\n")),
        n_lines=n_lines,
        n_removed=n_lines - F.size("kept"),
    )
