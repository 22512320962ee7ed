"""Detect secrets in text by known formats and by the guess cost of values in credential contexts."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import most_common_words, sanitize_text, word_counts
from tallyhouse.llm.guess_cost import COMMON_RANKS, MAX_WORD_LENGTH, guess_cost
from tallyhouse.llm.words import text_udf


class SecretRule(NamedTuple):
    """A regex ``pattern`` whose ``value`` group captures a ``kind`` of secret of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the ``value`` spans of the leftmost non-overlapping matches, skipping any under ``min_length``."""
        value_spans = (
            match.span("value") for match in re.finditer(self.pattern, text, re.ASCII)
        )
        return (
            (start, end) for start, end in value_spans if end - start >= self.min_length
        )


# Matches are always reported, regardless of guess cost.
FORMAT_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    SecretRule("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)
# Matches are reported only if hard to guess, because prose and placeholders appear in the same contexts.
KEYWORD = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[-_ ]?key)"
UNQUOTED_VALUE_PATTERN = r"""(?P<value>[^\s"']*[^\s"'.,;:)])"""
CONTEXT_RULES = (
    SecretRule(
        "credential",
        rf"""{KEYWORD}["']?[ \t]*(?::=|=>|[:=])[ \t]*["'](?P<value>[^"'\n]+)["']""",
        6,
    ),
    SecretRule(
        "credential",
        rf"""{KEYWORD}["']?[ \t]*(?::=|=>|[:=])[ \t]*{UNQUOTED_VALUE_PATTERN}""",
        6,
    ),
    SecretRule(
        "credential",
        rf"""(?:{KEYWORD} (?:is|was)|--{KEYWORD}) +["']?{UNQUOTED_VALUE_PATTERN}""",
        6,
    ),
    SecretRule(
        "credential",
        r"(?:Bearer|Authorization: Basic) +(?P<value>[A-Za-z0-9+/_.~-]+=*)",
        6,
    ),
    SecretRule("credential", r"://[^\s:/@]+:(?P<value>[^\s/@]+)@", 6),
)
SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
    }
)


def scan_secrets(
    docs: DataFrame, word_ranks: Mapping[str, int] = COMMON_RANKS, min_cost: float = 8.0
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``guess_cost`` of each secret in the full text.

    Spans cover only the value and use zero-based, end-exclusive code point offsets. They are sorted by start, then by
    the order of :data:`FORMAT_RULES`, whose matches are always reported. A :data:`CONTEXT_RULES` match is reported as
    a ``credential`` if it takes at least ``10 ** min_cost`` guesses and is not already fully covered by other spans.
    Pass the corpus's :func:`rank_words` as ``word_ranks`` so that its common words are not scored as random strings.

    Null and empty texts get an empty list. Rows are scanned independently, without a shuffle. Empty input produces
    empty output, and an existing ``secrets`` column is replaced.
    """
    combined_pattern = "|".join(
        rule.pattern.replace("?P<value>", "?:")
        for rule in (*FORMAT_RULES, *CONTEXT_RULES)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        # The input is a slice of a batch, which Arrow's if_else would corrupt, so read matching texts one at a time.
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, combined_pattern).to_pylist(),
            strict=True,
        )
        secrets = [
            _find_secrets(text.as_py(), word_ranks, min_cost) if has_match else []
            for text, has_match in flagged_texts
        ]
        return pa.array(secrets, pa.list_(SECRET_TYPE))

    return_type = (
        "array<struct<kind: string, start: long, end: long, guess_cost: double>>"
    )
    return docs.withColumn(
        "secrets",
        text_udf(scan_batch, return_type, slice_bytes=1 << 23)(sanitize_text()),
    )


def rank_words(docs: DataFrame, vocab_size: int = 30_000) -> dict[str, int]:
    """Rank up to ``vocab_size`` of the most frequent lower-case words and merge in the common password words."""
    lowercase_counts = word_counts(docs).filter(
        F.col("word").rlike(rf"^\p{{Ll}}{{2,{MAX_WORD_LENGTH}}}\z")
    )
    ranked_words = most_common_words(checkpoint_table(lowercase_counts), vocab_size)[
        "word"
    ].to_pylist()
    return {word: rank for rank, word in enumerate(ranked_words, 1)} | COMMON_RANKS


def _find_secrets(
    text: str, word_ranks: Mapping[str, int], min_cost: float
) -> list[tuple[str, int, int, float]]:
    secrets, covered_mask = [], bytearray(len(text))
    for rule in (*FORMAT_RULES, *CONTEXT_RULES):
        for start, end in rule.spans(text):
            if rule in FORMAT_RULES or 0 in covered_mask[start:end]:
                cost = guess_cost(text[start:end], word_ranks)
                if rule in FORMAT_RULES or cost >= min_cost:
                    secrets.append((rule.kind, start, end, cost))
                    covered_mask[start:end] = b"\1" * (end - start)
    return sorted(secrets, key=lambda secret: secret[1])
