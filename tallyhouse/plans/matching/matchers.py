"""Responders for match requests, backed by a language model, lexical matching or recorded replies."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import collect_sorted_structs
from tallyhouse.functions.logic import fill_null
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.operators.ranking import top_k_per_query
from tallyhouse.operators.text_similarity import score_categories
from tallyhouse.plans.dimensions.products import as_categories
from tallyhouse.sources.delimited import ARRIVAL_ORDER

# Maps a JSON request string to a JSON reply string. Runs on the executors.
Matcher = Callable[[str], str]
# Maps a DataFrame of ``batch_id`` and ``request`` to a DataFrame of ``batch_id``, ``reply`` and ``error``.
Responder = Callable[[DataFrame], DataFrame]

# Minimum fraction of a category name that a campaign's names must cover for a lexical match.
MIN_LEXICAL_SCORE = 0.5


def make_matcher_responder(matcher: Matcher) -> Responder:
    """Create a responder that calls ``matcher`` per request, recording failures in ``error`` without failing the job.

    Write the result to storage before using it so that recomputation cannot repeat a paid call.
    """

    def call_matcher(request: str) -> tuple[str | None, str | None]:
        try:
            return matcher(request), None
        except Exception as exc:
            return None, repr(exc)

    def match_batch(requests: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(call_matcher, requests), columns=["reply", "error"])

    def respond(requests: DataFrame) -> DataFrame:
        repartitioned = requests.repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "batch_id"
        )
        result = F.pandas_udf(
            match_batch, "reply string, error string"
        ).asNondeterministic()("request")
        return repartitioned.select("batch_id", result.alias("outcome")).select(
            "batch_id", "outcome.*"
        )

    return respond


def make_lexical_responder(products: DataFrame) -> Responder:
    """Create a responder that picks the category whose name is the best lexical match for a campaign's names."""

    def respond(requests: DataFrame) -> DataFrame:
        query_keys = ["batch_id", "campaign_ref"]
        texts = _parse_requested_campaigns(requests)
        best_matches = top_k_per_query(
            score_categories(texts, query_keys, as_categories(products)),
            query_keys,
            "node",
            1,
        )
        matched = texts.join(
            best_matches.where(F.col("score") >= MIN_LEXICAL_SCORE), query_keys, "left"
        )
        reason = F.when(
            F.col("node").isNull(), "Its names mention no category"
        ).otherwise("")
        return _build_replies(
            matched.withColumns(
                {"category_id": fill_null("node", ""), "reason": reason}
            )
        )

    return respond


def make_replay_responder(entries: DataFrame) -> Responder:
    """Create a responder that replays each campaign's latest entry from reply files, skipping campaigns with none."""
    latest_entries = get_latest_records(
        entries, ["campaign_ref"], [*ARRIVAL_ORDER, "entry_no"]
    )
    return lambda requests: _build_replies(
        _parse_requested_campaigns(requests).join(latest_entries, "campaign_ref")
    )


def _parse_requested_campaigns(requests: DataFrame) -> DataFrame:
    request = F.from_json(
        "request", "campaigns array<struct<campaign_id: string, text: string>>"
    )
    return requests.select(
        "batch_id", F.inline(request["campaigns"])
    ).withColumnRenamed("campaign_id", "campaign_ref")


def _build_replies(entries: DataFrame) -> DataFrame:
    matches = collect_sorted_structs(
        F.col("campaign_ref").alias("campaign_id"), "category_id", "reason"
    )
    replies = entries.groupBy("batch_id").agg(
        F.to_json(F.struct(matches.alias("matches"))).alias("reply")
    )
    return replies.withColumn("error", F.lit(None).cast("string"))
