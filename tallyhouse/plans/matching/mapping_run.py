"""Scheduled matching job: request matches for unmapped campaigns, version the mapping and refresh the daily table.

Each run commits twice. The first commit checkpoints the requests and replies so that an interrupted run can resume
without repeating paid calls. The second atomically closes and opens versions and replaces the daily metrics.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.numbering import with_batch
from tallyhouse.plans.context import Context, record_watermark, restatement_start
from tallyhouse.plans.dimensions.products import current_products
from tallyhouse.plans.matching.campaigns import (
    CAMPAIGN,
    CAMPAIGNS_PER_REQUEST,
    DEEPEST_LEVEL,
    answers,
    check_categories,
    delivered_entries,
    describe_campaigns,
    render_requests,
    store_new_texts,
)
from tallyhouse.plans.matching.cross_media import LAYOUT, combine_platforms, settled_ads
from tallyhouse.plans.matching.matchers import (
    Matcher,
    Responder,
    make_matcher_responder,
    make_replay_responder,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.folders import materialize

OPEN = "open_versions"
CLOSED = "closed_versions"
DAILY = "cross_media_daily"


def campaign_mapping_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    matcher: Matcher | None = None,
    rematch: bool = False,
    restate_from: date | None = None,
) -> DataFrame:
    """Map campaigns that have no open version, refresh the cross-platform table, and return all versions.

    Without a ``matcher``, replies are replayed from ingested files. Each result opens a version that records its
    ``problem`` and the campaign's ``impressions`` at that time. ``rematch`` closes all versions first, regenerates
    all texts and fully rebuilds the daily table. Any other run after the first restates dates from ``restate_from``
    onward, which defaults to the past week or, after a longer gap, everything since the previous run.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("campaign_mapping_run")
    run_id = (dataset.progress("run") or 0) + 1
    ads, products = run_concurrently(
        spark,
        [
            partial(settled_ads, context),
            partial(materialize, current_products(context)),
        ],
    )
    if dataset.progress("asked") != [run_id, rematch]:
        responder = (
            make_matcher_responder(matcher)
            if matcher
            else make_replay_responder(delivered_entries(context.table("feed_lines")))
        )
        _request_mappings(
            dataset,
            ads,
            products,
            responder,
            run_id,
            rematch,
            settings.max_category_bytes,
        )

    replies = dataset.read("replies").filter(F.col("run") == run_id)
    validated = check_categories(
        answers(dataset.read("batches"), replies), products, DEEPEST_LEVEL
    )
    new_versions = materialize(
        validated.drop("batch_id", "entry_no").withColumn("opened_run", F.lit(run_id))
    )
    with dataset.update() as update:
        if rematch and OPEN in update.tables:
            update.append(
                CLOSED, update.read(OPEN).withColumn("closed_run", F.lit(run_id))
            )
            update.drop(OPEN)
        mapping = union_all(filter(None, [update.find(OPEN), new_versions])).withColumn(
            "is_current", F.lit(True)
        )
        daily_metrics = combine_platforms(ads, mapping, context.lookups)
        if rematch or DAILY not in update.tables:
            update.replace(DAILY, daily_metrics, LAYOUT)
        else:
            update.restate(
                DAILY,
                daily_metrics,
                LAYOUT,
                restate_from or restatement_start(dataset, settings.ago(days=7)),
            )
        impression_totals = (
            update.read(DAILY)
            .groupBy(*CAMPAIGN)
            .agg(sum_or_zero("impressions").alias("impressions"))
        )
        update.append(
            OPEN,
            new_versions.join(impression_totals, CAMPAIGN, "left").fillna(
                0, "impressions"
            ),
        )
        update.note_progress("run", run_id)
        record_watermark(update, settings.key_date)

    open_versions = dataset.read(OPEN).withColumn("closed_run", F.lit(None).cast("int"))
    versions = union_all(filter(None, [open_versions, dataset.find(CLOSED)]))
    return versions.select(
        *CAMPAIGN, "opened_run", "closed_run", "category_id", "problem", "impressions"
    )


def _request_mappings(
    dataset: Dataset,
    ads: DataFrame,
    products: DataFrame,
    responder: Responder,
    run_id: int,
    rematch: bool,
    max_category_bytes: int,
) -> None:
    if rematch:
        unmapped = dataset.publish("texts", describe_campaigns(ads))
    else:
        unmapped = store_new_texts(dataset, ads).join(ads, CAMPAIGN, "left_semi")
        if OPEN in dataset.tables:
            unmapped = unmapped.join(dataset.read(OPEN), CAMPAIGN, "left_anti")
    with dataset.update() as update:
        batched = update.replace(
            "batches", with_batch(unmapped, CAMPAIGN, CAMPAIGNS_PER_REQUEST)
        )
        requests = update.replace(
            "requests", render_requests(batched, products, max_category_bytes)
        )
        update.append("replies", responder(requests).withColumn("run", F.lit(run_id)))
        update.note_progress("asked", [run_id, rematch])
