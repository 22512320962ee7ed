"""Load exported email campaign events and compute performance metrics per send job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.measures import percent
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.plans.context import Context
from tallyhouse.plans.marketing.event_files import EventFeed
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.delimited import ARRIVAL_ORDER
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.mapping import Field

# The email system exports all timestamps at this fixed UTC offset, with no daylight saving time.
EXPORT_ZONE = "-06:00"

# Map each event kind (the file name prefix) to the name of its table and count column.
EVENT_KINDS = {
    "sent": "sent",
    "bounce": "bounces",
    "open": "opens",
    "click": "clicks",
    "unsubscribe": "unsubscribes",
}
ONCE_PER_SUBSCRIBER_EVENTS = ("sent", "bounce")

EMAIL_FILES = CsvFeed(
    name="email",
    fields=(
        Field("JobID", "job_id", "long"),
        Field("SubscriberKey", "subscriber_key"),
        Field("EventDate", "event_time", "timestamp"),
        Field("IsUnique", "is_unique", "boolean"),
    ),
    zone=EXPORT_ZONE,
    file_pattern="{" + ",".join(EVENT_KINDS) + "}_*",
)
JOB_FILES = CsvFeed(
    name="email_job",
    fields=(
        Field("JobID", "job_id", "long"),
        Field("EmailName", "email_name"),
        Field("SchedTime", "sched_time", "timestamp"),
    ),
    zone=EXPORT_ZONE,
)


def identify_email_events(records: DataFrame) -> DataFrame:
    """Add ``kind`` and ``occurrence``, which distinguishes repeatable events; drop records with an incomplete key."""
    occurrence = F.when(F.col("kind").isin(*ONCE_PER_SUBSCRIBER_EVENTS), 0).otherwise(
        F.unix_micros("event_time")
    )
    keyed_records = records.withColumn(
        "kind", F.substring_index("file_name", "_", 1)
    ).withColumn("occurrence", occurrence)
    return keyed_records.dropna(subset=["job_id", "subscriber_key", "occurrence"])


EMAIL_EVENTS = EventFeed(
    feed=EMAIL_FILES,
    identify=identify_email_events,
    keys=("kind", "job_id", "subscriber_key", "occurrence"),
    order=ARRIVAL_ORDER,
    tables=EVENT_KINDS,
    numbered_by="job_id",
)


def email_events_load(
    spark: SparkSession, drop_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new and changed export files into one table per event kind, and return all events."""
    dataset = Context(spark, drop_folder, settings).dataset("email_events")
    events = EMAIL_EVENTS.load(dataset, drop_folder)
    return events.select("kind", "job_id", "subscriber_key", "event_time", "is_unique")


def count_job_events(events: DataFrame) -> DataFrame:
    """Count each job's events by kind, along with its unique (first per subscriber) opens and clicks."""
    conditions = {name: F.col("kind") == kind for kind, name in EVENT_KINDS.items()}
    conditions |= {
        f"unique_{name}": conditions[name] & F.col("is_unique")
        for name in ("opens", "clicks")
    }
    return events.groupBy("job_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def compute_email_job_rates(
    job_records: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Join jobs to :func:`count_job_events` output and add rates: opens and clicks per delivery, the rest per send."""
    local_date = utc_date(F.from_utc_timestamp("sched_time", EXPORT_ZONE)).alias(
        "sched_date"
    )
    jobs = get_latest_records(
        job_records.dropna(subset=["job_id"]), ["job_id"], ARRIVAL_ORDER
    )
    rates = {
        "open_rate": percent("unique_opens", "delivered"),
        "click_rate": percent("unique_clicks", "delivered"),
        "bounce_rate": percent("bounces", "sent"),
        "unsubscribe_rate": percent("unsubscribes", "sent"),
    }
    return (
        jobs.select("job_id", "email_name", local_date)
        .join(event_counts, "job_id", "left")
        .fillna(0, event_counts.drop("job_id").columns)
        .withColumn("delivered", F.greatest(F.col("sent") - F.col("bounces"), F.lit(0)))
        .withColumns(rates)
    )


def email_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sends, deliveries, opens, clicks and unsubscribes with their rates for every email job."""
    lines = Context(spark, data_dir, settings).table("feed_lines")
    return compute_email_job_rates(
        JOB_FILES.records(lines), count_job_events(EMAIL_EVENTS.events(lines))
    )
