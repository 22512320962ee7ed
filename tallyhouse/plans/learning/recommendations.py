"""Product page recommendations based on user dwell time."""

from functools import partial

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND
from tallyhouse.operators.joins import join_lookup, filter_not_null
from tallyhouse.operators.numbering import with_compact_id
from tallyhouse.operators.vectors import top_matches
from tallyhouse.plans.context import Context
from tallyhouse.plans.learning.models import save_model
from tallyhouse.plans.marketing.web import USER_COLUMN, is_event, parameter
from tallyhouse.session import run_concurrently, compute_task_count
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize

SESSION_KEY = ("property_id", USER_COLUMN, "ga_session_id")
PAGE_COLUMN = "page_location"

ALS_RANK = 24
ALS_ITERATIONS = 4
CONFIDENCE_PER_RATING = 10.0
MIN_BLOCK_RATINGS = 20_000
MAX_BLOCK_RATINGS = 5_000_000
SEED = 7


def viewing_times(events: DataFrame) -> DataFrame:
    """Sum dwell time (``micros``) per user and page, measured from each item view to the session's next event.

    Sessions are bucketed by hour to keep window sorts small, even for very long bot sessions. The first timestamp
    of the session's next active hour is copied into each bucket to give its last view an end time.
    """
    page = F.when(is_event("view_item"), parameter(PAGE_COLUMN)).alias(PAGE_COLUMN)
    session_events = events.select(
        "property_id",
        USER_COLUMN,
        parameter("ga_session_id"),
        F.col("event_timestamp").alias("at"),
        page,
    )
    session_events = filter_not_null(session_events, SESSION_KEY).withColumn(
        "hour", F.floor(F.col("at") / MICROS_PER_HOUR)
    )
    bucket_starts = session_events.groupBy(*SESSION_KEY, "hour").agg(
        F.min("at").alias("at")
    )
    bucket_ends = bucket_starts.withColumn(
        "at", F.lead("at").over(Window.partitionBy(*SESSION_KEY).orderBy("hour"))
    )
    later_events_window = (
        Window.partitionBy(*SESSION_KEY, "hour")
        .orderBy(F.desc("at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    dwell_times = (
        session_events.distinct()
        .unionByName(filter_not_null(bucket_ends, ["at"]), allowMissingColumns=True)
        .withColumn("micros", F.min("at").over(later_events_window) - F.col("at"))
    )
    return (
        filter_not_null(dwell_times, [PAGE_COLUMN, "micros"])
        .groupBy(USER_COLUMN, PAGE_COLUMN)
        .agg(F.sum("micros").alias("micros"))
    )


def fit_als_model(
    ratings: DataFrame, users: DataFrame, pages: DataFrame, block_count: int
) -> ALSModel:
    """Fit ALS on dwell times as implicit feedback, log-scaled to limit the influence of tabs left open."""
    indexed_ratings = join_lookup(
        join_lookup(ratings, users, [USER_COLUMN], "inner"),
        pages,
        [PAGE_COLUMN],
        "inner",
    )
    rating = (1 + F.log1p(F.col("micros") / MICROS_PER_SECOND)).alias("rating")
    als = ALS(
        rank=ALS_RANK,
        maxIter=ALS_ITERATIONS,
        implicitPrefs=True,
        alpha=CONFIDENCE_PER_RATING,
        numUserBlocks=block_count,
        numItemBlocks=block_count,
        seed=SEED,
    )
    return als.fit(indexed_ratings.select("user", "item", rating))


def recommend(
    model: ALSModel, users: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` pages per user, ranked by the dot product of the user and item factors."""
    factors = (
        df.withColumnRenamed("features", "vector")
        for df in (model.userFactors, model.itemFactors)
    )
    top_items = top_matches(*factors, count).toDF("user", "item", "score", "item_rank")
    recommendations = join_lookup(
        join_lookup(top_items, users, ["user"], "inner"), pages, ["item"], "inner"
    )
    return recommendations.select(
        USER_COLUMN, "item_rank", PAGE_COLUMN, "score", "rated_pages", "rated_micros"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Recommend pages to every user who has viewed an item, and save the model with its ID mapping tables."""
    context = Context(spark, data_dir, settings)
    ratings = materialize(viewing_times(context.table("web_events")))
    user_stats = ratings.groupBy(USER_COLUMN).agg(
        F.count("*").alias("rated_pages"), F.sum("micros").alias("rated_micros")
    )
    if not (rating_count := ratings.count()):
        placeholder_columns = [
            F.lit(1).alias("item_rank"),
            F.lit("").alias(PAGE_COLUMN),
            F.lit(0.0).alias("score"),
        ]
        return user_stats.select(
            USER_COLUMN, *placeholder_columns, "rated_pages", "rated_micros"
        )

    with context.dataset("product_recommendations").update() as update:

        def write_id_mapping(df: DataFrame, key: str, id_column: str) -> DataFrame:
            return update.replace(
                f"{id_column}_ids", with_compact_id(df, [key], id_column)
            )

        mapping_tasks = [
            partial(write_id_mapping, user_stats, USER_COLUMN, "user"),
            partial(
                write_id_mapping,
                ratings.select(PAGE_COLUMN).distinct(),
                PAGE_COLUMN,
                "item",
            ),
        ]
        users, pages = run_concurrently(spark, mapping_tasks)
        block_count = compute_task_count(
            spark, rating_count, MIN_BLOCK_RATINGS, MAX_BLOCK_RATINGS
        )
        model = fit_als_model(ratings, users, pages, block_count)
        save_model(update, model)
    return recommend(model, users, pages, count)
