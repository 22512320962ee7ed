"""K-means customer segmentation based on language, country and ordering behaviour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.learning.models import save_model
from tallyhouse.plans.sales.items import (
    ORDER_CATEGORIES,
    get_current_items,
    with_item_value,
)
from tallyhouse.session import cached, compute_task_count
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize

NUMERIC_FEATURES = ("order_count", "items_per_order", "mean_item_value")
CATEGORICAL_FEATURES = ("spras", "land1")

MIN_TASK_CUSTOMERS = 5_000
MAX_TASK_CUSTOMERS = 1_000_000
SEED = 7


def customer_features(order_items: DataFrame, partners: DataFrame) -> DataFrame:
    """Build :data:`CATEGORICAL_FEATURES` and :data:`NUMERIC_FEATURES` for each known customer.

    Order items with a null ``value`` are ignored. Means are summed as decimals so results do not depend on row order.
    """
    order_mean = safe_divide(F.sum("value"), F.count("*")).cast("decimal(28,12)")
    numeric_features = (
        order_items.filter(F.col("value").isNotNull())
        .groupBy("kunnr", "vbeln")
        .agg(F.count("*").alias("items"), order_mean.alias("mean_value"))
        .groupBy("kunnr")
        .agg(
            F.count("*").alias("order_count"),
            safe_divide(F.sum("items"), F.count("*")).alias("items_per_order"),
            safe_divide(F.sum("mean_value"), F.count("*")).alias("mean_item_value"),
        )
    )
    categorical_features = partners.select(
        F.col("partner_id").alias("kunnr"), *CATEGORICAL_FEATURES
    )
    return join_lookup(
        numeric_features, categorical_features, ["kunnr"], "inner"
    ).select("kunnr", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)


def fit_segments(
    features: DataFrame, customer_count: int, cluster_count: int
) -> PipelineModel:
    """Fit k-means on standardised numeric features and one-hot encoded language and country.

    Random initialisation depends on partitioning, so the input is repartitioned and sorted for reproducibility.
    """
    stages = [
        StandardScaler(inputCol="behaviour", outputCol="scaled", withMean=True),
        CountVectorizer(inputCol="traits", outputCol="indicators"),
        VectorAssembler(inputCols=["scaled", "indicators"], outputCol="features"),
        KMeans(
            k=cluster_count, seed=SEED, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        ),
    ]
    partition_count = compute_task_count(
        features.sparkSession, customer_count, MIN_TASK_CUSTOMERS, MAX_TASK_CUSTOMERS
    )
    with cached(
        _prepare_features(
            features.repartition(partition_count, "kunnr").sortWithinPartitions("kunnr")
        )
    ) as training_data:
        return Pipeline(stages=stages).fit(training_data)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted ``cluster_id`` to :func:`customer_features` output, including customers unseen in training."""
    return model.transform(_prepare_features(features)).select(
        *features.columns, "cluster_id"
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, clusters: int = 3
) -> DataFrame:
    """Segment customers with orders and save the model for scoring new customers."""
    context = Context(spark, data_dir, settings)
    order_items = with_item_value(
        get_current_items(context, *ORDER_CATEGORIES), context.lookups
    )
    features = materialize(
        customer_features(order_items, context.table("business_partners"))
    )
    feature_struct = F.struct(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    customer_count, has_variation = features.agg(
        F.count("*"), F.min(feature_struct) != F.max(feature_struct)
    ).first()
    if not has_variation:
        return features.withColumn("cluster_id", F.lit(0))
    model = fit_segments(features, customer_count, clusters)
    with context.dataset("customer_clusters").update() as update:
        save_model(update, model)
    return assign_segments(model, features)


def _prepare_features(features: DataFrame) -> DataFrame:
    numeric_vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in NUMERIC_FEATURES))
    )
    categorical_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in CATEGORICAL_FEATURES)
    )
    return features.withColumns(
        {"behaviour": numeric_vector, "traits": categorical_tokens}
    )
