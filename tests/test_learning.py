"""Tests for ML models: exact checks on input features and quality checks on predictions."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel

from tallyhouse.plans.definitions import sql_definition
from tallyhouse.plans.learning.clusters import (
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    assign_segments,
    customer_clusters,
)
from tallyhouse.plans.learning.models import model_path
from tallyhouse.plans.learning.recommendations import (
    product_recommendations,
    recommend,
    viewing_times,
)
from tallyhouse.sources.tables import read_table
from tests.builders import make_arrow_table, values
from tests.comparison import assert_matches_sql

MICROS_PER_HOUR = 3_600_000_000


def make_web_event(user, timestamp_micros, page=None, session=1):
    event_params = [
        {"key": "ga_session_id", "value": {"int_value": session}},
        {"key": "page_location", "value": {"string_value": page}},
    ]
    event_name = "view_item" if page else "scroll"
    return {
        "user_pseudo_id": user,
        "event_timestamp": timestamp_micros,
        "event_name": event_name,
        "event_params": event_params,
    }


def test_customers_are_assigned_to_nearest_centroid(
    spark, medium_data, settings, stored
):
    clustered_df = customer_clusters(spark, medium_data, settings)
    assert_matches_sql(
        clustered_df.drop("cluster_id"),
        sql_definition("customer_features"),
        medium_data,
    )

    customers_pdf = clustered_df.toPandas()
    numeric = customers_pdf[list(NUMERIC_FEATURES)]
    one_hot = pd.get_dummies(customers_pdf[list(CATEGORICAL_FEATURES)], dummy_na=True)
    features = np.hstack([(numeric - numeric.mean()) / numeric.std(ddof=0), one_hot])
    centroids = np.stack(
        [
            features[customers_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(3)
        ]
    )
    nearest_cluster = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (
        set(customers_pdf.cluster_id) == {0, 1, 2}
        and (nearest_cluster == customers_pdf.cluster_id).mean() >= 0.98
    )

    model = PipelineModel.load(model_path(stored("customer_clusters")))
    assert values(assign_segments(model, clustered_df.drop("cluster_id"))) == values(
        clustered_df
    )
    assert values(customer_clusters(spark, medium_data)) == values(clustered_df)


def test_clustering_recovers_synthetic_segments(spark, sources):
    segment_profiles = {
        "frequent": (9, 1, 10),
        "bulky": (1, 9, 10),
        "lavish": (1, 1, 900),
    }
    sales_items = [
        {
            "vbeln": f"{segment} {n} {order}",
            "posnr": str(item),
            "kunnr": f"{segment} {n}",
            "netpr": price + n % 2,
        }
        for segment, (num_orders, num_items, price) in segment_profiles.items()
        for n, order, item in product(range(6), range(num_orders), range(num_items))
    ]
    partners = [
        {"partner_id": f"{segment} {n}", "spras": "E" if n else None}
        for segment, n in product(segment_profiles, range(6))
    ]
    sales_items += [
        {"vbeln": "unknown customer", "posnr": "1", "netpr": 1},
        {"vbeln": "unpriced", "posnr": "1", "kunnr": "bulky 0"},
    ]
    data = sources(
        sales_doc_log=[row | {"vbtyp": "C", "menge": 1} for row in sales_items],
        business_partners=partners,
    )
    assignments = {
        (customer_id.split()[0], cluster)
        for customer_id, cluster in values(
            customer_clusters(spark, data), "kunnr", "cluster_id"
        )
    }
    assert len(assignments) == 3 and {cluster for _, cluster in assignments} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize("customers", [0, 1])
def test_too_few_customers_to_cluster(spark, sources, customers):
    order = {
        "vbeln": "1",
        "posnr": "1",
        "vbtyp": "C",
        "kunnr": "1",
        "menge": 1,
        "netpr": 1,
    }
    data = sources(sales_doc_log=[order], business_partners=[{}] * customers)
    assert values(customer_clusters(spark, data), "cluster_id") == [0] * customers


def test_viewing_time_extends_to_next_distinct_timestamp_without_timeout(spark):
    events = [
        make_web_event("u", 5, "a"),
        make_web_event("u", 5, "a"),
        make_web_event("u", 5, "b"),
        make_web_event("u", 5),
        make_web_event("u", 3 * MICROS_PER_HOUR, "a"),
    ]
    events += [
        make_web_event("u", 3 * MICROS_PER_HOUR + 1, "last"),
        make_web_event("u", 6, session=2),
        make_web_event(None, 1, "a"),
        make_web_event(None, 2),
    ]
    durations_df = viewing_times(
        spark.createDataFrame(make_arrow_table("web_events", events))
    )
    assert values(durations_df) == [
        ("u", "a", 3 * MICROS_PER_HOUR - 4),
        ("u", "b", 3 * MICROS_PER_HOUR - 5),
    ]


def test_recommendations_outperform_popularity_baseline(
    spark, medium_data, settings, stored
):
    ratings_df = viewing_times(read_table(spark, medium_data, "web_events"))
    assert_matches_sql(ratings_df, sql_definition("viewing_times"), medium_data)
    rated_by_user = defaultdict(set)
    recommended_by_user = defaultdict(list)
    for user, page, _ in values(ratings_df):
        rated_by_user[user].add(page)
    result = values(product_recommendations(spark, medium_data, settings))
    for user, _, page, *_ in result:
        recommended_by_user[user].append(page)

    popular_pages = {
        page
        for page, _ in Counter(
            page for pages in rated_by_user.values() for page in pages
        ).most_common(5)
    }
    assert recommended_by_user.keys() == rated_by_user.keys() and all(
        len(set(pages)) == 5 for pages in recommended_by_user.values()
    )
    hit_count = sum(
        not rated_by_user[user].isdisjoint(pages)
        for user, pages in recommended_by_user.items()
    )
    assert hit_count > sum(
        not pages.isdisjoint(popular_pages) for pages in rated_by_user.values()
    )

    dataset = stored("product_recommendations")
    model = ALSModel.load(model_path(dataset))
    assert (
        values(recommend(model, dataset.read("user_ids"), dataset.read("item_ids"), 5))
        == result
    )
    assert values(product_recommendations(spark, medium_data)) == result


def test_recommends_held_out_pages_viewed_by_similar_users(spark, sources):
    events, held_out = [], set()
    for cohort, member in product(range(40), range(8)):
        user, pages = f"user {cohort} {member}", [
            f"page {cohort} {(member + n) % 4}" for n in range(4)
        ]
        held_out.add((user, pages[0]))
        events += [
            make_web_event(user, step * 30_000_000, page)
            for step, page in enumerate([*pages[1:], None])
        ]
    recommendations = values(
        product_recommendations(spark, sources(web_events=events)),
        "user_pseudo_id",
        "page_location",
    )
    assert len(held_out & set(recommendations)) >= 0.9 * len(held_out)


def test_recommendations_are_empty_without_views(spark, sources):
    assert product_recommendations(spark, sources()).collect() == []
