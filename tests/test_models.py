"""Test that the models outperform simple baselines on held-out data."""

import string
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.derived import days_to_ship
from orderlake.layers import views
from orderlake.models import buyers, forecast, matching, queries, recommend
from orderlake.models.orders import CancellationModel, ShippingModel, build_order_facts
from orderlake.models.regression import Regression
from orderlake.quality.identities import phone_key, resolve_identities
from orderlake.sources.shop import Shop
from tests.building import customer, frame, stored
from tests.comparing import assert_rows, assert_same_rows, rows_of, run_sql


def run_reference_query(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, catalog.with_shared_definitions(sql)).to_pandas()


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a random positive outscores a random negative."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_segments_have_low_within_cluster_variance(spark, medium_shop):
    result = queries.customer_segments(spark, medium_shop).toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(result["segment"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result["segment"]).mean() > 0.97
    assert distances.min(axis=1).sum() < 0.33 * (features**2).sum().sum()


def test_shipping_model_beats_median_baseline(spark, medium_shop):
    from_shipped = "FROM current_orders WHERE shipping_date >= order_date"
    median_sql = f"SELECT median(shipping_date - order_date) {from_shipped} AND shipping_date < '2024-07-01'"
    expected = run_reference_query(
        medium_shop, f"SELECT order_id {from_shipped} AND order_date >= '2024-07-01'"
    )
    result = queries.predict_shipping_days(spark, medium_shop).toPandas()
    assert sorted(result["order_id"]) == sorted(expected["order_id"])
    assert (result["predicted_days"] >= 0).all()
    baseline_mae = (
        (
            result["actual_days"]
            - run_reference_query(medium_shop, median_sql).iloc[0, 0]
        )
        .abs()
        .mean()
    )
    assert (
        result["actual_days"] - result["predicted_days"]
    ).abs().mean() < 0.55 * baseline_mae


def test_cancellation_model_ranks_cancelled_orders_higher(spark, medium_shop):
    expected = run_reference_query(
        medium_shop, "SELECT * FROM current_orders WHERE order_date >= '2024-07-01'"
    )
    result = queries.predict_cancellation(spark, medium_shop).toPandas()
    assert sorted(result["order_id"]) == sorted(expected["order_id"])
    assert result["risk"].between(0, 1).all()
    assert compute_auc(result["cancelled"], result["risk"]) > 0.68


def test_repeat_purchase_model_ranks_returning_customers_higher(spark, medium_shop):
    result = queries.predict_repeat_purchase(spark, medium_shop)
    sql = """
        SELECT customer_id, count(*) FILTER (order_date < '2024-07-01') AS prior_orders,
               bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM orders WHERE customer_id IS NOT NULL GROUP BY ALL HAVING prior_orders > 0"""
    assert_rows(
        result.drop("probability"),
        run_reference_query(medium_shop, sql).itertuples(index=False),
    )
    scored = result.toPandas()
    assert compute_auc(scored["ordered_again"], scored["probability"]) > 0.85


def test_repeat_purchase_model_has_no_data_leakage_past_cutoff(
    spark, small_shop, tmp_path
):
    cutoff = queries.LAST_HALF_YEAR_START
    orders = views.distinct_orders(Shop(spark, small_shop).order_docs)
    prior_orders = orders.where(F.col("order_date") < cutoff)
    buyers.RepeatPurchaseModel.fit(prior_orders, cutoff, 184).save(f"{tmp_path}/model")
    models = (
        buyers.RepeatPurchaseModel.load(f"{tmp_path}/model"),
        buyers.RepeatPurchaseModel.fit(orders, cutoff, 184),
    )
    pre_cutoff_scores, full_data_scores = (
        model.predict(buyers.build_buyer_features(df, cutoff, 184)).select(
            "customer_id", "probability"
        )
        for model, df in zip(models, (prior_orders, orders))
    )
    assert dict(pre_cutoff_scores.collect()) == pytest.approx(
        dict(full_data_scores.collect())
    )


def test_saved_order_models_score_unlabeled_edge_case_rows(
    spark, awkward_shop, tmp_path
):
    shop = Shop(spark, awkward_shop)
    orders = build_order_facts(shop.order_docs, shop.customer_docs)
    unlabeled_df = orders.drop("status", "shipping_date")
    shipping_model = ShippingModel.fit(orders.where("shipping_date >= order_date"))
    cancellation_model = CancellationModel.fit(orders)
    shipping_model.save(f"{tmp_path}/shipping")
    cancellation_model.save(f"{tmp_path}/cancellation")
    expected = rows_of(cancellation_model.predict(shipping_model.predict(unlabeled_df)))
    predictions = ShippingModel.load(f"{tmp_path}/shipping").predict(unlabeled_df)
    scored = rows_of(
        CancellationModel.load(spark, f"{tmp_path}/cancellation").predict(predictions)
    )
    assert_same_rows(scored, expected)
    # These orders take many months to ship, so the model must be able to predict long delays.
    labeled_df = predictions.join(
        orders.select("order_id", days_to_ship().alias("days")), "order_id"
    )
    result = labeled_df.where("days >= 0").toPandas()
    actual = result["days"]
    predicted = result["predicted_days"]
    assert (actual - predicted).abs().mean() < 0.8 * (
        actual - actual.median()
    ).abs().mean()
    assert all(0 <= row["risk"] <= 1 for row in scored)
    assert all(0 <= row["predicted_days"] < 2 * actual.max() for row in scored)


@pytest.mark.parametrize(("size", "bar"), [("medium_shop", 0.9), ("large_shop", 0.75)])
def test_forecast_beats_trailing_mean_baseline(spark, request, size, bar):
    data_dir = request.getfixturevalue(size)
    sql = """
        SELECT region,
               count(*) FILTER (order_date BETWEEN '2024-09-03' AND '2024-09-30') / 28 AS mean,
               count(*) FILTER (order_date BETWEEN '2024-10-01' AND '2024-12-31') AS quarter
        FROM placed_orders GROUP BY ALL"""
    regions = run_reference_query(data_dir, sql)
    result = queries.forecast_daily_orders(spark, data_dir).toPandas().merge(regions)
    actual = result["actual_orders"]
    assert len(result) == 92 * len(regions) and actual.sum() == regions["quarter"].sum()
    baseline_error = (actual - result["mean"]).abs().sum()
    assert (actual - result["forecast_orders"]).abs().sum() < bar * baseline_error


def test_forecast_uses_five_years_of_history_and_includes_inactive_regions(spark):
    day = F.date_add(F.lit(date(2019, 10, 1)), F.col("id").cast("int"))
    # Only the two oldest Decembers have a peak, and the West region has no orders after May 2024.
    volume = F.when((F.month(day) == 12) & (F.year(day) < 2021), 20).otherwise(2)
    regions = F.when(day < date(2024, 6, 1), F.lit(["East", "West"])).otherwise(
        F.lit(["East"])
    )
    days = spark.range(1_827).select(
        day.alias("order_date"), volume.alias("n"), F.explode(regions)
    )
    orders = days.select(
        "order_date", F.explode(F.array_repeat("col", "n")).alias("region")
    )
    outlier_df = frame(spark, orders.schema, [(date(1901, 1, 1), "East")])
    result = forecast.forecast_orders(
        orders.union(outlier_df), date(2024, 10, 1), date(2024, 12, 31)
    )
    rows = (
        result.groupBy("region", F.month("forecast_date"))
        .avg("forecast_orders")
        .collect()
    )
    means = {(region, month): value for region, month, value in rows}
    assert means["East", 12] > 2 * means["East", 10] > 2 and means["West", 10] > 0.2


@pytest.mark.parametrize("rare_values", [600, 5_000])
def test_regression_learns_frequent_categories_of_high_cardinality_feature(
    spark, rare_values
):
    row_id = F.col("id")
    category = F.when(row_id < 3 * rare_values, F.floor(row_id / 3)).otherwise(
        -1 - row_id % 2
    )
    df = spark.range(60_000).select(
        category.alias("kind"), F.when(category >= 0, row_id % 3).alias("x")
    )
    days = F.when(F.col("kind") == -1, 30).when(F.col("kind") == -2, 2).otherwise(16)
    frequent_df = df.where("kind < 0").distinct()
    for family, label, expected in (
        ("gaussian", days, (30, 2)),
        ("binomial", days > 20, (1, 0)),
    ):
        regression = Regression(family, {"kind": F.col("kind"), "x": F.col("x")})
        predictions = regression.predict(regression.fit(df, label), frequent_df, "mean")
        predicted_means = [
            row["mean"] for row in predictions.orderBy(F.desc("kind")).collect()
        ]
        assert predicted_means == pytest.approx(expected, abs=0.1)


@pytest.mark.parametrize(("size", "bar"), [("medium_shop", 1.05), ("large_shop", 1.1)])
def test_recommendations_beat_popularity_baseline(spark, request, size, bar):
    data_dir = request.getfixturevalue(size)
    sql = """
        SELECT customer_id, product_id, min(order_date) < '2024-07-01' FROM sold GROUP BY ALL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(set)
    for buyer, product, is_before_cutoff in (
        run_reference_query(data_dir, sql).dropna().itertuples(index=False)
    ):
        (history if is_before_cutoff else holdout)[buyer].add(product)
    for row in queries.recommend_products(spark, data_dir).collect():
        recommendations[row.customer_id].add(row.product_id)
    assert all(
        len(recommendations[buyer] - purchased) == 10
        for buyer, purchased in history.items()
    )

    popularity = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(popularity, key=lambda product: (-popularity[product], product))
    baseline = {
        buyer: [
            product
            for product in popular[: 10 + len(purchased)]
            if product not in purchased
        ][:10]
        for buyer, purchased in history.items()
    }
    hits, baseline_hits = (
        sum(not holdout[buyer].isdisjoint(top_products[buyer]) for buyer in history)
        for top_products in (recommendations, baseline)
    )
    assert hits > bar * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_top_k(spark):
    rng = Random(5)
    products = [f"P{n:02}" for n in range(30)]
    sizes = [30, 28, *[1, 3, 6] * 5]
    history = {f"C{n}": set(rng.sample(products, size)) for n, size in enumerate(sizes)}
    clusters = {buyer: n % 4 for n, buyer in enumerate(history)}

    def score(buyer: str, product: str) -> float:
        peers = [other for other in history if clusters[other] == clusters[buyer]]
        prior = (
            10
            * sum(product in purchased for purchased in history.values())
            / len(history)
        )
        return (sum(product in history[peer] for peer in peers) + prior) / (
            len(peers) + 10
        )

    expected = []
    for buyer, purchased in history.items():
        ranked = sorted(
            set(products) - purchased,
            key=lambda product: (-score(buyer, product), product),
        )
        expected += [
            (buyer, n + 1, product, score(buyer, product))
            for n, product in enumerate(ranked[:10])
        ]
    purchase_rows = [
        (buyer, product)
        for buyer, purchased in history.items()
        for product in purchased
    ]
    cluster_rows = [
        (buyer, clusters[buyer], len(purchased)) for buyer, purchased in history.items()
    ]
    recommendations = recommend.recommend(
        frame(spark, "customer_id string, product_id string", purchase_rows),
        frame(spark, "customer_id string, taste int, owned bigint", cluster_rows),
    )
    assert_rows(recommendations, expected)


def test_matching_finds_duplicates_without_shared_contact_details(spark):
    # The customers and their deliberately misspelled duplicate accounts are synthetic.
    rng = Random(6)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    def make_customer(
        customer_id: str, first: str, last: str, email: str, street: str
    ) -> dict:
        return customer(
            customer_id, first, last, f"{email}@x.test", None, (street, "", "", "")
        )

    documents = [
        make_customer(f"S{n}", "Ann", f"Lee{n % 5}xy", random_word(), random_word())
        for n in range(100)
    ]
    documents += [customer(None), customer("empty", None, "", address=None)]
    fuzzy_only_ids = set()
    for n in range(400):
        first, last, email, street = (
            random_word(),
            random_word(),
            random_word(),
            random_word(),
        )
        documents.append(make_customer(f"A{n}", first, last, email, street))
        if n < 200:
            variant = rng.choice(
                [last, last[1:], last.replace("e", "é").upper(), f" {last}x"]
            )
            if rng.random() < 0.5:
                email = random_word()
                fuzzy_only_ids.add(f"B{n}")
            documents.append(
                make_customer(
                    f"B{n}", first, variant, email, rng.choice([street, random_word()])
                )
            )
    matches = matching.match_customers(
        frame(spark, "customer_docs", stored(*documents))
    ).collect()
    assert all(row.person_id == row.customer_id.replace("B", "A") for row in matches)
    assert len(fuzzy_only_ids & {row.customer_id for row in matches}) > 0.9 * len(
        fuzzy_only_ids
    )


def test_matching_works_without_exact_matches_and_avoids_same_name_false_positives(
    spark,
):
    # The customers and their deliberately misspelled duplicate accounts are synthetic.
    rng, documents = Random(7), []

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    def random_address() -> tuple:
        return random_word(), random_word(), "MA", str(rng.randint(10_000, 99_999))

    for n in range(200):
        first = random_word()
        last = random_word()
        email = f"{random_word()}@x.test"
        documents.append(customer(f"A{n}", first, last, email, None, random_address()))
        documents.append(
            customer(
                f"B{n}",
                first,
                last[1:],
                email if n % 2 else None,
                None,
                random_address(),
            )
        )
    documents += [
        customer("M1", "Mary", "Okafor", None, "555 010 0000", random_address()),
        customer("M2", "Mary", "Lindqvist", None, "555 010 0000", random_address()),
        customer("J1", "John", "Smith", address=("1 Main St", "Boston", "MA", "02134")),
        customer("J2", "John", "Smith", address=("1 Main St", "Austin", "TX", "73301")),
    ]
    matches = matching.match_customers(
        frame(spark, "customer_docs", stored(*documents))
    )
    expected = [(f"B{n}", f"A{n}") for n in range(200)]
    assert_rows(matches.select("customer_id", "person_id"), expected)


def test_matching_finds_duplicates_when_shared_phone_is_masked(spark, medium_shop):
    documents = Shop(spark, medium_shop).customer_docs
    ids_by_phone = documents.groupBy(phone_key()).agg(
        F.sort_array(F.collect_set("customer_id"))
    )
    known_pairs = {
        tuple(ids) for phone, ids in ids_by_phone.collect() if phone and len(ids) == 2
    }
    matches = matching.match_customers(
        documents.withColumn("phone", F.lit(""))
    ).collect()
    matched_pairs = {(row.matched_customer_id, row.customer_id) for row in matches}
    assert len(matched_pairs & known_pairs) > 0.5 * len(known_pairs)
    assert len(matched_pairs) < 0.06 * documents.count()
    # Some true duplicates share no contact details, so this underestimates precision.
    person_ids = dict(
        resolve_identities(documents).select("customer_id", "person_id").collect()
    )
    assert sum(
        person_ids[left] == person_ids[right] for left, right in matched_pairs
    ) > 0.7 * len(matched_pairs)
