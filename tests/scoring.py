"""Model evaluation metrics on held-out data, computed independently of the library's implementation."""

import numpy as np
import pandas as pd

from tests.support import fetch_sql_rows


def compute_segment_scores(customers_df: pd.DataFrame) -> tuple[float, float]:
    """Return the within-segment fraction of variance and the fraction of points assigned to their nearest centroid."""
    log_rfm = np.log1p(
        customers_df[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).fillna(0)
    centroids = features.groupby(customers_df["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(customers_df["segment"])
    ]
    return (
        assigned_sq_distances.sum() / (features.to_numpy() ** 2).sum(),
        (assigned_sq_distances == sq_distances.min(axis=1)).mean(),
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example scores above a negative one."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def compute_product_line_accuracies(products_df: pd.DataFrame) -> tuple[float, float]:
    """Return the test-set accuracy of the model and of a majority-class baseline."""
    test_df = products_df[products_df["role"] == "test"]
    majority_class = products_df.loc[
        products_df["role"] == "train", "product_line"
    ].mode()[0]
    return (test_df["predicted_line"] == test_df["product_line"]).mean(), (
        test_df["product_line"] == majority_class
    ).mean()


def compute_forecast_errors(
    forecast_df: pd.DataFrame, folder: str
) -> tuple[float, float]:
    """Return the MAE of the forecast and of a baseline: each product line's daily mean over the training period."""
    history_df = pd.DataFrame(
        fetch_sql_rows(folder, "daily_orders"), columns=["line", "day", "orders"]
    )
    daily_means = (
        history_df[history_df["day"] < forecast_df["order_date"].min()]
        .groupby("line")["orders"]
        .mean()
    )
    forecasts = (
        forecast_df["forecast_orders"],
        forecast_df["product_line"].map(daily_means),
    )
    return tuple(
        (forecast - forecast_df["actual_orders"]).abs().mean() for forecast in forecasts
    )


def load_purchase_history(
    folder: str,
) -> tuple[dict[int, set[str]], dict[int, set[str]]]:
    """Return each customer's products before the cutoff, and those that returning customers first bought after it."""
    past_purchases: dict[int, set[str]] = {}
    later_purchases: dict[int, set[str]] = {}
    for customer_id, product, is_past in fetch_sql_rows(folder, "purchases"):
        (past_purchases if is_past else later_purchases).setdefault(
            customer_id, set()
        ).add(product)
    new_purchases = {
        customer_id: later_purchases[customer_id] - past_purchases[customer_id]
        for customer_id in past_purchases.keys() & later_purchases.keys()
    }
    return past_purchases, {
        customer_id: products
        for customer_id, products in new_purchases.items()
        if products
    }


def compute_hit_rates(
    recommendations_df: pd.DataFrame, folder: str
) -> tuple[float, float]:
    """Return the hit rate among returning customers for the recommendations and for a top-10 best-seller baseline."""
    past_purchases, new_purchases = load_purchase_history(folder)
    buyer_counts = (
        pd.Series(
            [product for products in past_purchases.values() for product in products]
        )
        .value_counts()
        .to_dict()
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = (
        recommendations_df.groupby("customer_id")["product_number"].agg(set).to_dict()
    )

    def recommend_best_sellers(customer_id: int) -> list[str]:
        return [
            product
            for product in ranked_products[: 10 + len(past_purchases[customer_id])]
            if product not in past_purchases[customer_id]
        ][:10]

    hits = [
        bool(products & recommended.get(customer_id, set()))
        for customer_id, products in new_purchases.items()
    ]
    baseline_hits = [
        not products.isdisjoint(recommend_best_sellers(customer_id))
        for customer_id, products in new_purchases.items()
    ]
    return np.mean(hits), np.mean(baseline_hits)
