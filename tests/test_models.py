"""Tests that the models beat their baselines on holdout data, avoid leakage, and handle edge-case and empty tables."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from smeltery.models import forecast, late_shipments, product_lines
from smeltery.models.matching import (
    MATCH_THRESHOLD,
    customer_match_model,
    build_customer_profiles,
    build_master_records,
    score_pairs,
)
from smeltery.models.recommendations import product_recommendations
from smeltery.models.segments import customer_segments
from smeltery.plans.layers import open_layers
from smeltery.quality.identity import link_by_customer_number
from smeltery.runtime import create_literal_df, materialize
from smeltery.sources.raw import read_raw
from smeltery.sources.schemas import (
    CUSTOMER_DELTA,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
)
from tests import scoring
from tests.support import to_multiset, get_data_folder, fetch_sql_rows, write_raw


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_customer_segments_form_compact_clusters(spark):
    unexplained_variance, nearest_centroid_rate = scoring.compute_segment_scores(
        to_pandas(customer_segments(spark, get_data_folder("sf0.01")))
    )
    assert unexplained_variance <= 0.35 and nearest_centroid_rate >= 0.9


def test_late_shipment_model_meets_auc_and_calibration_thresholds(spark):
    orders_pdf = to_pandas(
        late_shipments.late_shipment_model(spark, get_data_folder("sf0.01"))
    )
    assert (
        scoring.compute_roc_auc(orders_pdf["is_late"], orders_pdf["late_probability"])
        >= 0.65
    )
    assert (
        abs(orders_pdf["late_probability"].mean() - orders_pdf["is_late"].mean())
        <= 0.03
    )


def test_product_line_model_beats_majority_class_baseline(spark):
    products_pdf = to_pandas(
        product_lines.product_line_model(spark, get_data_folder("sf0.01"))
    )
    accuracy, baseline = scoring.compute_product_line_accuracies(products_pdf)
    assert accuracy >= baseline + 0.15


def test_forecast_captures_yearly_seasonal_peak(spark):
    order_date = F.date_add(F.lit(forecast.TRAIN_START_DATE), F.col("id").cast("int"))
    order_count = F.when(
        (F.month(order_date) == 11) & F.dayofmonth(order_date).between(20, 23), 500
    ).otherwise(20)
    daily_df = (
        spark.range(1461)
        .select(F.lit("Road"), order_date, order_count)
        .toDF("product_line", "order_date", "actual_orders")
    )
    forecasts = forecast.forecast_orders(
        daily_df, forecast.FORECAST_START_DATE
    ).collect()
    assert sum(row.forecast_orders for row in forecasts) == pytest.approx(
        88 * 20 + 4 * 500, rel=0.03
    )


def test_late_shipment_model_distinguishes_large_line_counts(spark):
    def make_order_lines(order_number, line_count, ship_day):
        return [
            (order_number, date(2023, 5, 1), date(2023, 5, ship_day), date(2023, 5, 10))
        ] * line_count

    sales = [
        line
        for n in range(30)
        for line in make_order_lines(f"big{n}", 200, 12)
        + make_order_lines(f"small{n}", 25, 8)
    ]
    schema = "sls_ord_num string, sls_order_dt date, sls_ship_dt date, sls_due_dt date"
    orders_df = materialize(
        late_shipments.aggregate_orders(create_literal_df(spark, sales, schema))
    )
    risk_by_line_count = dict(
        late_shipments.predict_late_probabilities(orders_df, orders_df)
        .select("lines", "late_probability")
        .collect()
    )
    assert risk_by_line_count[25] < 0.1 and risk_by_line_count[200] > 0.9


def test_product_line_model_does_not_truncate_large_vocabulary(spark):
    tokens = F.transform(
        F.sequence(F.lit(1), F.lit(100)),
        lambda position: F.concat_ws("w", "id", position),
    )
    product_line = F.when(F.col("id") % 2 == 0, "Road").otherwise("Touring")
    generated_df = spark.range(3000).select(
        "id", F.array_join(tokens, " "), F.lit("AA_BB"), product_line
    )
    products_df = generated_df.toDF(
        "product_key", "product_name", "category_id", "product_line"
    )
    assert (
        product_lines.predict_product_lines(products_df, F.lit(True))
        .where("predicted_line = product_line")
        .count()
        == 3000
    )


def test_every_product_gets_a_label_seen_in_training(spark, small_folder):
    products = product_lines.product_line_model(spark, small_folder).collect()
    assert to_multiset(row[:2] for row in products) == to_multiset(
        fetch_sql_rows(small_folder, "dim_products", "product_key, product_line")
    )
    training_labels = {row.product_line for row in products if row.role == "train"} or {
        None
    }
    assert {row.predicted_line for row in products} <= training_labels


@pytest.mark.parametrize(
    "job",
    [
        customer_segments,
        late_shipments.late_shipment_model,
        product_lines.product_line_model,
        forecast.order_forecast,
    ],
)
def test_models_run_with_single_training_example(spark, tmp_path, job):
    folder = write_raw(
        tmp_path,
        crm_prd_info=[(1, "AA-BB-P1", None, 5, "M", None, None)],
        crm_sales_details=[
            (f"W{day}", "P1", 1, day, day, day, 20, 2, 10)
            for day in (20230101, 20241101)
        ],
    )
    assert not to_pandas(job(spark, folder)).dropna().empty


def test_holdout_labels_do_not_leak_into_predictions(spark):
    layers = open_layers(spark, get_data_folder("sf0.001"))

    is_before_cutoff = F.col("order_date") < forecast.FORECAST_START_DATE
    date_bounds = (
        forecast.TRAIN_START_DATE,
        forecast.FORECAST_START_DATE,
        forecast.FORECAST_END_DATE,
    )
    daily_df = materialize(
        forecast.daily_orders(layers.sales_with(product=["product_line"]), *date_bounds)
    )
    perturbed_df = daily_df.withColumn(
        "actual_orders", F.when(is_before_cutoff, F.col("actual_orders")).otherwise(999)
    )
    totals = [
        forecast.forecast_orders(df, forecast.FORECAST_START_DATE)
        .agg(F.sum("forecast_orders"))
        .first()[0]
        for df in (daily_df, perturbed_df)
    ]
    assert totals[0] == pytest.approx(totals[1])

    orders_df = materialize(late_shipments.aggregate_orders(layers.silver(SALES)))
    both_labels_df = orders_df.union(orders_df.withColumn("is_late", ~F.col("is_late")))
    scored_df = late_shipments.predict_late_probabilities(
        orders_df.where(is_before_cutoff), both_labels_df
    )
    assert (
        scored_df.select("order_number", "late_probability").distinct().count()
        == orders_df.count()
    )

    is_training = F.col("product_key") % 2 == 0
    masked_df = layers.dim_products.withColumn(
        "product_line", F.when(is_training, F.col("product_line"))
    )
    original_pred_df, masked_pred_df = (
        product_lines.predict_product_lines(df, is_training)
        for df in (layers.dim_products, masked_df)
    )
    assert to_multiset(original_pred_df.drop("product_line")) == to_multiset(
        masked_pred_df.drop("product_line")
    )


def generate_registrations(num_people=600):
    """Generate customers. A third have a duplicate at id + 1000, usually with a new number and often with a typo."""
    rng = random.Random(6)

    def generate_name(num_syllables):
        return "".join(
            rng.choices(
                ["ka", "lo", "mir", "tes", "bru", "fen", "dal"], k=num_syllables
            )
        )

    tables = {"crm_cust_info": [], "erp_cust_az12": [], "erp_loc_a101": []}
    for person_id in range(num_people):
        first_name = generate_name(2)
        last_name = generate_name(3)
        country = rng.choice(["DE", "US", "Chile", "Japan"])
        birthdate = date(1950, 1, 1) + timedelta(rng.randrange(18_000))
        gender = rng.choice("FM")
        records = [(person_id, f"K{person_id}", last_name)]
        if person_id % 3 == 0:
            customer_number = (
                f"K{person_id}" if person_id % 12 == 0 else f"N{person_id}"
            )
            records.append(
                (
                    person_id + 1000,
                    customer_number,
                    rng.choice([last_name, last_name + "x"]),
                )
            )
        for customer_id, customer_number, last_name_variant in records:
            tables["crm_cust_info"].append(
                (
                    customer_id,
                    customer_number,
                    first_name,
                    last_name_variant,
                    "S",
                    gender,
                    date(2020, 1, 1),
                )
            )
            tables["erp_cust_az12"].append((customer_number, birthdate, None))
            tables["erp_loc_a101"].append((customer_number, country))
    return tables


def test_duplicate_registrations_are_merged(spark, tmp_path):
    masters = customer_match_model(
        spark, write_raw(tmp_path, **generate_registrations())
    ).collect()
    predicted_pairs = {
        (row.master_id, row.customer_id)
        for row in masters
        if row.master_id != row.customer_id
    }
    true_pairs = {(person_id, person_id + 1000) for person_id in range(0, 600, 3)}
    unlabelled_pairs = {pair for pair in true_pairs if pair[0] % 12}
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & unlabelled_pairs) >= 0.95 * len(unlabelled_pairs)


def test_matching_tolerates_conflicting_erp_rows_and_transposed_letters(
    spark, tmp_path
):
    tables = generate_registrations()
    birthdate = date(1971, 3, 4)
    for customer_id, last_name in enumerate(
        ["Ravensmoor", "Ravensmoor", "Quastenberg", "Quastenbreg"], start=5000
    ):
        tables["crm_cust_info"].append(
            (
                customer_id,
                f"Z{customer_id}",
                "Ilse",
                last_name,
                "S",
                "F",
                date(2020, 1, 1),
            )
        )
        tables["erp_cust_az12"].append(
            (f"Z{customer_id}", birthdate + timedelta(customer_id // 2 % 2), None)
        )
        tables["erp_loc_a101"].append((f"Z{customer_id}", "Chile"))
    tables["erp_cust_az12"].append(("Z5001", date(1999, 9, 9), None))
    tables["erp_loc_a101"].append(("Z5001", "US"))
    masters = (
        customer_match_model(spark, write_raw(tmp_path, **tables))
        .where("customer_id >= 5000")
        .collect()
    )
    assert {row.customer_id: row.master_id for row in masters} == {
        5000: 5000,
        5001: 5000,
        5002: 5002,
        5003: 5002,
    }
    assert {
        (row.birthdate, row.country) for row in masters if row.master_id == 5000
    } == {(birthdate, "Chile")}


def test_matching_recovers_holdout_links(spark):
    folder = get_data_folder("sf0.1")
    customers_df = read_raw(spark, folder, CUSTOMERS, CUSTOMER_DELTA)
    layers = open_layers(spark, folder)
    profiles_df = materialize(
        build_customer_profiles(
            customers_df, layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)
        )
    )
    links_df = materialize(link_by_customer_number(customers_df).distinct())
    is_holdout = F.xxhash64("node_a") % 2 == 0
    matches_df = score_pairs(profiles_df, links_df.where(~is_holdout)).where(
        F.col("probability") >= MATCH_THRESHOLD
    )
    master_ids = dict(
        build_master_records(profiles_df, matches_df)
        .select("customer_id", "master_id")
        .collect()
    )
    recovered = [
        master_ids[id_a] == master_ids[id_b]
        for id_a, id_b in links_df.where(is_holdout).collect()
    ]
    assert sum(recovered) >= 0.8 * len(recovered) > 100


def test_each_customer_id_maps_to_one_master_record(spark, as_if_large, small_folder):
    masters = customer_match_model(spark, small_folder).collect()
    assert to_multiset((row.customer_id,) for row in masters) == to_multiset(
        fetch_sql_rows(small_folder, "stable_customer_keys", "customer_id")
    )
    cluster_sizes = to_multiset((row.master_id,) for row in masters)
    assert all(
        row.master_id <= row.customer_id
        and row.cluster_size == cluster_sizes[row.master_id,]
        for row in masters
    )
