"""Test the models against exact solutions and held-out outcomes, and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import Star, Warehouse
from salesmart.models import queries
from salesmart.models.forecast import forecast_regional_revenue
from salesmart.models.missing_revenue import estimate_missing_revenue
from salesmart.models.price_index import rep_price_index
from salesmart.models.recommendations import recommend_products
from salesmart.plain_sql import statement
from salesmart.sources.tables import RAW_TRANSACTIONS
from tests.support import TUESDAY, assert_same_rows, collect_sorted_rows, run_sql, sale


def read_denormalized_sales(folder, *required_columns):
    """Return facts joined to their dimensions, dropping rows with nulls in `required_columns`."""
    columns, rows = run_sql(folder, statement("wide_sales"))
    return pd.DataFrame(rows, columns=columns).dropna(subset=list(required_columns))


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.rep_price_index,
        queries.forecast_regional_revenue,
        queries.estimate_missing_revenue,
        queries.recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def assert_solves_the_normal_equations(facts):
    deals_pdf = (
        facts.where("units_sold > 0")
        .toPandas()
        .dropna(subset=["rep_id", "product_key"])
    )
    rep_codes, rep_ids = pd.factorize(deals_pdf.rep_id)
    effect_indices = np.stack(
        [rep_codes, len(rep_ids) + pd.factorize(deals_pdf.product_key)[0]]
    )
    log_price = np.log(deals_pdf.revenue_usd / deals_pdf.units_sold).to_numpy()
    gram_matrix = np.eye(effect_indices.max() + 1)
    np.add.at(gram_matrix, (effect_indices[:, None], effect_indices[None, :]), 1)
    rhs = np.bincount(effect_indices.ravel(), np.tile(log_price - log_price.mean(), 2))
    rep_effects = np.linalg.solve(gram_matrix, rhs)[: len(rep_ids)]

    actual_pdf = rep_price_index(facts).toPandas().set_index("rep_id")
    assert actual_pdf.deals.to_dict() == deals_pdf.rep_id.value_counts().to_dict()
    expected = np.exp(rep_effects - rep_effects.mean())
    assert actual_pdf.price_index[rep_ids].to_numpy() == pytest.approx(
        expected, rel=1e-3
    )


def test_price_indices_match_closed_form_solution(spark, folder):
    assert_solves_the_normal_equations(Star.open(spark, folder).facts)


def test_price_indices_converge_when_reps_share_few_products(star_of):
    disjoint_deals = [
        (rep, rep, 10.0**rep) for rep in range(4) for _ in range(60 * rep + 1)
    ]
    deals = [*disjoint_deals, (0, 1, 3.0), (1, 2, 500.0)]
    sales = [
        {"rep_id": str(rep), "product_sku": str(sku), "revenue_usd": revenue}
        for rep, sku, revenue in deals
    ]
    assert_solves_the_normal_equations(star_of(*sales).facts)


def test_forecast_covers_every_region_and_day(spark, folder):
    forecast_pdf = queries.forecast_regional_revenue(spark, folder).toPandas()
    sales_pdf = read_denormalized_sales(folder, "region_name", "date")
    daily_revenue = sales_pdf.groupby(["region_name", "date"]).revenue_usd.sum()
    expected = [
        (
            region,
            date(2025, 6, day),
            daily_revenue.get((region, date(2025, 6, day)), 0.0),
        )
        for region in set(sales_pdf.region_name[sales_pdf.date <= date(2025, 6, 2)])
        for day in range(3, 31)
    ]
    assert_same_rows(
        [row[:3] for row in forecast_pdf.itertuples(index=False)], expected
    )
    assert forecast_pdf.forecast_revenue.between(0, 1e12).all()


@pytest.mark.parametrize(
    "cutoff", [date(2025, 6, 2), date(2025, 2, 3), date(2024, 8, 14)]
)
def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample, cutoff):
    forecast_pdf = queries.forecast_regional_revenue(
        spark, large_sample, cutoff
    ).toPandas()
    sales_pdf = read_denormalized_sales(large_sample, "region_name", "date")
    recent_pdf = sales_pdf[[0 <= (cutoff - day).days < 28 for day in sales_pdf.date]]
    baseline = forecast_pdf.region_name.map(
        recent_pdf.groupby("region_name").revenue_usd.sum() / 28
    ).fillna(0)
    forecast_error = (
        (forecast_pdf.forecast_revenue - forecast_pdf.actual_revenue).abs().sum()
    )
    assert forecast_error <= 0.9 * (baseline - forecast_pdf.actual_revenue).abs().sum()


def test_four_year_old_sale_affects_forecast(star_of):
    recent_sales = [{"date": date(2025, 5, day)} for day in range(1, 29)]
    forecasts = [
        forecast_regional_revenue(
            star_of(*recent_sales, {"date": date(2021, 5, day)}), date(2025, 5, 28)
        )
        for day in (3, 4)
    ]
    assert collect_sorted_rows(forecasts[0]) != collect_sorted_rows(forecasts[1])


@pytest.mark.parametrize("model", [forecast_regional_revenue])
def test_raises_when_fit_does_not_converge(spark, sample, monkeypatch, model):
    monkeypatch.setattr(f"{model.__module__}.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        model(Star.open(spark, sample), date(2025, 3, 31))


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_revenue_estimates_halve_median_price_baseline_error(spark, request, size):
    folder = request.getfixturevalue(size)
    estimates_pdf = queries.estimate_missing_revenue(spark, folder).toPandas()
    raw_pdf = pd.read_parquet(f"{folder}/raw_transactions.parquet").query(
        "units_sold > 0"
    )
    training_pdf = raw_pdf[raw_pdf.batch_at < raw_pdf.batch_at.max()].query(
        "0 < revenue_usd < 1e6"
    )
    baseline = (
        estimates_pdf.units_sold
        * (training_pdf.revenue_usd / training_pdf.units_sold).median()
    )

    def median_relative_error(estimate):
        return (estimate / estimates_pdf.sound_revenue - 1).abs().median()

    assert len(estimates_pdf) == (raw_pdf.batch_at == raw_pdf.batch_at.max()).sum()
    assert median_relative_error(
        estimates_pdf.estimated_revenue
    ) <= 0.5 * median_relative_error(baseline)


def test_sales_with_units_get_estimates_unless_no_valid_training_data(batches):
    latest_sales = [
        sale("known", units_sold=4, revenue_usd=None, batch_at=TUESDAY),
        sale("unseen", product_sku="new", channel=None, rep_id="new", batch_at=TUESDAY),
        sale(None, product_sku=None, revenue_usd=-5.0, batch_at=TUESDAY),
        sale("no units", units_sold=0, batch_at=TUESDAY),
    ]

    def get_estimates(*training_sales):
        rows = estimate_missing_revenue(
            batches(*training_sales, *latest_sales)
        ).collect()
        return {row.transaction_id: row.estimated_revenue for row in rows}

    expected = pytest.approx({"known": 200, "unseen": 100, None: 100}, rel=0.002)
    assert get_estimates(sale(), sale(), sale(revenue_usd=10_000.0)) == expected
    assert get_estimates(sale(product_sku=None)) == expected
    assert get_estimates(sale(revenue_usd=0.0)) == {
        "known": None,
        "unseen": None,
        None: None,
    }


def test_revenue_estimates_have_no_target_leakage(spark, awkward):
    raw_df = Warehouse.open(spark, awkward).read(RAW_TRANSACTIONS)
    modified_df = raw_df.withColumn(
        "revenue_usd", F.expr("if(month(batch_at) = 7, 3.0, revenue_usd)")
    )
    original_estimates_df, modified_estimates_df = (
        estimate_missing_revenue(df).drop("sound_revenue")
        for df in (raw_df, modified_df)
    )
    assert_same_rows(
        collect_sorted_rows(original_estimates_df),
        collect_sorted_rows(modified_estimates_df.where("estimated_revenue > 0")),
    )


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, folder
):
    recommendations_pdf = queries.recommend_products(spark, folder).toPandas()
    sales_pdf = read_denormalized_sales(folder, "customer_id", "product_sku", "date")
    is_history = sales_pdf.date < date(2025, 1, 1)
    past_purchases = sales_pdf[is_history].groupby("customer_id").product_sku.agg(set)
    holdout_purchases = (
        sales_pdf[~is_history].groupby("customer_id").product_sku.agg(set).to_dict()
    )
    buyer_counts = sales_pdf[is_history].groupby("product_sku").customer_id.nunique()
    skus_by_popularity = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )

    recs_by_customer = (
        recommendations_pdf.sort_values("position")
        .groupby("customer_id")
        .agg(list)
        .to_dict("index")
    )
    assert set(recs_by_customer) <= set(past_purchases.index) and set(
        recommendations_pdf.product_sku
    ) <= set(skus_by_popularity)
    baseline_hits = 0
    for customer, history in past_purchases.items():
        positions, skus, hits = (
            recs_by_customer[customer].values()
            if customer in recs_by_customer
            else ([], [], [])
        )
        assert positions == list(
            range(1, min(5, len(skus_by_popularity) - len(history)) + 1)
        )
        assert len(set(skus) - history) == len(positions)
        assert hits == [sku in holdout_purchases.get(customer, ()) for sku in skus]
        best_sellers = [
            sku for sku in skus_by_popularity[: len(history) + 5] if sku not in history
        ][:5]
        baseline_hits += any(
            sku in holdout_purchases.get(customer, ()) for sku in best_sellers
        )
    if len(past_purchases) >= 5_000:
        assert (
            recommendations_pdf.groupby("customer_id").bought_later.any().sum()
            > baseline_hits
        )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast_regional_revenue, "actual_revenue"),
        (recommend_products, "bought_later"),
    ],
)
def test_facts_after_cutoff_do_not_affect_predictions(spark, sample, model, outcome):
    full_star = Star.open(spark, sample)
    cutoff = date(2024, 10, 31)
    truncated_star = full_star.where(F.col("date_key") <= 20241031)
    assert_same_rows(
        *(
            collect_sorted_rows(model(star, cutoff).drop(outcome))
            for star in (full_star, truncated_star)
        )
    )
