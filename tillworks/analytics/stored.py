"""Registry of analyses that depend only on the sales fact, so they can run on the stored table instead of raw data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.analytics import prices, products, regions, trends
from tillworks.plans.reports import REPORTS

FACT_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    **REPORTS,
    "store_monthly_growth": trends.monthly_growth,
    "daily_sales_moving_average": trends.moving_averages,
    "top_products_per_region": regions.best_sellers,
    "approx_order_value_quantiles": regions.order_value_quantiles,
    "unit_price_outliers": prices.price_outliers,
    "category_price_elasticity": prices.elasticities,
    "monthly_price_volume": prices.price_and_volume,
    "product_abc_classes": products.abc_classes,
    "product_pair_affinity": lambda fact: products.compute_pair_lift(
        products.baskets(fact)
    ),
    "frequent_product_sets": lambda fact: products.find_frequent_bundles(
        products.baskets(fact)
    ),
    "product_copurchase_rank": lambda fact: products.compute_product_pagerank(
        products.build_grouped_baskets(fact)
    ),
}
