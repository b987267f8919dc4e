"""Schemas and validation rules for the five retail datasets.

Rule order and error messages are part of the output contract: a rejected row gets the message of
the first rule it fails, and audit records count rows by message.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillworks.operators.frames import union_with_label
from tillworks.operators.rules import (
    Dataset,
    NotBlank,
    Parses,
    Positive,
    References,
    Unique,
)
from tillworks.session import map_concurrently

CUSTOMERS = Dataset(
    name="customers",
    columns=("customer_id", "customer_name", "city", "state", "signup_date"),
    rules=(
        NotBlank("customer_id"),
        NotBlank("customer_name"),
        NotBlank("signup_date"),
        Parses("signup_date", "date"),
        Unique(("customer_id",)),
    ),
)

PRODUCTS = Dataset(
    name="products",
    columns=("product_id", "product_name", "category", "price"),
    rules=(
        NotBlank("product_id", message="product_id is null"),
        NotBlank("product_name", message="product_name is null"),
        NotBlank("price", message="price is null"),
        Parses("price", "double"),
        Positive("price", message="price must be > 0"),
        Unique(("product_id",)),
    ),
)

STORES = Dataset(
    name="stores",
    columns=("store_id", "store_name", "city", "state", "region"),
    rules=(
        NotBlank("store_id"),
        NotBlank("store_name"),
        NotBlank("region"),
        Unique(("store_id",)),
    ),
)

ORDERS = Dataset(
    name="orders",
    columns=("order_id", "customer_id", "store_id", "order_date", "status"),
    optional=("status",),
    rules=(
        NotBlank("order_id"),
        NotBlank("customer_id"),
        NotBlank("store_id"),
        NotBlank("order_date"),
        Parses("order_date", "date"),
        Unique(("order_id",)),
        References("customer_id", "customers"),
        References("store_id", "stores"),
    ),
)

ORDER_ITEMS = Dataset(
    name="order_items",
    columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    rules=(
        NotBlank("order_item_id"),
        NotBlank("order_id"),
        NotBlank("product_id"),
        NotBlank("quantity"),
        NotBlank("unit_price"),
        Parses("quantity", "int"),
        Positive("quantity"),
        Parses("unit_price", "double"),
        Positive("unit_price"),
        Unique(("order_item_id",)),
        References("order_id", "orders"),
        References("product_id", "products"),
    ),
)

# Parents come before their children; datasets within a tier are independent of each other.
DEPENDENCY_TIERS = ((CUSTOMERS, PRODUCTS, STORES), (ORDERS,), (ORDER_ITEMS,))
DATASETS = tuple(dataset for tier in DEPENDENCY_TIERS for dataset in tier)
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def get_parent_datasets(dataset: Dataset) -> list[Dataset]:
    return [DATASETS_BY_NAME[rule.parent] for rule in dataset.references]


def union_per_dataset(
    build: Callable[[Dataset], DataFrame], datasets: Iterable[Dataset] = DATASETS
) -> DataFrame:
    """Union ``build(dataset)`` for each dataset, with the dataset name in a leading ``dataset`` column."""
    return union_with_label(
        "dataset",
        dict(
            map_concurrently(lambda dataset: (dataset.name, build(dataset)), datasets)
        ),
    )


def union_per_foreign_key(build: Callable[[Dataset, Dataset], DataFrame]) -> DataFrame:
    """Stack ``build(child, parent)`` of every foreign key, named like ``orders.store_id`` in ``relation``."""
    pairs = [
        (child, parent) for child in DATASETS for parent in get_parent_datasets(child)
    ]
    names = [f"{child.name}.{parent.id_column}" for child, parent in pairs]
    return union_with_label(
        "relation", dict(zip(names, map_concurrently(lambda pair: build(*pair), pairs)))
    )
