"""Explicit schemas for every table. Types are never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TIME = "timestamp_ntz"

CUSTOMER = "customer_id"
PERSON = "customer_unique_id"
PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
CATEGORY = "product_category_name_english"
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")

_ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": TIME,
    "order_approved_at": TIME,
    "order_delivered_carrier_date": TIME,
    "order_delivered_customer_date": TIME,
    "order_estimated_delivery_date": TIME,
}

# Column names match the source export, including the misspelling "lenght".
COLUMNS: dict[str, dict[str, str]] = {
    "shop_orders": _ORDER_COLUMNS,
    "order_items": {
        "order_id": "string",
        "order_item_id": "smallint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "smallint",
        "payment_type": "string",
        "payment_installments": "smallint",
        "payment_value": MONEY,
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "smallint",
        "product_description_lenght": "smallint",
        "product_photos_qty": "smallint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translations": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "order_updates": {"update_id": "bigint", "exported_at": TIME, **_ORDER_COLUMNS},
    "item_export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

ITEMS, PAYMENTS, REVIEWS = LINE_TABLES = (
    "order_items",
    "order_payments",
    "order_reviews",
)
ORDER_TABLES = ("shop_customers", "shop_orders", *LINE_TABLES)
CATALOGUE_TABLES = ("products", "sellers", "category_translations")

# Source tables of the denormalized order fact table, in output column order.
FACT_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "shop_customers",
    "sellers",
    "category_translations",
)
SOURCE_TABLES = (*FACT_TABLES, "geolocation")

FACT_COLUMNS = {
    column: dtype
    for table in FACT_TABLES
    for column, dtype in COLUMNS[table].items()
    if column not in REVIEW_COMMENTS
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
