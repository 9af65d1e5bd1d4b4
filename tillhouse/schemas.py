"""Schemas for the input tables and the output tables consumed by other teams."""

from datetime import date

# The day after the shop's accounting period ends. The default as-of date for reports.
CLOSING_DATE = date(2025, 1, 1)

PRICE_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(38,6)"

LINE_COLUMNS = (
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
)
LINE_SCHEMA = (
    "invoiceno string, stockcode string, description string, quantity int, "
    f"invoicedate timestamp_ntz, unitprice {PRICE_TYPE}, customerid string, country string"
)

INPUT_SCHEMAS = {
    "user_purchases": f"purchaseid bigint, {LINE_SCHEMA}",
    "purchase_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, purchaseid bigint, {LINE_SCHEMA}"
    ),
    "purchase_csv": "object_key string, record_no bigint, record_bytes binary",
    "object_arrivals": "object_key string, arrived_at timestamp_ntz",
    "positive_reviews": "cid string, positive_review int",
    "reviews_raw": (
        "review_id bigint, cid string, review_text string, "
        "reviewed_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "review_labels": "review_id bigint, liked boolean, holdout boolean",
    "review_keywords": "keyword string, weight int",
}

BEHAVIOR_METRIC_SCHEMA = f"cid string, amount_spent {MONEY_TYPE}, review_score bigint, review_count bigint, insert_date date"
