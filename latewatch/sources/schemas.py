"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

GEO_ZIP = "geolocation_zip_code_prefix"
GEO_LAT = "geolocation_lat"
GEO_LNG = "geolocation_lng"
GEO_CITY = "geolocation_city"
GEO_STATE = "geolocation_state"


@dataclass(frozen=True)
class TableSchema:
    """A table name and an ordered mapping of column names to SQL types."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


ORDERS = TableSchema(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        PURCHASED_AT: "timestamp_ntz",
        APPROVED_AT: "timestamp_ntz",
        SHIPPED_AT: "timestamp_ntz",
        DELIVERED_AT: "timestamp_ntz",
        ESTIMATED_DELIVERY_AT: "timestamp_ntz",
    },
)
CUSTOMERS = TableSchema(
    "shop_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
)
SELLERS = TableSchema(
    "shop_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
)
GEOLOCATION = TableSchema(
    "geolocation",
    {
        GEO_ZIP: "bigint",
        GEO_LAT: "double",
        GEO_LNG: "double",
        GEO_CITY: "string",
        GEO_STATE: "string",
    },
)
HOLIDAYS = TableSchema(
    "holiday_calendar",
    {"holiday_date": "date", "holiday_name": "string", "holiday_state": "string"},
)
EXPORT_LINES = TableSchema(
    "export_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    },
)
ORDER_UPDATES = TableSchema(
    "order_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **ORDERS.types,
    },
)
SCENARIO_REQUESTS = TableSchema(
    "scenario_requests",
    {
        "scenario_id": "string",
        "submitted_at": "timestamp_ntz",
        "promised_lead_days": "double",
        "purchase_hour": "int",
        "is_holiday": "int",
        "day_of_week": "string",
        "month_name": "string",
        "customer_state": "string",
        "customer_zip_prefix": "string",
        "seller_state": "string",
        "seller_city": "string",
        "seller_zip_prefix": "string",
    },
)
SCORE_LOG = TableSchema(
    "score_log",
    {
        "order_id": "string",
        "model_name": "string",
        "feature_set": "string",
        "split_name": "string",
        "probability": "double",
    },
)
SAVED_RUNS = TableSchema(
    "saved_runs",
    {
        "run_id": "bigint",
        "saved_at": "timestamp_ntz",
        "best_model_name": "string",
        "best_threshold": "double",
        "results_json": "string",
        "importances": "array<struct<feature:string,importance:double>>",
    },
)
