"""Typed schemas at the storage boundaries."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clickyield.functions.money import MONEY

# The raw click log as the tracking server delivers it.
CLICK_LOG = StructType(
    [
        StructField("click_id", LongType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("product_asin", StringType()),
        StructField("product_price", DoubleType()),
        StructField("device_type", StringType()),
        StructField("utm_source", StringType()),
        StructField("utm_medium", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("landing_url", StringType()),
    ]
)

CLICK_TEXT_COLUMNS = [f.name for f in CLICK_LOG.fields if isinstance(f.dataType, StringType)]

# Warehouse tables: required columns first, then optional ones (present in
# warehouses that track them) with their types.
PARTNERS_REQUIRED = {"partner_id": LongType(), "partner_name": StringType(), "vertical": StringType()}
PARTNERS_OPTIONAL = {"tier": StringType()}
CAMPAIGNS_REQUIRED = {
    "campaign_id": LongType(),
    "partner_id": LongType(),
    "campaign_name": StringType(),
    "landing_page_variant": StringType(),
}
CAMPAIGNS_OPTIONAL = {"vertical": StringType(), "start_date": DateType(), "end_date": DateType()}
TRAFFIC_REQUIRED = {
    "campaign_id": LongType(),
    "date": DateType(),
    "device_type": StringType(),
    "channel": StringType(),
    "impressions": LongType(),
    "clicks": LongType(),
}
TRAFFIC_OPTIONAL = {"traffic_id": LongType()}
CONVERSIONS_REQUIRED = {
    "campaign_id": LongType(),
    "date": DateType(),
    "orders": LongType(),
    "revenue": MONEY,
    "commission_paid": MONEY,
}
CONVERSIONS_OPTIONAL = {"conversion_id": LongType(), "new_customer_flag": BooleanType()}

FACT_COLUMNS = [
    "date",
    "campaign_id",
    "device_type",
    "channel",
    "clicks",
    "impressions",
    "orders",
    "revenue",
    "commission_paid",
    "partner_name",
    "vertical",
    "campaign_name",
    "landing_page_variant",
]

MEASURES = ["impressions", "clicks", "orders", "revenue", "commission_paid"]
