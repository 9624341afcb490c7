"""Declared schemas of the four inputs.

Timestamps are wall-clock values without a time zone, so they are read as
TIMESTAMP_NTZ and no session time zone can move a visit to another day.
Ids are text (lead numbers keep leading zeros); money and CRM stages are
64-bit integers.
"""

from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("learning_format", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

ADS_SCHEMA = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# Columns the reports read, with the type each must have.
REQUIRED_COLUMNS = {
    "sessions": {
        "visitor_id": T.StringType(),
        "visit_date": T.TimestampNTZType(),
        "source": T.StringType(),
        "medium": T.StringType(),
        "campaign": T.StringType(),
    },
    "leads": {
        "visitor_id": T.StringType(),
        "lead_id": T.StringType(),
        "amount": T.LongType(),
        "created_at": T.TimestampNTZType(),
        "closing_reason": T.StringType(),
        "learning_format": T.StringType(),
        "status_id": T.LongType(),
    },
    "ads": {
        "utm_source": T.StringType(),
        "utm_medium": T.StringType(),
        "utm_campaign": T.StringType(),
        "campaign_date": T.TimestampNTZType(),
        "daily_spent": T.LongType(),
    },
}

# Columns without which a row cannot be reported.
NEVER_NULL_COLUMNS = {
    "sessions": ["visitor_id", "visit_date", "source"],
    "leads": ["lead_id", "created_at", "status_id"],
    "ads": ["utm_source", "utm_medium", "campaign_date"],
}

MART_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)
