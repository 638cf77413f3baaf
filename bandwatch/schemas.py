"""Input table schemas, as mappings from column name to SQL type. Timestamps are in UTC."""

Schema = dict[str, str]

RAW_DECIMAL = "decimal(38,18)"
STORED_DECIMAL = "decimal(18,2)"

# The metric that bands apply to, in percentage points.
CHANGE_COLUMN = "price_change_percentage_24h"

# Fields loaded from each listing record.
QUOTE_FIELDS: Schema = {
    "symbol": "string",
    "name": "string",
    "image": "string",
    "current_price": RAW_DECIMAL,
    "market_cap": RAW_DECIMAL,
    "market_cap_rank": "int",
    "total_volume": RAW_DECIMAL,
    "high_24h": RAW_DECIMAL,
    "low_24h": RAW_DECIMAL,
    "price_change_24h": RAW_DECIMAL,
    CHANGE_COLUMN: RAW_DECIMAL,
    "last_updated": "string",
}

FEED_SCHEMA: Schema = {
    "seq": "bigint",
    "batch_id": "bigint",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "asset_id": "string",
    **QUOTE_FIELDS,
}

RESPONSE_SCHEMA: Schema = {
    "response_id": "bigint",
    "fetch_id": "bigint",
    "run_date": "date",
    "vs_currency": "string",
    "page_no": "int",
    "fetched_at": "timestamp_ntz",
    "status_code": "int",
    "body": "string",
}

LISTING_RECORD_SCHEMA: Schema = {
    "response_id": "bigint",
    "pos": "int",
    "run_date": "date",
    "asset_id": "string",
    **QUOTE_FIELDS,
}

# The daily snapshot table: one row per symbol and day, keyed by id.
SNAPSHOT_SCHEMA: Schema = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "image_url": "string",
    "current_price": STORED_DECIMAL,
    "market_cap": "bigint",
    "market_cap_rank": "int",
    "total_volume": "bigint",
    "high_24h": STORED_DECIMAL,
    "low_24h": STORED_DECIMAL,
    "price_change_24h": STORED_DECIMAL,
    CHANGE_COLUMN: STORED_DECIMAL,
    "last_updated": "timestamp_ntz",
    "inserted_at": "date",
}

# Maximum length of each text column in the snapshot table, in UTF-8 bytes.
SNAPSHOT_MAX_TEXT_BYTES = {"id": 50, "symbol": 10, "name": 50, "image_url": 255}

BAND_SCHEMA: Schema = {"symbol": "string", "min_t": "double", "max_t": "double"}

CONFIG_SCHEMA: Schema = {
    "config_id": "bigint",
    "to_email": "string",
    "saved_at": "timestamp_ntz",
    "body": "string",
}

MAIL_ATTEMPT_SCHEMA: Schema = {
    "attempt_id": "bigint",
    "alert_key": "string",
    "to_email": "string",
    "attempted_at": "timestamp_ntz",
    "status_code": "int",
    "error_text": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
