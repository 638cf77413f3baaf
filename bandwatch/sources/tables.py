"""Input tables in a data directory, each stored as ``<name>.parquet`` and read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch import schemas

TABLE_SCHEMAS = {
    "market_feed": schemas.FEED_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "market_history": schemas.SNAPSHOT_SCHEMA,
    "alert_bands": schemas.BAND_SCHEMA,
    "alert_configs": schemas.CONFIG_SCHEMA,
    "mail_attempts": schemas.MAIL_ATTEMPT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
