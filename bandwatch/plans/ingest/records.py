"""Parse landed listings into a table of typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.json_values import OVERFLOWS_FIELD
from bandwatch.operators.conform import faulty_columns
from bandwatch.operators.listings import (
    accepted,
    decode_responses,
    filter_by_currency,
    get_rejected_rows,
)
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.landing import read_responses
from bandwatch.sources.tables import table_path
from bandwatch.workspace import materialize, new_output_path, scratch_scope


@scratch_scope()
def ingest_listings(
    responses: DataFrame, records: DayTable, quarantine: DayTable
) -> None:
    """Store all records from successful responses, including duplicate and invalid ones. Quarantine failed responses."""
    decoded = materialize(decode_responses(filter_by_currency(responses)))
    quarantine.append_new(get_rejected_rows(decoded))
    records.append_new(accepted(decoded))


def validate_and_quarantine(responses: DataFrame, quarantine: DayTable) -> DataFrame:
    """Return the valid records. Write failed responses and invalid records to ``quarantine`` with rejection reasons."""
    reasons = F.coalesce(
        "error_text", F.nullif(faulty_columns(OVERFLOWS_FIELD), F.lit(""))
    )
    decoded = materialize(
        decode_responses(filter_by_currency(responses)).withColumn(
            "error_text", reasons
        )
    )
    quarantine.append_new(get_rejected_rows(decoded))
    return accepted(decoded)


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses and return one typed row per asset record, without cleaning."""
    output_dir = new_output_path(spark, "ingest")
    records = stores.listing_records(spark, f"{output_dir}/records")
    responses = read_responses(spark, table_path(data_dir, "api_responses"))
    ingest_listings(
        responses, records, stores.listing_quarantine(spark, f"{output_dir}/quarantine")
    )
    return records.read()
