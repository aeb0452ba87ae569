"""Typed readers for the input tables.

Each table has an explicit schema; reading casts to it (a no-op when the files
already agree) so that operators never depend on inference. Tables are read
lazily, so Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "envelopes": "delivery_id STRING, received_at TIMESTAMP_NTZ, body STRING",
    "ledger": (
        "id STRING, booking_id BIGINT, retry_count INT, created_date TIMESTAMP_NTZ, delete_by BIGINT, "
        "event_type STRING, message STRING, processed_date TIMESTAMP_NTZ, reportable BOOLEAN, "
        "offender_no STRING, booking_no STRING, location_id STRING, location_description STRING, "
        "recall BOOLEAN, legal_status STRING, status STRING, matching_crns STRING"
    ),
    "bookings": (
        "booking_id BIGINT, booking_no STRING, active_flag BOOLEAN, offender_no STRING, agency_id STRING, "
        "location_description STRING, first_name STRING, last_name STRING, date_of_birth DATE, "
        "recall BOOLEAN, legal_status STRING"
    ),
    "prisoners": (
        "offender_no STRING, ordinal INT, pnc_number STRING, cro_number STRING, first_name STRING, "
        "middle_names STRING, last_name STRING, date_of_birth DATE, currently_in_prison STRING, "
        "latest_booking_id BIGINT, latest_location_id STRING, latest_location STRING, "
        "convicted_status STRING, imprisonment_status STRING, reception_date DATE"
    ),
    "sentence_details": (
        "booking_id BIGINT, sentence_start_date DATE, confirmed_release_date DATE, "
        "conditional_release_date DATE, conditional_release_override_date DATE, licence_expiry_date DATE, "
        "parole_eligibility_date DATE, sentence_expiry_date DATE, topup_supervision_expiry_date DATE, "
        "release_date DATE, home_detention_curfew_eligibility_date DATE"
    ),
    "sentence_terms": (
        "booking_id BIGINT, sentence_sequence BIGINT, start_date DATE, sentence_type_description STRING, "
        "consecutive_to BIGINT"
    ),
    "booking_identifiers": "booking_id BIGINT, type STRING, value STRING",
    "movements": (
        "booking_id BIGINT, movement_seq BIGINT, offender_no STRING, create_date_time TIMESTAMP_NTZ, "
        "from_agency STRING, to_agency STRING, movement_type STRING, direction_code STRING"
    ),
    "probation_cases": (
        "crn STRING, pnc_number STRING, cro_number STRING, ni_number STRING, noms_number STRING, "
        "immigration_number STRING, most_recent_prisoner_number STRING, previous_surname STRING, "
        "title STRING, first_name STRING, middle_names ARRAY<STRING>, surname STRING, date_of_birth DATE, "
        "gender STRING, current_disposal STRING, "
        "aliases ARRAY<STRUCT<first_name: STRING, surname: STRING, date_of_birth: DATE>>"
    ),
    "convictions": (
        "crn STRING, conviction_index STRING, active BOOLEAN, sentence STRUCT<start_date: DATE>, "
        "custody STRUCT<institution: STRUCT<description: STRING>, booking_number: STRING>"
    ),
}

# Row versions of the ledger.
VERSIONS = f"{SCHEMAS['ledger']}, version INT, deleted BOOLEAN"

# Tables whose rows that agree on these columns are copies of one another.
# Operators that join on these keys keep one copy so lookups never fan out.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "prisoners": ("offender_no", "ordinal"),
    "sentence_terms": ("booking_id", "sentence_sequence"),
    "movements": ("booking_id", "movement_seq"),
    "convictions": ("crn", "conviction_index"),
}


_PARSED: dict[str, StructType] = {}


def table_schema(spark: SparkSession, name: str) -> StructType:
    if name not in _PARSED:
        _PARSED[name] = spark.createDataFrame([], SCHEMAS[name]).schema
    return _PARSED[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and cast it to the table's schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(spark, name).fields])


def one_copy(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of copies (rows equal on the table's key)."""
    return df.dropDuplicates(list(COPY_KEYS[name]))


class Tables:
    """The input tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def envelopes(self) -> DataFrame:
        return self.read("envelopes")

    def ledger(self) -> DataFrame:
        return self.read("ledger")

    def bookings(self) -> DataFrame:
        return self.read("bookings")

    def prisoners(self) -> DataFrame:
        return self.read("prisoners")

    def sentence_details(self) -> DataFrame:
        return self.read("sentence_details")

    def sentence_terms(self) -> DataFrame:
        return self.read("sentence_terms")

    def booking_identifiers(self) -> DataFrame:
        return self.read("booking_identifiers")

    def movements(self) -> DataFrame:
        return self.read("movements")

    def probation_cases(self) -> DataFrame:
        return self.read("probation_cases")

    def convictions(self) -> DataFrame:
        return self.read("convictions")


# Timestamp layouts of exported ledger items: ISO local date-times, where a
# zero seconds field may be left out ("2020-12-09T15:15").
_LEDGER_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd'T'HH:mm")


def _export_time(column: str):
    text = F.col(column)
    parsed = [F.try_to_timestamp(F.substring(text, 1, 26), F.lit(fmt)) for fmt in _LEDGER_TIME_FORMATS]
    return F.coalesce(text.try_cast("timestamp_ntz"), *[p.cast("timestamp_ntz") for p in parsed])


def read_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported ledger items (JSON lines, camelCase attributes, times as
    ISO text) into typed ledger rows. Only the entity's own default is
    applied: ``reportable`` is true when absent."""
    text_schema = (
        "id STRING, bookingId BIGINT, retryCount INT, createdDate STRING, deleteBy BIGINT, eventType STRING, "
        "message STRING, processedDate STRING, reportable BOOLEAN, offenderNo STRING, bookingNo STRING, "
        "locationId STRING, locationDescription STRING, recall BOOLEAN, legalStatus STRING, status STRING, "
        "matchingCrns STRING"
    )
    raw = spark.read.schema(text_schema).json(path)
    rows = raw.select(
        "id",
        F.col("bookingId").alias("booking_id"),
        F.col("retryCount").alias("retry_count"),
        _export_time("createdDate").alias("created_date"),
        F.col("deleteBy").alias("delete_by"),
        F.col("eventType").alias("event_type"),
        "message",
        _export_time("processedDate").alias("processed_date"),
        F.coalesce(F.col("reportable"), F.lit(True)).alias("reportable"),
        F.col("offenderNo").alias("offender_no"),
        F.col("bookingNo").alias("booking_no"),
        F.col("locationId").alias("location_id"),
        F.col("locationDescription").alias("location_description"),
        "recall",
        F.col("legalStatus").alias("legal_status"),
        "status",
        F.col("matchingCrns").alias("matching_crns"),
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in table_schema(spark, "ledger").fields])
