"""Declared schemas of the landing zone: what each delivered file holds."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Lineage columns every delivered line carries.
_LINEAGE = [
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("extracted_at", TimestampType()),
]

FUND_DATA_SCHEMA = StructType(
    _LINEAGE
    + [
        StructField("fund_name", StringType()),
        StructField("fund_size", DecimalType(18, 2)),
        StructField("transaction_type", StringType()),
        StructField("transaction_index", DecimalType(10, 6)),
        StructField("transaction_date", DateType()),
        StructField("transaction_amount", DecimalType(18, 2)),
        StructField("sector", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
    ]
)

COMPANY_DATA_SCHEMA = StructType(
    _LINEAGE
    + [
        StructField("fund_name", StringType()),
        StructField("company_id", LongType()),
        StructField("company_name", StringType()),
        StructField("transaction_type", StringType()),
        StructField("transaction_index", DecimalType(10, 6)),
        StructField("transaction_date", DateType()),
        StructField("transaction_amount", DecimalType(18, 2)),
        StructField("sector", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
    ]
)

EXTRACT_MANIFEST_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("feed", StringType()),
        StructField("dataset", StringType()),
        StructField("extract_date", DateType()),
        StructField("extracted_at", TimestampType()),
        StructField("row_count", LongType()),
        StructField("sha256", StringType()),
    ]
)

SCHEMAS = {
    "fund_data": FUND_DATA_SCHEMA,
    "company_data": COMPANY_DATA_SCHEMA,
    "extract_manifest": EXTRACT_MANIFEST_SCHEMA,
}
