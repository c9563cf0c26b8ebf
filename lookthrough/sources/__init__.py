"""Declared raw schemas, landing-zone readers and layer writers."""

from lookthrough.sources.schemas import (
    COMPANY_DATA_SCHEMA,
    EXTRACT_MANIFEST_SCHEMA,
    FUND_DATA_SCHEMA,
)
from lookthrough.sources.landing import (
    loaded_lines,
    read_company_data,
    read_fund_data,
    read_manifest,
    read_table,
)
from lookthrough.sources.layers import Warehouse, publish_view, work_root

__all__ = [
    "COMPANY_DATA_SCHEMA",
    "EXTRACT_MANIFEST_SCHEMA",
    "FUND_DATA_SCHEMA",
    "loaded_lines",
    "read_company_data",
    "read_fund_data",
    "read_manifest",
    "read_table",
    "Warehouse",
    "publish_view",
    "work_root",
]
