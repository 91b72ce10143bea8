"""Table readers with schema checks, and the sinks that replace tables or slices."""

from shelfcast.sources.catalog import read_source, replace_partition, replace_table
from shelfcast.sources.jdbc import replace_jdbc_table
from shelfcast.sources.tables import (
    BOM_EDGE_SCHEMA,
    COMPOSITION_SCHEMA,
    PRODUCT_SCHEMA,
    REPORT_SCHEMA,
    SALES_SCHEMA,
    SchemaMismatch,
    check_schema,
    read_bom_edges,
    read_composition_rows,
    read_products,
    read_report_rows,
    read_sales,
)

__all__ = [
    "BOM_EDGE_SCHEMA",
    "COMPOSITION_SCHEMA",
    "PRODUCT_SCHEMA",
    "REPORT_SCHEMA",
    "SALES_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "read_bom_edges",
    "read_composition_rows",
    "read_products",
    "read_report_rows",
    "read_sales",
    "read_source",
    "replace_jdbc_table",
    "replace_partition",
    "replace_table",
]
