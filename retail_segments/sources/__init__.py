"""Declared schemas, readers, writers and validated ingestion."""

from retail_segments.sources.schemas import (
    USER_ACTIONS_SCHEMA,
    RETAIL_LINES_SCHEMA,
    PRODUCTS_SCHEMA,
    BEHAVIOR_CODES_SCHEMA,
)
from retail_segments.sources.tables import (
    table_path,
    read_table,
    read_user_actions,
    read_retail_lines,
    read_products,
    read_behavior_codes,
    read_sales_lines,
    normalize_columns,
)
from retail_segments.sources.storage import work_dir, write_tables

__all__ = [
    "USER_ACTIONS_SCHEMA",
    "RETAIL_LINES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "BEHAVIOR_CODES_SCHEMA",
    "table_path",
    "read_table",
    "read_user_actions",
    "read_retail_lines",
    "read_products",
    "read_behavior_codes",
    "read_sales_lines",
    "normalize_columns",
    "work_dir",
    "write_tables",
]
