"""Declared schemas of the warehouse inputs and a reader that enforces them.

Parquet carries its own schema, and Spark would silently return nulls for a
declared column that a file lacks. :func:`read_declared` compares the file
schema (read from the footers, no data scanned) with the declared one and
fails on a missing or differently typed column before any rows are read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "stores": (
        "store_id INT, store_code STRING, store_name STRING, region_name STRING, "
        "opened_on DATE, closed_on DATE, floor_sqm INT"
    ),
    "categories": "category_id INT, parent_id INT, category_name STRING, sort_order INT",
    "code_map": "map_id INT, domain STRING, raw_value STRING, canonical_value STRING",
    "products": (
        "product_id BIGINT, sku STRING, product_name STRING, category_id INT, brand STRING, "
        "list_price DOUBLE, launched_on DATE, discontinued_on DATE, is_active BOOLEAN"
    ),
    "crm_accounts": (
        "crm_row_id BIGINT, account_ref STRING, revision INT, full_name STRING, email STRING, "
        "phone STRING, segment STRING, country STRING, balance STRING, signup_date STRING, "
        "updated_at TIMESTAMP_NTZ, source_file STRING"
    ),
    "web_signups": (
        "signup_id BIGINT, email STRING, first_name STRING, last_name STRING, country_code STRING, "
        "phone STRING, opt_in BOOLEAN, created_at TIMESTAMP_NTZ, attributes STRING, account_ref STRING"
    ),
    "landing_lines": "file_name STRING, line_no INT, payload STRING",
    "shop_orders": (
        "order_id BIGINT, account_ref STRING, store_id INT, channel STRING, status STRING, "
        "order_ts TIMESTAMP_NTZ, ship_ts TIMESTAMP_NTZ, total_amount DOUBLE, coupon_code STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_id BIGINT, line_no INT, sku STRING, item_desc STRING, qty INT, unit_price DOUBLE, "
        "discount_pct DOUBLE, tax_rate DOUBLE, line_status STRING"
    ),
    "order_changes": (
        "change_id BIGINT, order_id BIGINT, seq BIGINT, op STRING, status STRING, "
        "total_amount DOUBLE, changed_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
    ),
}


def declared(name: str) -> StructType:
    """The declared schema of a warehouse table."""
    return StructType.fromDDL(SCHEMAS[name])


# File footers read at the same time.
FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """A file lacks a declared column or holds it with another type."""


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema``, failing on missing or mistyped columns in any file.

    Spark takes the schema of a folder from one file and fills columns that others lack with nulls, so the footer of
    every file is read first, ``FOOTER_READERS`` at a time. Partition columns stand in folder names, not in files.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    in_folders = {f.name: f.dataType for f in table.schema.fields if all(f"/{f.name}=" in name for name in files)}

    def problems(file: str) -> list[str]:
        found = in_folders | {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return [f"{file}: missing column {f.name}" if f.name not in found else
                f"{file}: column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
                for f in schema.fields if found.get(f.name) != f.dataType]

    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        found = [p for own in pool.map(problems, files) for p in own]
    if found:
        raise SchemaMismatch("; ".join(found[:20]))
    return spark.read.schema(schema).parquet(path)


def extract_typed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` under the table's declared schema."""
    return read_declared(spark, f"{base.rstrip('/')}/{name}.parquet", declared(name))


def extract_orders_typed(spark: SparkSession, base: str) -> DataFrame:
    return extract_typed(spark, base, "shop_orders")


EXTRACT_ORDERS_TYPED_SQL = "SELECT * FROM shop_orders"
