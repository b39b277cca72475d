"""Declared schemas of the star-schema tables and of the KPI history, plus column validation.

Tables are read with their declared types: required columns must exist with a type that can be
coerced; extra columns are ignored. Date columns are coerced to DATE on load so a window test on
a timestamp column cannot silently drop the last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()
_BOOL = T.BooleanType()
_DBL = T.DoubleType()
MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_SALES = _struct(
    ("dim_date_key", _INT),
    ("dim_customer_key", _LONG),
    ("dim_country_key", _LONG),
    ("dim_location_key", _LONG),
    ("dim_gift_voucher_key", _LONG),
    ("sale_transaction", _STR),
    ("sale_amount_incl_gst", MONEY),
    ("sale_amount_excl_gst", MONEY),
    ("sale_qty", _INT),
    ("dim_product_key", _LONG),
    ("etl_loaded_at", T.TimestampNTZType()),
)
DIM_CUSTOMER = _struct(
    ("dim_customer_key", _LONG),
    ("customer_number", _STR),
    ("customer_type", _STR),
    ("contact_by_email", _BOOL),
    ("date_of_birth", _DATE),
    ("date_joined", _DATE),
    ("country", _STR),
    ("state_province", _STR),
    ("city_town", _STR),
)
DIM_DATE = _struct(
    ("dim_date_key", _INT),
    ("full_date", _DATE),
    ("cal_month_start", _DATE),
    ("fin_year", _INT),
    ("acc_week_of_year", _INT),
    ("week_start", _DATE),
)
DIM_LOCATION = _struct(
    ("dim_location_key", _LONG),
    ("location_code", _STR),
    ("location_name", _STR),
)
LOCATION_CHANNEL_MAP = _struct(
    ("location_code", _STR),
    ("sales_channel", _STR),
    ("sales_location", _STR),
)
DIM_COUNTRY = _struct(
    ("dim_country_key", _LONG),
    ("country_code", _STR),
    ("sales_country", _STR),
)
DIM_PRODUCT = _struct(
    ("dim_product_key", _LONG),
    ("product_code", _STR),
    ("product_name", _STR),
    ("product_group", _STR),
    ("item_group", _STR),
)
KPI_HISTORY = _struct(
    ("period_start", _DATE),
    ("sales_country", _STR),
    ("member_status", _STR),
    ("age_bracket", _STR),
    ("sum_sales_incl_gst", MONEY_SUM),
    ("sum_txns", _LONG),
    ("sum_shoppers", _LONG),
    ("sum_units_sold", _LONG),
    ("mean_txn_sale_amount", _DBL),
    ("mean_member_rev", _DBL),
    ("mean_visit_freq", _DBL),
    ("mean_basket_size", _DBL),
    ("category_shopped_1plus", _LONG),
    ("pct_category_shopped_1plus", _DBL),
)
ACQUISITION = _struct(
    ("period_start", _DATE),
    ("join_fin_year", _INT),
    ("country", _STR),
    ("age_bracket", _STR),
    ("n", _LONG),
)

# Table name -> full declared schema.
TABLES: dict[str, T.StructType] = {
    "fact_sales_trans": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "location_channel_map": LOCATION_CHANNEL_MAP,
    "dim_country": DIM_COUNTRY,
    "dim_product": DIM_PRODUCT,
    "kpi_history_store": KPI_HISTORY,
}

# Columns each KPI job needs from each table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_sales_trans": tuple(FACT_SALES.names[:10]),
    "dim_customer": tuple(DIM_CUSTOMER.names),
    "dim_date": tuple(DIM_DATE.names),
    "dim_location": ("dim_location_key", "location_code"),
    "dim_product": ("dim_product_key", "product_group", "item_group"),
    "dim_country": ("dim_country_key", "sales_country"),
    "location_channel_map": tuple(LOCATION_CHANNEL_MAP.names),
    "kpi_history_store": tuple(KPI_HISTORY.names),
}


class SchemaError(ValueError):
    """A table lacks a required column or holds one of an unusable type."""


def required_schema(table: str) -> T.StructType:
    wanted = set(REQUIRED_COLUMNS[table])
    return T.StructType([f for f in TABLES[table].fields if f.name in wanted])


def column_report(table: str, found: T.StructType, required: T.StructType) -> list[tuple]:
    """(table, column, expected type, found type or None, status) per required column."""
    have = {f.name: f.dataType for f in found.fields}
    rows = []
    for f in required.fields:
        got = have.get(f.name)
        if got is None:
            status = "missing"
        elif got != f.dataType:
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append(
            (
                table,
                f.name,
                f.dataType.simpleString(),
                None if got is None else got.simpleString(),
                status,
            )
        )
    return rows


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns in order with their declared types.

    Fails with SchemaError when a column is missing. A column of another type is cast (dates with
    try_cast, so an unparseable value becomes NULL rather than failing the job); a cast that the
    declared type cannot take from the stored one fails at analysis time.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{table}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] != f.dataType:
            c = c.try_cast(f.dataType) if isinstance(f.dataType, T.DateType) else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
