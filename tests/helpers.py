import decimal
import os

import duckdb

TABLES = (
    "fact_sales_trans", "dim_customer", "dim_date", "dim_location", "dim_product",
    "dim_country", "location_channel_map", "kpi_history_store",
)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def by_key(rows, n):
    out = {}
    for r in rows:
        out[tuple(r[:n])] = tuple(r[n:])
    return out
