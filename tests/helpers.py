import decimal
import os

import duckdb

TABLES = ("ventas", "prospectos", "pago_ventas", "pagos_caja", "ventas_lote", "queue_messages",
          "shared_log", "forecasts", "audit_pages")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _value(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalized(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, expected):
    g, e = normalized(got), normalized(expected)
    if g != e:
        only_g = [r for r in g if r not in e][:3]
        only_e = [r for r in e if r not in g][:3]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only got {only_g}; only expected {only_e}")
