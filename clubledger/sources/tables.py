"""Declared table schemas and scans that enforce them.

Every table of the club system has a fixed schema: column order, Spark type,
which columns are required, their defaults and the length limits of text
columns. Nothing is inferred. ``typed_scan`` reads a Parquet table and returns
exactly the declared columns with exactly the declared types; a missing
column or one stored with an incompatible type fails the scan instead of
being coerced. Money stays decimal throughout.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubledger.session import stored_files


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape: schema, key, required columns, defaults and text limits."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    max_lengths: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
S = T.StringType()
B = T.BooleanType()

VENTAS = TableSpec(
    "ventas",
    _schema(
        ("id", L), ("fecha_venta", TS), ("monto", MONEY), ("monto_descuento", MONEY),
        ("vendedor_id", I), ("active", B), ("sede_id", I), ("estado", I),
        ("categoria_id", I), ("prospecto_id", L), ("nombre_categoria", S),
        ("empresa_id", I), ("tipo", S),
    ),
    key=("id",),
    required=("id", "fecha_venta", "monto", "active", "estado"),
    defaults={"active": True},
    max_lengths={"nombre_categoria": 100, "tipo": 50},
)

PROSPECTOS = TableSpec(
    "prospectos",
    _schema(
        ("id", L), ("tipo_documento", S), ("documento", S), ("nombre", S), ("apellido", S),
        ("celular", S), ("email", S), ("tipo", S), ("estado", S), ("sede_id", I),
        ("vendedor_id", I), ("fecha_alta", TS), ("active", B), ("sistema_origen", S),
        ("empresa_id", I),
    ),
    key=("id",),
    required=("id", "active"),
    defaults={"active": True},
    max_lengths={
        "tipo_documento": 20, "documento": 30, "nombre": 100, "apellido": 100,
        "celular": 30, "email": 200, "tipo": 50, "estado": 50, "sistema_origen": 100,
    },
)

PAGO_VENTAS = TableSpec(
    "pago_ventas",
    _schema(
        ("id", L), ("venta_id", L), ("registro_pago_parcial_id", L), ("tipo_pago", S),
        ("monto", MONEY), ("fecha_pago", TS), ("active", B),
    ),
    key=("id",),
    required=("id", "venta_id", "tipo_pago", "monto", "fecha_pago", "active"),
    defaults={"active": True},
    max_lengths={"tipo_pago": 50},
)

PAGOS_CAJA = TableSpec(
    "pagos_caja",
    _schema(
        ("id", L), ("pago_venta_id", L), ("moneda_id", I), ("monto", MONEY),
        ("monto_descuento", MONEY), ("cotizacion", RATE), ("active", B),
    ),
    key=("id",),
    required=("id", "pago_venta_id", "monto", "active"),
    defaults={"active": True},
)

# Raw sale batch lines as they arrive: text dates, wide decimals, no ``tipo``.
VENTAS_LOTE = TableSpec(
    "ventas_lote",
    _schema(
        ("lote_id", L), ("fila", I), ("id", L), ("fecha_venta", S),
        ("monto", T.DecimalType(38, 4)), ("monto_descuento", T.DecimalType(38, 4)),
        ("vendedor_id", I), ("active", B), ("sede_id", I), ("estado", I),
        ("categoria_id", I), ("prospecto_id", L), ("nombre_categoria", S), ("empresa_id", I),
    ),
    required=("lote_id", "fila"),
)

QUEUE_MESSAGES = TableSpec(
    "queue_messages",
    _schema(("id", S), ("origin", S), ("enqueued_at", TS), ("arrival", L), ("body", S)),
    required=("id", "origin", "enqueued_at", "arrival"),
)

SHARED_LOG = TableSpec(
    "shared_log",
    _schema(("run_id", L), ("seq", L), ("writer", S), ("line", S)),
    required=("run_id", "seq", "writer", "line"),
)

FORECASTS = TableSpec(
    "forecasts",
    _schema(
        ("request_id", L), ("requested_at", TS), ("day_offset", I),
        ("temperature_c", I), ("summary_idx", I),
    ),
    required=("request_id", "requested_at", "day_offset", "temperature_c"),
)

AUDIT_PAGES = TableSpec(
    "audit_pages",
    _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    key=("page_id",),
    required=("page_id", "url", "fetched_at"),
)

SPECS = {
    s.name: s
    for s in (VENTAS, PROSPECTOS, PAGO_VENTAS, PAGOS_CAJA, VENTAS_LOTE,
              QUEUE_MESSAGES, SHARED_LOG, FORECASTS, AUDIT_PAGES)
}


def _lossless(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` is exactly representable in ``declared``."""
    if stored == declared:
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    rank = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
    if isinstance(stored, ints) and isinstance(declared, ints):
        return rank[type(stored)] <= rank[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (stored.scale == declared.scale) and stored.precision <= declared.precision
    if isinstance(stored, ints) and isinstance(declared, T.DecimalType):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}[type(stored)]
        return declared.precision - declared.scale >= digits
    return False


def conform_to_spec(df: DataFrame, spec: TableSpec, where: str = "", widen: bool = True) -> DataFrame:
    """Select the declared columns in order with the declared types.

    Raises ``ValueError`` when a declared column is missing or stored with a type
    that cannot be widened to the declared one without loss (a double for a
    decimal, text for a timestamp, a timestamp with zone for one without).
    Without ``widen``, any other type than the declared one is refused.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in spec.schema.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType and not (widen and _lossless(stored[f.name], f.dataType)):
            problems.append(
                f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{spec.name}{' at ' + where if where else ''} does not fit its schema: "
                         + "; ".join(problems))
    cols: list[Column] = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        cols.append(c if stored[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def typed_scan(spark: SparkSession, path: str, spec: TableSpec, widen: bool = True) -> DataFrame:
    """Read a Parquet table under its declared schema.

    Narrower integers and decimals are widened, and one footer speaks for all files.
    Without ``widen`` they are refused, and every part file must hold all declared
    columns with their types: a file that lacks one fails the scan instead of reading as NULL.
    """
    if not widen:
        files = [name for name, size, _ in stored_files(spark, path) if size and not name.rsplit("/", 1)[-1].startswith(("_", "."))]
        with ThreadPool(16) as pool:  # each reads one footer
            pool.map(lambda f: conform_to_spec(spark.read.parquet(f), spec, where=f, widen=False), files)
    stored = spark.read.parquet(path)
    return conform_to_spec(stored, spec, where=path, widen=widen)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return typed_scan(spark, table_path(data_dir, name), SPECS[name])
