"""Table specs, typed Parquet scans and remote JDBC catalogs."""

from clubledger.sources.tables import (
    AUDIT_PAGES,
    FORECASTS,
    PAGOS_CAJA,
    PAGO_VENTAS,
    PROSPECTOS,
    QUEUE_MESSAGES,
    SHARED_LOG,
    SPECS,
    VENTAS,
    VENTAS_LOTE,
    TableSpec,
    read_table,
    typed_scan,
)

__all__ = [
    "AUDIT_PAGES",
    "FORECASTS",
    "PAGOS_CAJA",
    "PAGO_VENTAS",
    "PROSPECTOS",
    "QUEUE_MESSAGES",
    "SHARED_LOG",
    "SPECS",
    "VENTAS",
    "VENTAS_LOTE",
    "TableSpec",
    "read_table",
    "typed_scan",
]
