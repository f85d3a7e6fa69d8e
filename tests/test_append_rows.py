import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubledger.operators.loads import LoadRefused, append_rows, fill_defaults
from clubledger.sources.tables import PAGOS_CAJA, VENTAS, typed_scan

# The sale batches below are made up for these tests.
NOW = dt.datetime(2026, 6, 15, 12, 0)


def _batch(spark, rows, with_active=True):
    cols = "id long, fecha_venta timestamp_ntz, monto decimal(38,2), estado int, nombre_categoria string"
    df = spark.createDataFrame(rows, cols + (", active boolean" if with_active else ""))
    return df


def test_defaults_fill_only_absent_columns(spark):
    df = _batch(spark, [(1, NOW, Decimal("1"), 3, "Red", None)])
    filled = fill_defaults(df, VENTAS).first()
    assert filled.active is None and filled.tipo is None
    filled = fill_defaults(_batch(spark, [(1, NOW, Decimal("1"), 3, "Red")], with_active=False), VENTAS).first()
    assert filled.active is True


def test_good_batch_is_appended_and_bad_batches_write_nothing(spark, tmp_path):
    target = str(tmp_path / "ventas")
    append_rows(_batch(spark, [(1, NOW, Decimal("1.00"), 3, "Red"), (2, NOW, Decimal("2.00"), 7, "x" * 100)],
                       with_active=False), target, VENTAS)
    table = typed_scan(spark, target, VENTAS)
    assert table.count() == 2 and table.where(F.col("active")).count() == 2
    bad = [
        [(3, NOW, Decimal("1.00"), 3, "Red", None)],                      # explicit NULL active
        [(1, NOW, Decimal("1.00"), 3, "Red", True)],                      # id already in the table
        [(4, NOW, Decimal("1.00"), 3, "Red", True), (4, NOW, Decimal("1.00"), 3, "Red", True)],  # repeated id
        [(5, NOW, Decimal("1.00"), 3, "y" * 101, True)],                  # 101 characters
        [(6, NOW, Decimal("10000000000000000.00"), 3, "Red", True)],      # 10^16 does not fit decimal(18,2)
    ]
    for rows in bad:
        with pytest.raises(LoadRefused):
            append_rows(_batch(spark, rows), target, VENTAS)
    assert typed_scan(spark, target, VENTAS).count() == 2


def test_receipts_can_be_appended_and_refusals_name_all_rows(spark, tmp_path):
    # Made-up receipts.
    target = str(tmp_path / "pagos_caja")
    rows = [(i, i, 1, Decimal("5.00"), Decimal("0.00"), Decimal("1.0000"), True) for i in range(30)]
    receipts = spark.createDataFrame(rows, PAGOS_CAJA.schema)
    append_rows(receipts, target, PAGOS_CAJA)
    with pytest.raises(LoadRefused) as refused:
        append_rows(receipts, target, PAGOS_CAJA)
    assert refused.value.violations["key"].count() == 30
    assert typed_scan(spark, target, PAGOS_CAJA).count() == 30
