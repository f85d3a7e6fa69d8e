import pytest
from pyspark.sql import functions as F

from clubledger.sources.tables import VENTAS, typed_scan
from tests.conftest import data_dir


def test_typed_scan_keeps_declared_types(spark):
    df = typed_scan(spark, data_dir("sf0.01") + "/ventas.parquet", VENTAS)
    assert df.schema == VENTAS.schema


def test_typed_scan_fails_on_other_type_or_missing_column(spark, tmp_path):
    src = spark.read.parquet(data_dir("sf0.01") + "/ventas.parquet")
    as_double = str(tmp_path / "double")
    src.withColumn("monto", F.col("monto").cast("double")).write.parquet(as_double)
    with pytest.raises(ValueError, match="monto"):
        typed_scan(spark, as_double, VENTAS)
    missing = str(tmp_path / "missing")
    src.drop("tipo").write.parquet(missing)
    with pytest.raises(ValueError, match="tipo"):
        typed_scan(spark, missing, VENTAS)
    zoned = str(tmp_path / "zoned")
    src.withColumn("fecha_venta", F.col("fecha_venta").cast("timestamp")).write.parquet(zoned)
    with pytest.raises(ValueError, match="fecha_venta"):
        typed_scan(spark, zoned, VENTAS)


def test_narrow_keys_are_widened(spark, tmp_path):
    src = spark.read.parquet(data_dir("sf0.01") + "/ventas.parquet")
    narrow = str(tmp_path / "narrow")
    src.withColumn("id", F.col("id").cast("int")).write.parquet(narrow)
    assert typed_scan(spark, narrow, VENTAS).schema == VENTAS.schema


def test_strict_scan_refuses_narrow_types_and_one_deviating_part(spark, tmp_path):
    src = spark.read.parquet(data_dir("sf0.01") + "/ventas.parquet")
    parts = str(tmp_path / "parts")
    src.write.parquet(parts)
    assert typed_scan(spark, parts, VENTAS, widen=False).count() == src.count()
    narrow = src.withColumn("id", F.col("id").cast("int"))
    narrow.write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="id"):
        typed_scan(spark, str(tmp_path / "narrow"), VENTAS, widen=False)
    narrow.limit(5).write.mode("append").parquet(parts)
    with pytest.raises(ValueError, match="does not fit"):
        typed_scan(spark, parts, VENTAS, widen=False)


def test_strict_scan_refuses_a_column_that_one_part_lacks(spark, tmp_path):
    src = spark.read.parquet(data_dir("sf0.01") + "/ventas.parquet")
    src.write.parquet(str(tmp_path / "parts"))
    src.drop("tipo").limit(5).write.mode("append").parquet(str(tmp_path / "parts"))
    with pytest.raises(ValueError, match="tipo: missing"):
        typed_scan(spark, str(tmp_path / "parts"), VENTAS, widen=False)
