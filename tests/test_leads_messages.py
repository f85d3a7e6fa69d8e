import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubledger.operators import forecasts, leads, summaries
from clubledger.plans import records
from clubledger.sources.tables import PROSPECTOS, read_table
from tests.conftest import data_dir


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {i: find(i) for i in ids}
    sizes = Counter(roots.values())
    return {i: (r, sizes[r]) for i, r in roots.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    d = data_dir(folder)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in records.lead_identity_clusters(spark, d).collect()}
    rows = read_table(spark, d, "prospectos").select("id", "email", "documento").collect()
    by_key = {}
    for r in rows:
        e = (r.email or "").strip().lower()
        doc = "".join(ch for ch in (r.documento or "") if ch in "0123456789")
        for k in ([f"e:{e}"] if e else []) + ([f"d:{doc}"] if doc else []):
            by_key.setdefault(k, []).append(r.id)
    pairs = [(m[0], x) for m in by_key.values() for x in m[1:]]
    assert got == _union_find(pairs, [r.id for r in rows])


def test_long_chain_is_one_cluster(spark):
    # Made-up leads: each shares an e-mail with the next and a document with the one after.
    n = 40
    rows = [(i, None, f"{i // 2}", None, None, None, f"m{(i + 1) // 2}@x.test", None, None, None, None, None, True,
             None, None) for i in range(n)]
    df = spark.createDataFrame(rows, PROSPECTOS.schema)
    got = {(r.cluster_id, r.cluster_size) for r in leads.lead_identity_clusters(df).collect()}
    assert got == {(0, n)}


def test_normalize_is_idempotent_and_folds_accents(spark):
    # Made-up contacts in composed and decomposed forms.
    rows = [(1, None, " 12.345.678 ", "  José  Luis ", "González", None, "  Ana@Mail.TEST ", None, None,
             None, None, None, True, None, None),
            (2, None, "12345678", "José Luis", "González", None, "ana@mail.test", None, None, None, None,
             None, True, None, None),
            (3, None, "abc", "   ", None, None, "   ", None, None, None, None, None, True, None, None)]
    df = spark.createDataFrame(rows, PROSPECTOS.schema)
    once = leads.lead_contact_normalize(df)
    got = {r.id: tuple(r)[1:] for r in once.collect()}
    assert got[1] == got[2] == ("José Luis", "González", "ana@mail.test", "12345678")
    assert got[3] == (None, None, None, None)
    again = leads.lead_contact_normalize(once.join(df.drop("nombre", "apellido", "email", "documento"), "id"))
    assert {r.id: tuple(r)[1:] for r in again.collect()} == got


def test_sketch_accuracy(spark):
    d = data_dir("sf0.01")
    v = read_table(spark, d, "ventas")
    exact = {r.sede_id: r.n for r in v.groupBy("sede_id").agg(F.countDistinct("prospecto_id").alias("n")).collect()}
    for r in summaries.approx_distinct_leads_per_branch(v).collect():
        assert abs(r.approx_leads - exact[r.sede_id]) <= 0.05 * exact[r.sede_id]
    amounts = {}
    for r in v.select("categoria_id", "monto").collect():
        amounts.setdefault(r.categoria_id, []).append(r.monto)
    for r in summaries.sale_amount_quantiles(v).collect():
        xs = sorted(amounts[r.categoria_id])
        n = len(xs)
        assert r.sales == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == val]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_forecast_json_objects(spark):
    d = data_dir("odd")
    recs = records.forecast_records(spark, d).collect()
    rows = forecasts.forecast_json(records.forecast_records(spark, d)).collect()
    from_json = Counter()
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == ["date", "temperatureC", "temperatureF", "summary"]
        assert ", " not in r.json and '": ' not in r.json
        from_json[(r.request_id, r.day_offset, obj["date"], obj["temperatureC"], obj["temperatureF"], obj["summary"])] += 1

    def iso(t):
        text = t.strftime("%Y-%m-%dT%H:%M:%S")
        frac = f"{t.microsecond:06d}".rstrip("0")
        return f"{text}.{frac}" if frac else text

    expected = Counter((r.request_id, r.day_offset, iso(r.forecast_date), r.temperature_c, r.temperature_f, r.summary)
                       for r in recs)
    assert from_json == expected


def test_quantiles_are_amounts_of_the_group_to_the_cent(spark):
    from decimal import Decimal

    amounts = [Decimal("1234567890123456.78"), Decimal("9999999999999999.99"), Decimal("-0.01")]
    rows = [(1, a) for a in amounts for _ in range(3)] + [(2, None)]
    got = {r.categoria_id: r for r in summaries.sale_amount_quantiles(
        spark.createDataFrame(rows, "categoria_id int, monto decimal(18,2)")).collect()}
    assert (got[1].sales, got[1].p50, got[1].p99) == (9, amounts[0], amounts[1])
    assert (got[2].sales, got[2].p50) == (1, None)
