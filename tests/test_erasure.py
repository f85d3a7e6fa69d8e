import glob

from clubledger.operators import erasure
from clubledger.plans import records
from clubledger.plans import sales as sales_jobs
from clubledger.session import checkpoint_root
from clubledger.sources.tables import PROSPECTOS, read_table
from tests.conftest import data_dir


def test_requests_cover_all_records_of_a_document(spark):
    # Made-up leads: 1, 2 and 5 are one person; 3, 4 and 6 have no digits in common with anyone.
    people = [(1, "1.234", "Ana"), (2, " 1234", "ana "), (3, "n/a", "Leo"), (4, "", "Eva"), (5, "1-2-3-4", None), (6, None, "Tom")]
    leads = spark.createDataFrame([{"id": i, "documento": d, "nombre": n, "active": True, "estado": "x"} for i, d, n in people],
                                  PROSPECTOS.schema)
    for asked, expected in (([2], {1, 2, 5}), ([3], {3}), ([4, 6, 6], {4, 6}), ([77, None], set()), ([], set())):
        requests = spark.createDataFrame([(i,) for i in asked], "id long")
        covered = erasure.covered_leads(leads, requests)
        assert sorted(r.id for r in covered.collect()) == sorted(expected)
        after = {r.id: r for r in erasure.erase_leads(leads, covered).collect()}
        assert {i: (after[i].documento, after[i].nombre, after[i].erased, after[i].estado) for i in after} == {
            i: (None, None, True, "x") if i in expected else (d, n, False, "x") for i, d, n in people}


def test_stored_reports_forget_a_person_and_keep_the_figures(spark, tmp_path):
    store, folder = str(tmp_path / "reports"), data_dir("sf0.01")
    before = {r.pago_caja_id: r for r in sales_jobs.daily_cash_report_publish(spark, folder, "all", store).collect()}
    lead_of = {r.id: r.prospecto_id for r in read_table(spark, folder, "ventas").collect()}
    requests = read_table(spark, folder, "prospectos").where("id % 200 = 0").select("id")
    files = set(glob.glob(f"{store}/*/*.parquet"))
    leads = records.erase_person_data(spark, folder, requests, store)
    gone = {r.id for r in leads.where("erased").collect()}
    after = {r.pago_caja_id: r for r in spark.read.parquet(store).collect()}
    assert after.keys() == before.keys()
    touched = set()
    for key, row in before.items():
        expected = row.asDict()
        if lead_of[row.venta_id] in gone:
            touched.add(row.report_day)
            expected |= dict.fromkeys(erasure.PERSONAL_IN_REPORTS)
        assert after[key].asDict() == expected
    now = set(glob.glob(f"{store}/*/*.parquet"))
    assert touched and {f.split("report_day=")[1][:10] for f in files - now} == {str(d) for d in touched}
    # no staged copy of the reports is left, and asking again rewrites nothing
    assert not glob.glob(f"{checkpoint_root(spark)}/clubledger/daily-rows/*")
    again = records.erase_person_data(spark, folder, requests, store)
    assert again.exceptAll(leads).isEmpty() and set(glob.glob(f"{store}/*/*.parquet")) == now
