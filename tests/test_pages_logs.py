import pytest

from clubledger.operators import logs
from tests.conftest import data_dir

# Made-up pages, each failing exactly the rules listed with it.
CLEAN = ('<!DOCTYPE html><html lang="en"><head><title>T</title></head><body><main><h1>A</h1><h2>B</h2>'
         '<img src="a.png" alt=""><a href="/">home</a><button aria-label="go"></button>'
         '<a href="/x"><img src="i.png" alt="icon"></a></main></body></html>')
PAGES = {
    1: (CLEAN, []),
    2: (CLEAN.replace('alt=""', ""), ["image_alt"]),
    3: (CLEAN.replace("<h2>B</h2>", "<h3>B</h3>"), ["heading_order"]),
    4: (CLEAN.replace("<h2>B</h2>", '<h2 style="display: none">B</h2><h3>C</h3>'), ["heading_order"]),
    5: (CLEAN.replace("<h2>B</h2>", '<div style="DISPLAY:none"><h4>hidden</h4><img src="x"></div><h2>B</h2>'), []),
    6: (CLEAN.replace('<button aria-label="go"></button>', "<button> </button>"), ["control_name"]),
    7: (CLEAN.replace('lang="en"', 'lang=" "'), ["html_lang"]),
    8: (CLEAN.replace("<title>T</title>", "<title>  </title>"), ["page_title"]),
    9: (CLEAN.replace("<main>", "<div>").replace("</main>", "</div>"), ["main_landmark"]),
    10: (CLEAN.replace("<main>", '<div role="main">').replace("</main>", "</div>"), []),
    11: (CLEAN.replace("<h1>A</h1>", '<script>var s = "<img src=x><h5>";</script><!-- <img src=y> --><h1>A</h1>'), []),
    12: (CLEAN.replace("</main>", '<div><!DOCTYPE html><html><head></head><body><p>x</body></html></div></main>'), []),
    13: (CLEAN.replace("<h1>A</h1>", "<H1>A</H1><IMG SRC='u.png'><p>open<b>bold"), ["image_alt"]),
    14: (CLEAN.replace('<a href="/">home</a>', '<a href="/"><span style="display:none">x</span></a>'), []),
    15: (CLEAN.replace("<h2>B</h2>", '<ul><li style="display:none">a<li><img src=x></ul><h2>B</h2>'), ["image_alt"]),
    20: (CLEAN.replace('<a href="/">home</a>', '<a href="/"><script>var x = 1;</script></a>'), ["control_name"]),
    21: (CLEAN.replace('<a href="/">home</a>', '<a>no href</a><a href="/"><img src="i.png" alt=" "></a>'),
         ["control_name"]),
    15: (None, ["unreadable"]),
    16: ("   ", ["unreadable"]),
    17: ("", ["unreadable"]),
    18: (CLEAN.replace("<html lang=\"en\">", "").replace("</html>", ""), ["html_lang"]),
    19: (CLEAN[: CLEAN.index("<button")], []),
}


def test_log_appends_only_add(spark, tmp_path):
    # Made-up log lines, blank and carriage-return lines included.
    rows = [(1, 1, "api-1", "hello"), (1, 2, "api-2", ""), (1, 3, "api-3", " \r\n"), (1, 3, "api-3", " \r\n")]
    df = spark.createDataFrame(rows, "run_id long, seq long, writer string, line string")
    path = str(tmp_path / "log")
    logs.log_append(df.where("writer = 'api-1'"), path)
    logs.log_append(df.where("writer != 'api-1'"), path)
    assert sorted(tuple(r) for r in logs.log_read(spark, path).collect()) == sorted(rows)
    logs.log_append(df, path)
    assert logs.log_read(spark, path).count() == 2 * len(rows)
    ordered = logs.in_append_order(logs.log_read(spark, path)).collect()
    assert [(r.run_id, r.seq) for r in ordered] == sorted((r.run_id, r.seq) for r in ordered)
    text = logs.log_run_text(df).first()
    assert text.text == "hello\n\n \r\n\n \r\n" and text.line_count == 4


def test_replayed_append_replaces_itself(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, "consumer-0", "x")], "run_id long, seq long, writer string, line string")
    path = str(tmp_path / "log")
    logs.log_append(df, path, token="run1-batch0")
    logs.log_append(df, path, token="run1-batch0")
    logs.log_append(df, path, token="other")
    assert logs.log_read(spark, path).count() == 2


def test_an_append_leaves_one_small_file_per_writer(spark, tmp_path):
    rows = [(1, i, f"w{i % 3}", f"line {i}") for i in range(300)]  # made up
    log = spark.createDataFrame(rows, "run_id long, seq long, writer string, line string").repartition(16)
    logs.log_append(log, str(tmp_path / "log"))
    assert len(list((tmp_path / "log").rglob("*.parquet"))) == 3
    assert logs.log_read(spark, str(tmp_path / "log")).count() == 300
