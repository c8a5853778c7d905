"""Raw CSV files are read as they were written, and counted record by record."""

import datetime as dt

from demandseries.operators.lines import parse_lines
from demandseries.operators.series import daily_series
from demandseries.plans import runs
from demandseries.sources.tables import exported_order_lines, read_csv_export

HEADER = "Product_Code,Warehouse,Product_Category,Date,Order_Demand\n"


def test_odd_texts_survive(spark, tmp_path):
    # Made-up records: missing, empty, padded, quoted and broken texts.
    (tmp_path / "one.csv").write_bytes((HEADER + 'A,"",,"2014/1/2", 5 \n"a ""quoted"", b","two\nlines","x\r\ny",\t2014/1/2\t,"12"\n').encode())
    (tmp_path / "windows.csv").write_bytes((HEADER + "Ü,W,C,2014/1/2,3\n").replace("\n", "\r\n").encode())
    found = sorted((tuple(r) for r in read_csv_export(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted([("A", "", None, "2014/1/2", " 5 "), ('a "quoted", b', "two\nlines", "x\r\ny", "\t2014/1/2\t", "12"),
                            ("Ü", "W", "C", "2014/1/2", "3")], key=str)
    parsed = parse_lines(exported_order_lines(read_csv_export(spark, str(tmp_path)))).collect()
    assert {r.need_date for r in parsed} == {dt.date(2014, 1, 2)} and sorted(r.demand for r in parsed) == [3, 5, 12]


def test_equal_records_count_each_and_files_may_be_split(spark, tmp_path):
    start = dt.date(2016, 1, 1)
    records = [f"P,W,C,{(start + dt.timedelta(i % 200)).strftime('%Y/%m/%d')},{10 + i % 7}\n" for i in range(400)] + ["P,W,C,2016/1/1,10\n"] * 3
    scores = []
    for name, cuts in (("whole", [0, 403]), ("split", [0, 100, 101, 403])):
        folder = tmp_path / name
        folder.mkdir()
        for at, end in zip(cuts, cuts[1:]):
            (folder / f"{at}.csv").write_text(HEADER + "".join(reversed(records[at:end])))
        runs.csv_forecast_run(spark, str(folder), str(tmp_path / f"run-{name}"))
        scores.append([tuple(r)[:3] for r in runs.run_scores(spark, str(tmp_path / f"run-{name}")).collect()])
    assert scores[0] == scores[1] and len(scores[0]) == 1
    lines = spark.read.parquet(str(tmp_path / "run-whole" / "clean_lines"))
    assert lines.count() == 403
    assert daily_series(lines).where("date = '2016-01-01'").first().order_demand == 10 + 14 + 30
