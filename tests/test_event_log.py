"""Loading chart events from a text log and from CSV files with damaged records.  Lines in quotes below are made up."""

import csv
import datetime as dt
import re

import pytest

from tessera.plans.io import event_log_rejects, ingest_chart_events
from tessera.sources.event_log import parse_lines
from tessera.sources.schemas import CHART_EVENTS
from tessera.sources.tables import read_csv

GOOD = "7,1,2,,5,2020-02-29 10:00:00,2020-02-29 10:05:00,,7.5,7.5,kg,1,0,,"
LINES = [
    (GOOD, None), ("  ", "skip"), ("", "skip"), (None, "skip"), (",".join(CHART_EVENTS.fieldNames()), "skip"),
    (GOOD.replace("kg", '"a ""b"", c"'), None), (GOOD.replace("kg", '"a, b'), "fields"), (GOOD + ",", "fields"), ("7", "fields"),
    (GOOD.replace("7,", ",", 1), "missing"), (GOOD.replace("7,1", " ,x"), "missing"), (GOOD.replace("7,1", "7,x"), "unreadable"),
    (GOOD.replace("7,1", " +7 ,-1"), None), (GOOD.replace("7,1", "7,9223372036854775808"), "unreadable"),
    (GOOD.replace("02-29 10:00", "02-30 10:00"), "unreadable"), (GOOD.replace("10:05:00", "24:00:00"), "unreadable"),
    (GOOD.replace("7.5,7.5", "7.5,.5E-3"), None), (GOOD.replace("7.5,7.5", "7.5,NaN"), "unreadable"), (GOOD.replace("7.5,7.5", ",1e999"), "unreadable"),
    (GOOD.replace(",1,0", ",1,3000000000"), "unreadable"), (GOOD.replace("kg", '"' + "x" * 50000 + '"'), None),
]


def test_each_line_gets_its_first_problem(spark):
    log = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "line_no long, line string")
    got = {r.line_no: r for r in parse_lines(log).collect()}
    assert {i: r.problem for i, r in got.items()} == {i: p for i, (_, p) in enumerate(LINES) if p != "skip"}
    assert got[5].value_uom == 'a "b", c' and got[12].row_id == 7 and got[12].subject_id == -1
    assert (got[0].chart_time, got[0].value, got[0].value_num, got[0].cg_id) == (dt.datetime(2020, 2, 29, 10), "7.5", 7.5, None)


def plain_problem(line):
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return "fields"
    if len(fields) != 15:
        return "fields"
    if any(not fields[k].strip() for k in (0, 1, 2, 4, 5)):
        return "missing"
    try:
        for k, f in enumerate(x.strip() for x in fields):
            if f and k in (0, 1, 2, 3, 4, 7, 11, 12):
                int(f)
            elif f and k in (5, 6):
                dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
                assert re.fullmatch(r"[\d-]{10} [\d:]{8}", f)
            elif f and k == 9:
                float(f)
    except (ValueError, AssertionError):
        return "unreadable"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rejects_and_clean_table(spark, work, folder, request):
    data = request.getfixturevalue(folder)
    lines = {r.line_no: r.line for r in spark.read.parquet(f"{data}/event_log.parquet").collect()}
    lines = {i: x for i, x in lines.items() if x and x.strip() and not x.startswith("row_id,")}
    rejects = event_log_rejects(spark, data, work).collect()
    assert {(r.line_no, r.line, r.problem) for r in rejects} == {(i, x, p) for i, x in lines.items() if (p := plain_problem(x))}
    ids = {int(next(csv.reader([x]))[0]) for x in lines.values() if not plain_problem(x)}
    loaded = [r.row_id for r in spark.read.parquet(f"{work}/chart_events").select("row_id").collect()]
    assert len(loaded) == len(ids) and set(loaded) == ids and rejects


@pytest.mark.parametrize("line_ends", [True, False])
def test_unreadable_csv_records_go_to_quarantine(spark, work, tmp_path, line_ends):
    folder = tmp_path / "chart_events.csv"
    folder.mkdir()
    bad = GOOD.replace("7,", "no-id,", 1)
    (folder / "a.csv").write_text("\n".join([",".join(CHART_EVENTS.fieldNames()), GOOD, bad, GOOD.replace("7,", "8,", 1), GOOD.replace("7,1", "9,")]) + "\n")
    got = ingest_chart_events(spark, str(tmp_path), "csv", work, line_ends).collect()
    assert sorted(r.row_id for r in got) == [7, 8]
    held = spark.read.parquet(f"{work}/quarantine").collect()
    assert sorted((r.unreadable or "", r.row_id or 0) for r in held) == [("", 9), (bad, 0)]


def test_a_large_csv_file_is_split_unless_fields_hold_line_ends(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(CHART_EVENTS.fieldNames()) + "\n" + (GOOD + "\n") * 20000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = read_csv(spark, str(tmp_path), CHART_EVENTS, line_ends=False)
        assert split.count() == 20000 and split.rdd.getNumPartitions() > 4
        assert read_csv(spark, str(tmp_path), CHART_EVENTS).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
