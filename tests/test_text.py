import os

import pytest

from pointsieve.sources import exports
from pointsieve.sources.text import read_text, write_text


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_header_variants_read_the_same(spark, scratch):
    _write(f"{scratch}/0001.csv", "X,Y,Z,Intensity,ScanAngleRank\n1.5,2,3,10,-1.5\n4,5,6,20,2\n")
    _write(f"{scratch}/0002.csv", '"X","Y","Z","Intensity","ScanAngleRank"\n1.5,2,3,10,-1.5\n')
    _write(f"{scratch}/0003.csv", "intensity,z,scananglerank,x,y\n10,3,-1.5,1.5,2\n")
    _write(f"{scratch}/0004.csv", "X,Y,Z,Intensity,ScanAngleRank,Classification\n1.5,2,3,10,-1.5,6\n")
    _write(f"{scratch}/0005.csv", "X,Y,Z,Intensity,ScanAngleRank\n")
    cols = ["X", "Y", "Z", "Intensity", "ScanAngleRank"]
    rows = sorted(tuple(r) for r in read_text(spark, scratch, columns=cols).collect())
    assert rows == [(1, 0, 1.5, 2.0, 3.0, 10, -1.5), (1, 1, 4.0, 5.0, 6.0, 20, 2.0), (2, 0, 1.5, 2.0, 3.0, 10, -1.5),
                    (3, 0, 1.5, 2.0, 3.0, 10, -1.5), (4, 0, 1.5, 2.0, 3.0, 10, -1.5)]


def test_malformed_number_fails_the_read(spark, scratch):
    _write(f"{scratch}/0001.csv", "X,Y,Z,Intensity,ScanAngleRank\n1.5,2,3,10,-1.5\n1.2.3,2,3,10,0\n")
    with pytest.raises(Exception):
        read_text(spark, scratch).collect()


@pytest.mark.parametrize("field", ["1.5f", "1d", "0x1p3", "1 2", "1e", "\t1", "inf", "true"])
def test_only_decimal_numbers_are_read(spark, scratch, field):
    _write(f"{scratch}/0001.csv", f"X,Y,Z\n1e2,-.5, +7. \nNaN,-Infinity,\r\n{field},2,3\n")
    rows = read_text(spark, scratch, columns=["X", "Y", "Z"])
    good = rows.where("point_idx < 2").orderBy("point_idx").collect()
    assert [str(tuple(r)) for r in good] == ["(1, 0, 100.0, -0.5, 7.0)", "(1, 1, nan, -inf, None)"]
    with pytest.raises(Exception, match="malformed X value"):
        rows.collect()


def test_no_code_of_a_read_is_too_long_to_be_compiled(spark, scratch):
    _write(f"{scratch}/0001.csv", "X,Y,Z\n1,2,3\n")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = read_text(spark, scratch)._jdf.queryExecution().executedPlan()
        stages = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package$").__getattr__("MODULE$").codegenStringSeq(plan)
        longest = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert longest and max(longest) < 8000  # bytes; the JVM interprets longer methods


def test_write_then_read_keeps_order_nulls_and_parts(spark, scratch):
    from helpers import points_frame

    df = points_frame(spark, [(3, i, i / 7, -i / 3, 1e-7 * i) for i in range(500)])
    df = df.union(points_frame(spark, [(4, 0, 1.0, 2.0, 3.0)]))
    write_text(df, f"{scratch}/out", partitions=40, max_records_per_part=60)
    assert sorted(n for n in os.listdir(f"{scratch}/out") if not n.startswith(".")) == [f"{3:020d}.csv", f"{4:020d}.csv"]
    back = read_text(spark, f"{scratch}/out").where("file_id = 3").orderBy("point_idx").collect()
    assert [r.point_idx for r in back] == list(range(500))
    assert all(r.X == i / 7 and r.Y == -i / 3 and r.Z == 1e-7 * i for i, r in enumerate(back))
    assert all(r.GpsTime is None and r.Red is None for r in back)


def test_one_file_becomes_one_text_file(spark, scratch):
    from test_las import pack_las

    from pointsieve import CleanSettings
    from pointsieve.plans.jobs import convert

    pack_las(f"{scratch}/a.las", 0, 2, [(100 * i, 200, 3, i, 9, 2, 0, 0, 7) for i in range(50)])
    convert(spark, f"{scratch}/a.las", f"{scratch}/b.csv", CleanSettings(intensity=(10, 30)), max_records_per_part=7)
    with open(f"{scratch}/b.csv", encoding="utf-8") as f:
        header, *lines = f.read().splitlines()
    assert header.startswith("X,Y,Z,Intensity,ScanAngleRank,") and [x.split(",")[:4] for x in lines] == [
        [f"{i}.0", "2.0", "0.03", str(i)] for i in range(10, 31)]
    convert(spark, f"{scratch}/a.las", f"{scratch}/none.csv", CleanSettings(intensity=(None, -1)))
    with open(f"{scratch}/none.csv", encoding="utf-8") as f:
        assert f.read() == header + "\n"
    with pytest.raises(FileExistsError):
        convert(spark, f"{scratch}/a.las", f"{scratch}/b.csv")


def _lines(spark, export_lines):
    rows = [(eid, n + 1, f"/made/up/{eid}.csv", line) for eid, lines in export_lines.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export_id long, line_no long, path string, line string")


def test_export_ingestion_reasons_and_values(spark):
    # made-up exports: one good file with dirt, one without a ScanAngleRank column
    lines = _lines(spark, {
        1: ["﻿\"x\", y ,Z,INTENSITY,ScanAngleRank\r", "1,2,3,4,5\r", "", " -0.000 ,NaN,1e2,65535,-1.5", "1,2,3,4",
            "1,,3,4,5", "1,2,3−1,4,5", "1,2,3,4.5,5", "1,2,3,65536,5", "1,2,3,4,5\r"],
        2: ["X,Y,Z,Intensity", "1,2,3,4"],
    })
    c = exports.classify_lines(lines)
    good = sorted(tuple(r) for r in exports.good_points(c).collect())
    assert [g[:2] for g in good] == [(1, 2), (1, 4), (1, 10)]
    assert str(good[1][2]) == "-0.0" and good[1][3] != good[1][3] and good[1][5] == 65535
    rejects = {(r.export_id, r.line_no): r.reason for r in exports.rejected_lines(c).collect()}
    assert rejects == {(1, 5): "field_count", (1, 6): "empty_field", (1, 7): "bad_number", (1, 8): "intensity_range",
                       (1, 9): "intensity_range", (2, 1): "header", (2, 2): "header"}
    s = {r.export_id: r for r in exports.export_summary(c).collect()}
    assert (s[1].header_ok, s[1].data_lines, s[1].good, s[1].rejected, s[1].blank) == (True, 8, 3, 5, 1)
    assert (s[2].header_ok, s[2].data_lines, s[2].good, s[2].rejected) == (False, 1, 0, 1)


def test_reader_without_broadcast_gives_the_same_rows(spark, scratch):
    _write(f"{scratch}/0001.csv", "X,Y,Z,Intensity,ScanAngleRank\n" + "".join(f"{i},1,2,{i},0\n" for i in range(40)))
    cols = ["X", "Y", "Z", "Intensity", "ScanAngleRank"]
    direct = sorted(tuple(r) for r in read_text(spark, scratch, columns=cols).collect())
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = sorted(tuple(r) for r in read_text(spark, scratch, columns=cols).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert direct == joined and [r[1] for r in direct] == list(range(40))


@pytest.mark.parametrize("line", ["1.5f,2,3", "1,2", "1,2\r,3", "1,2,3\u2028"])
def test_lines_that_are_no_numbers_fail_the_read(spark, scratch, line):
    with open(f"{scratch}/0001.csv", "w", encoding="utf-8", newline="") as f:
        f.write(f"X,Y,Z\n{line}\n")
    with pytest.raises(Exception):
        read_text(spark, scratch, columns=["X", "Y", "Z"]).collect()


def test_only_one_carriage_return_is_dropped(spark):
    from pyspark.sql import functions as F

    from pointsieve.functions.text import is_number, strip_line_end

    rows = spark.createDataFrame([("2\r",), ("2\r\r",), ("2\u0085",), ("2\n",)], "line string")
    assert [r[0] for r in rows.select(is_number(strip_line_end(F.col("line")))).collect()] == [True, False, False, False]
