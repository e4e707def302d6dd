"""Whole LAS files: complete copies, one named file in and out, damaged archives."""

import os
import struct

import pytest
from test_las import _parse_written, pack_las

from pointsieve import CleanSettings
from pointsieve.plans.jobs import clean_archive, clean_near, convert, load_report
from pointsieve.sources.las import box_meets, read_las
from pointsieve.sources.las_files import check_files, describe_files
from pointsieve.streaming.landing import clean_landed, watch_folder

RECORDS = [(1234 + i, 2, 3, 60 + i, 0x11, 0, 200, 1, 0, 7, 0.5) for i in range(5)]
#: Made up for the test: one record is longer than an ordinary record can be.
BEHIND = [(7, b"x" * 70_000), (2112, b"PROJCS[made up]"), (9, b"")]


def append_records(path, records):
    """Write records behind the points by hand."""
    with open(path, "r+b") as f:
        start = f.seek(0, os.SEEK_END)
        for record, payload in records:
            f.write(struct.pack("<H16sHQ32s", 0, b"LASF_Projection", record, len(payload), b"made up for the test") + payload)
        f.seek(235)
        f.write(struct.pack("<QI", start, len(records)))


def content(path):
    with open(path, "rb") as f:
        return f.read()


def test_a_copy_loses_nothing(spark, scratch):
    os.makedirs(f"{scratch}/in")
    pack_las(f"{scratch}/in/1.las", 6, 4, RECORDS, vlrs=[("made_up", 1, b"near")], extra=b"ab")
    append_records(f"{scratch}/in/1.las", BEHIND)
    pack_las(f"{scratch}/in/2.las", 3, 2, [])
    pack_las(f"{scratch}/in/3.LAS", 0, 2, [(1, 2, 3, 4, 9, 2, 0, 0, 7)])
    report = convert(spark, f"{scratch}/in", f"{scratch}/out")
    assert (report.points_processed, report.max_x) == (6, 12.38) and load_report(f"{scratch}/out") == report
    convert(spark, f"{scratch}/out", f"{scratch}/again")
    for name in ("1.las", "2.las", "3.LAS"):
        assert content(f"{scratch}/in/{name}") == content(f"{scratch}/out/{name}") == content(f"{scratch}/again/{name}")
    row = describe_files(spark, f"{scratch}/out").where("file_id = 1").first()
    assert (row.points, row.record_length, row.vlr_payloads, row.evlr_payloads) == (5, 32, [b"near"], [p for _, p in BEHIND])
    with pytest.raises(FileExistsError):
        convert(spark, f"{scratch}/in", f"{scratch}/out")


def test_one_named_file_is_cleaned_to_one_named_file(spark, scratch):
    source, target = f"{scratch}/cli_test.las", f"{scratch}/test_output.las"
    pack_las(source, 6, 4, RECORDS, scale=(0.001, 0.001, 0.001), extra=b"ab")
    append_records(source, BEHIND)
    report = convert(spark, source, target, CleanSettings(intensity=(61, 63)))
    assert report.points_processed == 3 and load_report(target) == report
    _, fmt, count, bounds, xyz = _parse_written(target)
    assert (fmt, count, [round(p[0], 3) for p in xyz]) == (6, 3, [1.235, 1.236, 1.237]) and bounds[:2] == (xyz[0][0], xyz[2][0])
    rows = read_las(spark, target).collect()
    assert {(r.Classification, bytes(r.ExtraBytes)) for r in rows} == {(200, b"ab")}
    assert describe_files(spark, target).first().evlr_payloads == [p for _, p in BEHIND]
    assert sorted(n for n in os.listdir(scratch) if not n.startswith((".", "_"))) == ["cli_test.las", "test_output.las"]
    with pytest.raises(FileExistsError):
        convert(spark, source, target, CleanSettings(intensity=(61, 63)))
    convert(spark, source, f"{scratch}/none.las", CleanSettings(intensity=(0, 1)))
    assert read_las(spark, f"{scratch}/none.las").count() == 0
    assert describe_files(spark, f"{scratch}/none.las").first().evlr_payloads == [p for _, p in BEHIND]


def test_a_large_named_file_keeps_the_input_order(spark, scratch):
    pack_las(f"{scratch}/a.las", 0, 2, [(i * 7 % 5000, i, 3, i % 60000, 9, 2, 0, 0, 7) for i in range(5000)])
    convert(spark, f"{scratch}/a.las", f"{scratch}/b.las", CleanSettings(intensity=(None, 4000)), max_records_per_part=300)
    assert [round(p[1] * 100) for p in _parse_written(f"{scratch}/b.las")[4]] == list(range(4001))


def test_damaged_files_are_set_aside(spark, scratch):
    same = [(1, 1, 1, 4, 9, 2, 0, 0, 1), (2, 2, 2, 4, 9, 2, 0, 0, 1), (1, 1, 1, 4, 9, 2, 0, 0, 1)]
    os.makedirs(f"{scratch}/in")
    pack_las(f"{scratch}/in/1.las", 0, 2, same, cut=7)
    pack_las(f"{scratch}/in/2.las", 0, 2, same, signature=b"LASX", compressed=True)
    pack_las(f"{scratch}/in/3.las", 0, 2, same, compressed=True)
    pack_las(f"{scratch}/in/4.las", 0, 2, same)
    pack_las(f"{scratch}/in/5.las", 0, 2, [(3, 3, 3, 4, 9, 2, 0, 0, 1), *same], declared=1)
    pack_las(f"{scratch}/in/6.las", 0, 2, [], )
    for name, data in (("7.las", b""), ("8.las", b"LASF"), ("9.laz", content(f"{scratch}/in/3.las"))):
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(data)
    found = {r.file_id: (r.status, r.kept) for r in clean_archive(spark, f"{scratch}/in", f"{scratch}/out", CleanSettings(dedup=True)).collect()}
    bad = {1: "truncated", 2: "signature", 3: "compressed", 7: "signature", 8: "truncated", 9: "compressed"}
    assert found == {4: ("ok", 2), 5: ("ok", 1), 6: ("ok", 0)} | {i: (reason, None) for i, reason in bad.items()}
    aside = spark.read.parquet(f"{scratch}/out/_set_aside").collect()
    assert {r.file_id: r.status for r in aside} == bad
    assert sorted((r.file_id, r.point_idx) for r in read_las(spark, f"{scratch}/out").collect()) == [(4, 0), (4, 1), (5, 0)]
    assert {r.status for r in check_files(spark, f"{scratch}/out").collect()} == {"ok"}
    for i in (4, 5, 6):
        os.rename(f"{scratch}/in/{i}.las", f"{scratch}/{i}.las")
    assert clean_archive(spark, f"{scratch}/in", f"{scratch}/none", CleanSettings(dedup=True)).where("kept IS NULL").count() == 6


def test_boxes_and_distances():
    box = (3.0, 9.0, -4.0, 1.0, -5.0, -4.0)  # nearest at (3, 0, -4), farthest at (9, -4, -5)
    assert box_meets(box, 0, 5) and not box_meets(box, 0, 4.999) and box_meets(box, None, None)
    assert box_meets(box, 122**0.5, None) and not box_meets(box, 11.1, None)
    assert box_meets((-1.0, 1.0) * 3, None, 0) and box_meets((float("nan"),) * 6, 1, 2)


def set_bounds(path, low, high):
    """State the bounds of all axes in a LAS header."""
    with open(path, "r+b") as f:
        f.seek(179)
        f.write(struct.pack("<6d", *(high, low) * 3))


def test_files_beyond_the_distance_stay_unread(spark, scratch):
    at = lambda *metres: [(round(m * 100), 0, 0, 4, 9, 2, 0, 0, 1) for m in metres]
    os.makedirs(f"{scratch}/in")
    # The third and fourth file hold points within the limit that their headers deny, so reading them would show.
    for name, points, low, high in [(1, at(1, 99, 101), 0, 101), (2, at(60, 70), 60, 70), (3, at(5, 6), 58, 70), (4, at(2), 0, 0.1), (5, [], 0, 0)]:
        pack_las(f"{scratch}/in/{name}.las", 0, 2, points)
        set_bounds(f"{scratch}/in/{name}.las", low, high)
    found = clean_near(spark, f"{scratch}/in", f"{scratch}/out", CleanSettings(distance=(0.5, 100)))
    assert {r.file_id: (r.opened, r.kept) for r in found.collect()} == {1: (True, 2), 2: (False, 0), 3: (False, 0), 4: (False, 0), 5: (False, 0)}
    assert sorted((r.file_id, r.point_idx) for r in read_las(spark, f"{scratch}/out").collect()) == [(1, 0), (1, 1)]
    assert read_las(spark, f"{scratch}/in").count() == 8


def test_files_are_cleaned_as_they_land(spark, scratch):
    src, dst, run = f"{scratch}/in", f"{scratch}/out", CleanSettings(intensity=(5, None), dedup=True)
    point = lambda x, intensity: (x, 0, 0, intensity, 9, 2, 0, 0, 1)
    os.makedirs(src)
    assert clean_landed(spark, src, dst, run) == 0
    pack_las(f"{src}/3.las", 0, 2, [point(1, 9), point(2, 9), point(1, 9)], cut=1)
    pack_las(f"{src}/7.las", 0, 2, [point(1, 4), point(1, 9), point(1, 9), point(3, 9)])
    pack_las(f"{src}/8.laz", 0, 2, [point(1, 9)], compressed=True)
    with open(f"{src}/9.las", "wb"):
        pass
    with open(f"{src}/notes.las", "wb"):
        pass
    assert clean_landed(spark, src, dst, run) == 1 and clean_landed(spark, src, dst, run) == 0
    first = content(f"{dst}/{7:020d}.las")
    os.makedirs(f"{dst}/_temporary/stopped")  # what a killed run can leave
    pack_las(f"{dst}/_temporary/stopped/3.las", 0, 2, [point(1, 9)])
    pack_las(f"{src}/3.las", 0, 2, [point(1, 9), point(2, 9), point(1, 9)])
    pack_las(f"{src}/9.las", 0, 2, [point(1, 1)])
    looks = iter([False, False, True])
    watch_folder(spark, src, dst, run, every=0.01, stop=lambda: next(looks))
    assert {r.file_id: r.points for r in check_files(spark, dst).collect()} == {3: 2, 7: 2, 9: 0}
    assert sorted((r.file_id, r.point_idx) for r in read_las(spark, dst).collect()) == [(3, 0), (3, 1), (7, 1), (7, 3)]
    assert content(f"{dst}/{7:020d}.las") == first
