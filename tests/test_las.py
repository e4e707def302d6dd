"""LAS reading and writing, checked against bytes packed here with `struct`."""

import os
import struct

import pytest
from helpers import points_frame

from pointsieve.sources.las import read_las, write_las

FORMAT_RECORD = {0: "<iiiHBBbBH", 1: "<iiiHBBbBHd", 3: "<iiiHBBbBHdHHH", 6: "<iiiHBBBBhHd", 8: "<iiiHBBBBhHdHHHH"}
BASE = {0: 20, 1: 28, 3: 34, 6: 30, 8: 38}


def pack_las(path, fmt, minor, records, scale=(0.01, 0.01, 0.01), offset=(0.0, 0.0, 0.0), vlrs=(), extra=b"",
             signature=b"LASF", declared=None, cut=0, compressed=False):
    """Write a LAS file by hand: header, VLRs, then records (each followed by `extra`)."""
    header_size = {2: 227, 3: 235, 4: 375}[minor]
    vlr_bytes = b"".join(
        struct.pack("<H16sHH32s", 0, user.encode(), rec, len(payload), b"made up for the test") + payload
        for user, rec, payload in vlrs
    )
    count = len(records) if declared is None else declared
    reclen = BASE[fmt] + len(extra)
    h = bytearray(header_size)
    struct.pack_into("<4sHH16s", h, 0, signature, 0, 1, b"\0" * 16)
    struct.pack_into("<BB32s32sHH", h, 24, 1, minor, b"test", b"test", 1, 2026)
    struct.pack_into("<HII", h, 94, header_size, header_size + len(vlr_bytes), len(vlrs))
    struct.pack_into("<BH", h, 104, fmt | (128 if compressed else 0), reclen)
    struct.pack_into("<6I", h, 107, count if fmt < 6 else 0, 0, 0, 0, 0, 0)
    struct.pack_into("<6d", h, 131, *scale, *offset)
    struct.pack_into("<6d", h, 179, 0, 0, 0, 0, 0, 0)
    if minor == 4:
        struct.pack_into("<QIQ", h, 235, 0, 0, count)
    body = b"".join(struct.pack(FORMAT_RECORD[fmt], *r) + extra for r in records)
    data = bytes(h) + vlr_bytes + body
    with open(path, "wb") as f:
        f.write(data[: len(data) - cut] if cut else data)


def test_format1_with_offset_vlr_and_extra_bytes(spark, scratch):
    # bits A: return 2 of 3, scan direction; B: class 6 with key point
    recs = [(100 + i, -200, 5, 1000 + i, 2 | (3 << 3) | (1 << 6), 6 | (1 << 6), -15 + i, 7, 42, 1000.5 + i) for i in range(5)]
    pack_las(f"{scratch}/00000000000000000007.las", 1, 2, recs, offset=(1000.0, 2000.0, 0.0),
             vlrs=[("LASF_Projection", 2112, b"GEOGCS[made up]\0")], extra=b"\x01\x02")
    rows = read_las(spark, scratch).orderBy("point_idx").collect()
    assert [r.point_idx for r in rows] == list(range(5))
    r = rows[2]
    assert r.file_id == 7
    assert r.X == 102 * 0.01 + 1000.0 and r.Y == -200 * 0.01 + 2000.0 and r.Z == 5 * 0.01
    assert (r.Intensity, r.ReturnNumber, r.NumberOfReturns, r.ScanDirectionFlag, r.EdgeOfFlightLine) == (1002, 2, 3, True, False)
    assert (r.Classification, r.Synthetic, r.KeyPoint, r.Withheld) == (6, False, True, False)
    assert (r.ScanAngleRank, r.UserData, r.PointSourceId, r.GpsTime) == (-13.0, 7, 42, 1002.5)
    assert r.Overlap is None and r.ScanChannel is None and r.Red is None and r.Infrared is None
    assert bytes(r.ExtraBytes) == b"\x01\x02"


def test_format6_and_format8_fields(spark, scratch):
    # byte C: return 3 of 5; byte D: synthetic, overlap, channel 2, edge of flight line
    d = 1 | (1 << 3) | (2 << 4) | (1 << 7)
    pack_las(f"{scratch}/00000000000000000001.las", 6, 4, [(1, 2, 3, 65535, 3 | (5 << 4), d, 200, 9, -2500, 65535, 7.25)])
    pack_las(f"{scratch}/00000000000000000002.las", 8, 4,
             [(4, 5, 6, 10, 1 | (1 << 4), 0, 2, 0, 2500, 1, 8.5, 100, 200, 300, 400)], scale=(0.25, 0.25, 0.25))
    rows = {r.file_id: r for r in read_las(spark, scratch).collect()}
    a, b = rows[1], rows[2]
    assert (a.ReturnNumber, a.NumberOfReturns, a.Classification, a.Intensity) == (3, 5, 200, 65535)
    assert (a.Synthetic, a.KeyPoint, a.Withheld, a.Overlap, a.ScanChannel, a.ScanDirectionFlag, a.EdgeOfFlightLine) == (
        True, False, False, True, 2, False, True)
    assert abs(a.ScanAngleRank - (-15.0)) < 1e-5 and a.GpsTime == 7.25 and a.PointSourceId == 65535
    assert (b.X, b.Y, b.Z) == (1.0, 1.25, 1.5)
    assert (b.Red, b.Green, b.Blue, b.Infrared) == (100, 200, 300, 400)
    assert abs(b.ScanAngleRank - 15.0) < 1e-5 and b.ExtraBytes is None


def test_split_reads_change_no_row(spark, scratch):
    recs = [(i, -i, i % 7, i % 65536, 1 | (1 << 3), 2, 0, 0, 1) for i in range(2000)]
    pack_las(f"{scratch}/00000000000000000003.las", 0, 2, recs)
    whole = read_las(spark, scratch).collect()
    split = read_las(spark, scratch, split_bytes=20 * 97).collect()
    assert sorted(whole) == sorted(split) and len(split) == 2000
    assert sorted(r.point_idx for r in split) == list(range(2000))


def test_empty_file_gives_no_rows(spark, scratch):
    pack_las(f"{scratch}/00000000000000000004.las", 3, 2, [])
    assert read_las(spark, scratch).count() == 0


@pytest.mark.parametrize("bad", ["signature", "compressed", "truncated"])
def test_unreadable_files_fail_the_read(spark, scratch, bad):
    recs = [(1, 2, 3, 4, 9, 2, 0, 0, 1)] * 4
    pack_las(f"{scratch}/00000000000000000005.las", 0, 2, recs)
    kw = {"signature": dict(signature=b"LASX"), "compressed": dict(compressed=True), "truncated": dict(cut=7)}[bad]
    pack_las(f"{scratch}/00000000000000000006.las", 0, 2, recs, **kw)
    with pytest.raises(Exception):
        read_las(spark, scratch).collect()


def _parse_written(path):
    with open(path, "rb") as f:
        data = f.read()
    minor = data[25]
    offset, = struct.unpack_from("<I", data, 96)
    fmt, reclen = struct.unpack_from("<BH", data, 104)
    count = struct.unpack_from("<Q", data, 247)[0] if minor == 4 else struct.unpack_from("<I", data, 107)[0]
    scale = struct.unpack_from("<3d", data, 131)
    off = struct.unpack_from("<3d", data, 155)
    mx, nx, my, ny, mz, nz = struct.unpack_from("<6d", data, 179)
    xs = [struct.unpack_from("<iii", data, offset + i * reclen) for i in range(count)]
    return minor, fmt, count, (nx, mx, ny, my, nz, mz), [(x * scale[0] + off[0], y * scale[1] + off[1], z * scale[2] + off[2]) for x, y, z in xs]


def test_writer_defaults_true_counts_and_rounding(spark, scratch):
    # 0.125 / 0.01 is exactly 12.5: halves go away from zero (13, -13), never truncated or to even
    df = points_frame(spark, [(9, 0, 0.125, -0.125, 1.0), (9, 1, 2.0, 3.0, -4.0), (9, 2, -1.0, 0.0, 0.0)])
    write_las(df, f"{scratch}/out")
    files = [n for n in os.listdir(f"{scratch}/out") if n.endswith(".las")]
    assert files == ["00000000000000000009.las"]
    minor, fmt, count, bounds, xyz = _parse_written(f"{scratch}/out/{files[0]}")
    assert (minor, fmt, count) == (2, 3, 3)
    assert [round(v / 0.01) for v in xyz[0]] == [13, -13, 100]
    assert bounds == (min(p[0] for p in xyz), max(p[0] for p in xyz), min(p[1] for p in xyz), max(p[1] for p in xyz),
                      min(p[2] for p in xyz), max(p[2] for p in xyz))


def test_writer_rejects_overflow(spark, scratch):
    df = points_frame(spark, [(1, 0, 3.0e7, 0.0, 0.0)])
    with pytest.raises(Exception):
        write_las(df, f"{scratch}/out")


@pytest.mark.parametrize("minor", [2, 4])
def test_large_file_is_encoded_in_parts_and_written_as_one(spark, scratch, minor):
    rows = [(4, i, float(i), float(-i), 0.5) for i in range(3000)] + [(5, 0, 1.0, 1.0, 1.0)]
    df = points_frame(spark, rows)
    write_las(df, f"{scratch}/out", max_records_per_part=700, scale=(0.5, 0.5, 0.5), version_minor=minor)
    assert sorted(n for n in os.listdir(f"{scratch}/out") if not n.startswith(".")) == [f"{4:020d}.las", f"{5:020d}.las"]
    _, _, count, bounds, xyz = _parse_written(f"{scratch}/out/{4:020d}.las")
    assert count == 3000 and bounds == (0.0, 2999.0, -2999.0, 0.0, 0.5, 0.5)
    assert xyz == [(float(i), float(-i), 0.5) for i in range(3000)]
    back = read_las(spark, f"{scratch}/out").select("file_id", "point_idx", "X", "Y", "Z").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_record_numbers_survive_filtering(spark, scratch):
    df = points_frame(spark, [(2, i, float(i), 0.0, 0.0) for i in range(0, 40, 3)])
    write_las(df, f"{scratch}/out", keep_index=True)
    back = read_las(spark, f"{scratch}/out").collect()
    assert sorted(r.point_idx for r in back) == list(range(0, 40, 3))
    assert all(r.X == float(r.point_idx) and r.ExtraBytes is None for r in back)


def test_small_files_share_tasks_and_tasks_hold_only_their_own(spark, scratch):
    import pickle

    from pointsieve.sources.las import _LasReader

    for f in range(1, 41):
        pack_las(f"{scratch}/{f:020d}.las", 0, 2, [(i, f, 0, i, 9, 2, 0, 0, 1) for i in range(f)])
    reader = _LasReader({"path": scratch, "tasks": "4"})
    tasks = reader.partitions()
    assert len(tasks) == 4 and sum(len(t.ranges) for t in tasks) == 40
    assert len(pickle.dumps(reader)) < 200
    folder = read_las(spark, scratch).collect()
    listed = read_las(spark, sorted(f"{scratch}/{n}" for n in os.listdir(scratch) if n.endswith(".las"))).collect()
    assert sorted(folder) == sorted(listed) and len(folder) == 820


def test_column_pruned_read_matches_full_read(spark, scratch):
    recs = [(i, -i, 3, i, 9, 2, -5, 0, 1, 1.5 * i) for i in range(50)]
    pack_las(f"{scratch}/00000000000000000008.las", 1, 2, recs)
    cols = ["file_id", "point_idx", "X", "Z", "ScanAngleRank"]
    full = sorted(tuple(r) for r in read_las(spark, scratch).select(*cols).collect())
    pruned = read_las(spark, scratch, columns=["Z", "X", "point_idx", "file_id", "ScanAngleRank"])
    assert pruned.columns == ["file_id", "point_idx", "X", "Z", "ScanAngleRank"]
    assert sorted(tuple(r) for r in pruned.collect()) == full
    with_gps = read_las(spark, scratch, columns=["point_idx", "GpsTime"]).collect()
    assert sorted(r.GpsTime for r in with_gps) == [1.5 * i for i in range(50)]


def test_convert_las_folder_to_parquet_keeps_every_point(spark, scratch):
    from pointsieve.plans.jobs import convert

    recs = [(i, 2 * i, 3, i, 9, 2, 0, 0, 1, 0.5 * i) for i in range(30)]
    pack_las(f"{scratch}/00000000000000000011.las", 1, 2, recs)
    report = convert(spark, scratch, f"{scratch}/out.parquet")
    back = spark.read.parquet(f"{scratch}/out.parquet")
    assert report.points_processed == back.count() == 30
    assert sorted(r.GpsTime for r in back.collect()) == [0.5 * i for i in range(30)]


def test_a_retried_write_attempt_adds_no_points(spark, scratch):
    import pyarrow as pa

    from pointsieve.schema import POINT_COLUMNS
    from pointsieve.sources.las import _clean_up, _LasWriter, publish

    rows = [(6, i, float(i), 1.0, 2.0) for i in range(100)]
    table = pa.Table.from_pandas(points_frame(spark, rows).select(*POINT_COLUMNS).toPandas(), preserve_index=False)
    writer = _LasWriter({"path": f"{scratch}/out", "key": "file_id", "job": "j1"})
    first = writer.write(iter(table.to_batches()))  # an attempt that is lost before it reports back
    second = writer.write(iter(table.to_batches()))
    assert first.parts and second.parts
    writer.commit([second])
    publish(spark, f"{scratch}/out", writer.temp)
    publish(spark, f"{scratch}/out", writer.temp)  # as a lost and repeated task would
    _clean_up(f"{scratch}/out", writer.temp)
    files = sorted(os.listdir(f"{scratch}/out"))
    assert files == ["00000000000000000006.las"]
    back = read_las(spark, f"{scratch}/out").collect()
    assert sorted(r.point_idx for r in back) == list(range(100))


def test_values_that_do_not_fit_and_compressed_tiles_fail(spark, scratch):
    with pytest.raises(Exception, match="Classification"):
        write_las(points_frame(spark, [{"file_id": 1, "point_idx": 0, "x": 1.0, "y": 1.0, "z": 1.0, "Classification": 200}]), f"{scratch}/a")
    pack_las(f"{scratch}/1.las", 0, 2, [(1, 2, 3, 4, 9, 2, 0, 0, 7)])
    os.link(f"{scratch}/1.las", f"{scratch}/2.laz")
    with pytest.raises(Exception, match="compressed"):
        read_las(spark, scratch).count()
