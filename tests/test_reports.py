import itertools
from collections import Counter

import pytest
from helpers import points_frame

from pointsieve.operators import quality, summary
from pointsieve.operators.approx import distinct_positions


def _overlap(spark):
    # made-up tiles: a calibration position in every file, pairwise overlaps, a repeated record
    rows = []
    for f in range(1, 7):
        rows += [(f, i, 31.25, -18.5, 2.75) for i in range(5)]
        rows += [(f, 100 + i, float(i), float(f % 2), 0.0) for i in range(4)]
        rows += [(f, 200, float(f), -0.0 if f == 3 else 0.0, 9.0)]
    rows += [(2, 0, 31.25, -18.5, 2.75)]
    return rows


def test_shared_positions_matches_brute_force(spark):
    rows = _overlap(spark)
    got = {(r.file_a, r.file_b): r.shared_positions for r in quality.shared_positions(points_frame(spark, rows)).collect()}
    files = {}
    for f, _, x, y, z in rows:
        files.setdefault(f, set()).add((x, y + 0.0, z))
    want = {}
    for a, b in itertools.combinations(sorted(files), 2):
        n = len(files[a] & files[b])
        if n:
            want[(a, b)] = n
    assert got == want


def test_top_positions_and_dedup_loss(spark):
    df = points_frame(spark, _overlap(spark))
    top = quality.top_positions(df, 2).collect()
    assert (top[0].rank, top[0].X, top[0].points, top[0].files) == (1, 31.25, 30, 6)
    loss = {r.file_id: r for r in quality.dedup_loss(df).collect()}
    assert all(r.points == r.kept + r.removed_within + r.removed_across for r in loss.values())
    assert (loss[1].kept, loss[1].removed_within) == (6, 4)


def test_counts_on_empty_and_repeats(spark):
    empty = points_frame(spark, []).select("file_id", "point_idx", "X", "Y", "Z")
    assert tuple(summary.count_points(empty).first()) == (0, 0)
    t = summary.cloud_metadata_total(empty).first()
    assert (t.files, t.points, t.min_x) == (0, 0, None)
    df = points_frame(spark, _overlap(spark))
    assert tuple(summary.count_points(df).first()) == (61, 60)
    rep = quality.repeated_records(df).collect()
    assert [(r.file_id, r.rows, r.points, r.repeated, r.first_repeated_idx) for r in rep] == [(2, 11, 10, 1, 0)]


def test_distinct_estimate_within_two_percent(spark):
    rows = [(1, i, float(i % 5000), float(i % 37), 0.0) for i in range(40000)]
    df = points_frame(spark, rows)
    exact = len(Counter((r[2], r[3]) for r in rows))
    est = distinct_positions(df).first().estimate
    assert abs(est - exact) / exact < 0.02


def test_coordinate_systems_with_odd_bytes(spark):
    from pointsieve.operators.headers import crs_catalog, crs_conflicts

    kind = "array<struct<user_id:string,record_id:int,description:string,payload:binary>>"
    wkt = lambda payload: [("LASF_Projection", 2112, "", payload)]
    files = spark.createDataFrame(
        [(1, 7, wkt(b"GEO\x10\0\0")), (2, 7, wkt(b"GEO\x10")), (3, 8, wkt(b"caf\xe9\0")), (4, 8, wkt(b"caf\xe8")), (5, 9, [])],
        f"file_id long, flight_id long, vlrs {kind}")
    found = {r.file_id: (r.vlr_count, r.crs_kind, r.crs_wkt) for r in crs_catalog(files).collect()}
    assert found[1] == found[2] == (1, "wkt", "GEO\x10") and found[3] == (1, "wkt", "caf\ufffd") and found[5] == (0, "none", None)
    assert {r.flight_id: (r.files, r.crs_variants, r.conflict) for r in crs_conflicts(files).collect()} == {
        7: (2, 1, False), 8: (2, 2, True), 9: (1, 1, False)}


def test_each_tile_is_written_as_one_file(spark, data_root, monkeypatch):
    import os

    from pointsieve.plans import runs

    monkeypatch.setattr(runs, "run_dir", lambda spark, name: f"{spark.conf.get('spark.checkpoint.dir')}/tiles-of-this-test")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = runs.clean_each_tile(spark, f"{data_root}/sf0.001")
        tiles = kept.select("file_id").distinct().count()
        written = [f for _, _, names in os.walk(f"{spark.conf.get('spark.checkpoint.dir')}/tiles-of-this-test") for f in names if f.endswith(".parquet")]
        assert len(written) == tiles > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("together", [2, 256])
def test_files_of_one_position_are_paired_whole_in_shares(spark, monkeypatch, together):
    from itertools import combinations

    monkeypatch.setattr(quality, "FILES_TOGETHER", together)
    rows = [(f, 0, 0.0, 0.0, 0.0) for f in range(9)] + [(f, 1, 1.0, 2.0, 3.0) for f in (2, 5)] + [(7, 1, 9.0, 9.0, 9.0)]
    found = {tuple(r) for r in quality.shared_positions(points_frame(spark, rows)).collect()}
    assert found == {(a, b, 2 if (a, b) == (2, 5) else 1) for a, b in combinations(range(9), 2)}
