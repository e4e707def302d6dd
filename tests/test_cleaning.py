from helpers import EDGE_ROWS, edge_frame, ids, points_frame

from pointsieve.operators.filters import filter_intensity, filter_range, filter_scan_angle
from pointsieve.plans.cleaning import FLAGSHIP, TEST_SETTINGS, CleanSettings, clean_points

ALL = set(range(len(EDGE_ROWS)))


def test_angle_limit_is_inclusive_and_absolute(spark):
    assert ids(filter_scan_angle(edge_frame(spark), 15)) == sorted(ALL - {8, 11})


def test_intensity_band(spark):
    assert ids(filter_intensity(edge_frame(spark), 10, 500)) == sorted(ALL - {0, 7, 11, 13})


def test_distance_band(spark):
    assert ids(filter_range(edge_frame(spark), 0.5, 100)) == sorted(ALL - {5, 6, 12})


def test_distance_floor_rejects_nan(spark):
    assert ids(filter_range(edge_frame(spark), 0.5, None)) == sorted(ALL - {5, 12})


def test_distance_is_never_squared(spark):
    # sqrt(0.8^2 + 1.5^2) = 1.7 exactly, while 0.8^2 + 1.5^2 > 1.7^2 in double
    assert ids(filter_range(edge_frame(spark), None, 1.7)) == [3, 5, 9, 10]


def test_dedup_only_keeps_first_and_treats_signed_zero_equal(spark):
    assert ids(clean_points(edge_frame(spark), CleanSettings(dedup=True))) == sorted(ALL - {1, 2, 9})


def test_dedup_runs_after_filters(spark):
    assert ids(clean_points(edge_frame(spark), TEST_SETTINGS)) == [1, 3, 4, 10, 14]


def test_zero_is_a_bound_and_inverted_bounds_keep_nothing(spark):
    df = edge_frame(spark)
    assert ids(filter_intensity(df, None, 0)) == []
    assert ids(filter_intensity(df, 600, 100)) == []
    assert ids(filter_scan_angle(df, -1)) == []
    assert ids(filter_scan_angle(df, 0)) == sorted(ALL - {3, 4, 8, 11})


def test_nan_bound_keeps_nothing(spark):
    assert ids(filter_scan_angle(edge_frame(spark), float("nan"))) == []


def test_absent_settings_are_identity(spark):
    df = edge_frame(spark)
    assert clean_points(df, CleanSettings(intensity=(None, None), distance=(None, None))).count() == len(EDGE_ROWS)


def test_repeated_rows_count_once(spark):
    rows = [(0, *r) for r in EDGE_ROWS[:5]] * 2
    df = points_frame(spark, rows)
    assert ids(clean_points(df, CleanSettings(intensity=(None, 1000)))) == [0, 1, 2, 3, 4]
    assert ids(clean_points(df, CleanSettings(dedup=True))) == [0, 3, 4]


def test_dedup_spans_files_and_is_idempotent_and_partition_blind(spark):
    rows = [(f, i, float(i % 3), 0.0, 0.0) for f in (2, 1, 3) for i in range(6)]
    df = points_frame(spark, rows)
    once = clean_points(df, CleanSettings(dedup=True))
    kept = sorted((r["file_id"], r["point_idx"]) for r in once.collect())
    assert kept == [(1, 0), (1, 1), (1, 2)]
    twice = clean_points(once, CleanSettings(dedup=True))
    assert sorted((r["file_id"], r["point_idx"]) for r in twice.collect()) == kept
    shuffled = clean_points(df.repartition(5), CleanSettings(dedup=True))
    assert sorted((r["file_id"], r["point_idx"]) for r in shuffled.collect()) == kept


def test_flagship_plan_pushes_filters_and_shuffles_once(spark, data_root):
    import io
    from contextlib import redirect_stdout

    from pointsieve.plans.runs import points

    df = clean_points(points(spark, f"{data_root}/sf0.001"), FLAGSHIP)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert plan.count("Exchange (") == 1
    assert "WindowGroupLimit" in plan
    assert "GreaterThanOrEqual(Intensity,50)" in plan
    assert "LessThanOrEqual(ScanAngleRank,15.0)" in plan


def test_run_report_matches_the_files_written(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from pointsieve.plans.jobs import load_report, run_job
    from pointsieve.plans.runs import points

    dst = f"{scratch}/flagship.parquet"
    report = run_job(points(spark, f"{data_root}/sf0.001"), dst, FLAGSHIP)
    written = spark.read.parquet(dst).agg(F.count(F.lit(1)), F.min("X"), F.max("Z")).first()
    assert load_report(dst) == report
    assert (report.points_processed, report.min_x, report.max_z) == tuple(written)


def test_runs_with_nothing_kept_return_empty_tables(spark, scratch):
    from helpers import points_frame

    from pointsieve.plans import octree_runs, runs

    # a made-up table folder whose only points fail every flagship test
    points_frame(spark, [(1, i, 500.0, 0.0, 0.0, 5, 40.0) for i in range(3)]).write.parquet(f"{scratch}/scan_points.parquet")
    spark.createDataFrame([(1, 9)], "file_id long, flight_id long").write.parquet(f"{scratch}/scan_files.parquet")
    assert runs.clean_flagship(spark, scratch).count() == 0
    assert runs.clean_each_tile(spark, scratch).count() == 0
    assert runs.merge_flight_tiles(spark, scratch).count() == 1
    assert octree_runs.sink_octree(spark, scratch).count() == 3


def test_repeats_are_dropped_after_the_only_shuffle(spark):
    from pointsieve.operators.dedup import drop_repeats

    rows = [(file, i, 1.0, 2.0, 3.0) for file in (1, 2) for i in range(5)]
    found = drop_repeats(points_frame(spark, rows + rows[:4]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted((r.file_id, r.point_idx) for r in found.collect()) == [r[:2] for r in rows]


def test_positions_are_sorted_only_in_shuffled_partitions(spark):
    from pointsieve.operators.dedup import dedup_xyz

    rows = [(file, i, 1.0 * (i % 3), 2.0, 3.0) for file in (2, 1) for i in range(9)]
    found = dedup_xyz(points_frame(spark, rows + rows[:4]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
    assert sorted((r.file_id, r.point_idx) for r in found.collect()) == [(1, 0), (1, 1), (1, 2)]
