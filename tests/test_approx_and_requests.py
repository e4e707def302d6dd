import math

import duckdb

from pointsieve.plans import reports


def test_quantiles_within_rank_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pts = duckdb.sql(
        f"SELECT DISTINCT ON (file_id, point_idx) Intensity, sqrt(X*X + Y*Y + Z*Z) FROM '{folder}/scan_points.parquet'"
    ).fetchall()
    n = len(pts)
    for col, query in ((0, reports.approx_intensity_quantiles), (1, reports.approx_range_quantiles)):
        values = sorted(p[col] for p in pts)
        rows = sorted(tuple(r) for r in query(spark, folder).collect())
        assert [r[0] for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
        for q, v in rows:
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in set(values) and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
        assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_distinct_estimate_within_two_percent_of_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = duckdb.sql(
        f"SELECT count(DISTINCT (X + 0.0, Y + 0.0, Z + 0.0)) FROM '{folder}/scan_points.parquet'"
    ).fetchall()[0][0]
    est = reports.approx_distinct_positions(spark, folder).first().estimate
    assert abs(est - exact) / exact <= 0.02


def _expected_points(folder, cmd, file_id, point_count):
    conds = [f"file_id = {file_id}", f"point_idx < {point_count}"]

    def bound(expr, lo, hi):
        if lo is not None:
            conds.append("FALSE" if math.isnan(lo) else f"{expr} >= {lo!r} AND NOT isnan({expr})")
        if hi is not None:
            conds.append("FALSE" if math.isnan(hi) else f"{expr} <= {hi!r}")

    if cmd.incidence_angle_max is not None:
        bound("abs(CAST(ScanAngleRank AS DOUBLE))", None, cmd.incidence_angle_max)
    bound("CAST(Intensity AS DOUBLE)", cmd.intensity_min, cmd.intensity_max)
    bound("sqrt(X*X + Y*Y + Z*Z)", cmd.range_min, cmd.range_max)
    where = " AND ".join(c.replace("inf", "'inf'::DOUBLE") for c in conds)
    base = f"(SELECT DISTINCT ON (file_id, point_idx) * FROM '{folder}/scan_points.parquet') p"
    if cmd.deduplicate:
        sql = (f"SELECT count(DISTINCT (X + 0.0, Y + 0.0, Z + 0.0)) FROM {base} WHERE {where}")
    else:
        sql = f"SELECT count(*) FROM {base} WHERE {where}"
    return duckdb.sql(sql).fetchall()[0][0]
