"""clean_points against a plain-Python version of the same rules, on generated clouds."""

import math

import numpy as np
from helpers import points_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pointsieve.plans.cleaning import CleanSettings, clean_points

coord = st.sampled_from([0.0, -0.0, 0.25, -0.5, 1.0, 3.0, 60.0, 80.0, math.nan])
point = st.tuples(
    st.integers(0, 2),  # file_id
    st.integers(0, 30),  # point_idx
    coord, coord, coord,
    st.sampled_from([0, 10, 50, 100, 500, 1000, 65535]),
    st.sampled_from([-16.0, -15.0, 0.0, 15.0, 15.006, -128.0]),
)
bound = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 10.0, 100.0, 500.0, -1.0]))
cleaning = st.builds(
    CleanSettings,
    max_angle=st.one_of(st.none(), st.sampled_from([0.0, 15.0, -1.0])),
    intensity=st.one_of(st.none(), st.tuples(bound, bound)),
    distance=st.one_of(st.none(), st.tuples(bound, bound)),
    dedup=st.booleans(),
)


def expected(rows, s: CleanSettings):
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), r)
    kept = []
    for r in sorted(by_key.values(), key=lambda r: (r[0], r[1])):
        f, i, x, y, z, inten, angle = r
        if s.max_angle is not None and not (abs(angle) <= s.max_angle):
            continue
        if s.intensity is not None:
            lo, hi = s.intensity
            if (lo is not None and not inten >= lo) or (hi is not None and not inten <= hi):
                continue
        if s.distance is not None:
            lo, hi = s.distance
            d = math.sqrt(x * x + y * y + z * z)
            if (lo is not None and not d >= lo) or (hi is not None and not d <= hi):
                continue
        kept.append(r)
    if s.dedup:
        seen, first = set(), []
        for r in kept:
            pos = tuple("NaN" if math.isnan(v) else v + 0.0 for v in r[2:5])
            if pos not in seen:
                seen.add(pos)
                first.append(r)
        kept = first
    return sorted((r[0], r[1]) for r in kept)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(point, max_size=40), s=cleaning)
def test_clean_points_matches_plain_python(spark, rows, s):
    # made-up points; a repeated (file_id, point_idx) is a copy of the first row with that key
    first = {}
    rows = [first.setdefault((r[0], r[1]), r) for r in rows]
    df = points_frame(spark, [(f, i, x, y, z, inten, float(a)) for f, i, x, y, z, inten, a in rows])
    got = sorted((r.file_id, r.point_idx) for r in clean_points(df, s).collect())
    want = expected([(f, i, x, y, z, inten, float(np.float32(a))) for f, i, x, y, z, inten, a in rows], s)
    assert got == want
