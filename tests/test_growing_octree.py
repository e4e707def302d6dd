import math
import random

from helpers import points_frame
from pyspark.sql import functions as F

from pointsieve.schema import POINT_SCHEMA
from pointsieve.streaming.arrivals import run_to_end
from pointsieve.streaming.growing_octree import GrowingOctree, grow_octree


def plain_levels(rows):
    """{(file, record): level} of points in order of arrival."""
    taken, levels = set(), {}
    for file, record, *place in rows:
        if (file, record) in levels or not all(map(math.isfinite, place)):
            continue
        cells = [(d, *(math.floor(v / 2 ** (20 - d)) for v in place)) for d in range(21)]
        levels[file, record] = next((d for d, c in enumerate(cells) if c not in taken), 21)
        taken.update(cells)
    return levels


def arrivals(seed):
    rng = random.Random(seed)
    spread = [0.4, 3, 20, 150, 900, 7000, 60000, 3e6]
    place = lambda reach: [rng.uniform(-reach, reach) for _ in range(3)]
    rows = [(file, i, *place(rng.choice(spread))) for file in (7, 3, 9, 1) for i in range(40)]
    return rows + [(1, 40, math.nan, 0.0, 0.0), (1, 41, 0.0, math.inf, 0.0), *rows[5:9], *rows[-3:]]


def found(octree):
    rows = [((r.file_id, r.point_idx), r.level) for r in octree.read().collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_levels_do_not_depend_on_batches(spark, scratch):
    rows = arrivals(1)
    expected = plain_levels(rows)
    assert {0, 21} < set(expected.values()) and len(set(expected.values())) > 12
    came = F.expr("CASE file_id WHEN 7 THEN 10L WHEN 3 THEN 20L WHEN 9 THEN 30L END")  # file 1 is in no catalog
    for name, cuts in (("whole", []), ("cut", [13, 80, 125])):
        octree = GrowingOctree(spark, f"{scratch}/{name}")
        assert found(octree) == {}
        for number, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            for _ in range(1 + number % 2):  # a stopped stream runs its last batch again
                octree.add(points_frame(spark, rows[start:stop]).withColumn("came", came), number)
            assert found(octree) == plain_levels(rows[:stop])
    assert octree.read(max_level=4).count() == sum(level <= 4 for level in expected.values())
    octree.add(points_frame(spark, []).withColumn("came", came), 9)
    assert found(octree) == expected and octree.read().drop("level").schema == POINT_SCHEMA


def test_a_restarted_stream_goes_on_growing(spark, scratch):
    rows = arrivals(2)[:160]
    files = spark.sql("SELECT * FROM VALUES (7L, TIMESTAMP'2026-03-01'), (3L, TIMESTAMP'2026-03-02'), (9L, TIMESTAMP'2026-03-03') AS t(file_id, received_at)")
    for start, stop in ((0, 40), (40, 160)):
        points_frame(spark, rows[start:stop]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(grow_octree(spark.readStream.schema(POINT_SCHEMA).parquet(f"{scratch}/in"), files, f"{scratch}/octree"))
    assert found(GrowingOctree(spark, f"{scratch}/octree")) == plain_levels(rows)
