import datetime
import random

from helpers import points_frame
from pyspark.sql import functions as F

from pointsieve.plans.cleaning import CleanSettings
from pointsieve.schema import POINT_SCHEMA
from pointsieve.streaming import position_table
from pointsieve.streaming.arrivals import clean_arrivals, run_to_end
from pointsieve.streaming.corrections import CorrectionsLog, log_corrections
from pointsieve.streaming.position_table import PositionTable
from pointsieve.streaming.upserts import merge_arrivals


def _keys(table):
    return sorted((r.file_id, r.point_idx) for r in table.read().collect())


A = [(5, i, float(i % 4), 0.0, 0.0) for i in range(8)]
B = [(2, i, float(i % 6), 0.0, 0.0) for i in range(3, 9)]
C = [(9, 0, 100.0, 0.0, -0.0)]
KEPT = [(2, 3), (2, 4), (2, 5), (2, 6), (2, 7), (2, 8), (9, 0)]


def test_merges_are_order_free_and_replays_change_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(position_table, "MOST_PARTS", 3)
    for name, order in (("one", [A, B, C, A]), ("two", [C, B, A, B, B, C])):
        table = PositionTable(spark, f"{scratch}/{name}", POINT_SCHEMA)
        for rows in order:
            table.merge(points_frame(spark, rows))
        assert _keys(table) == KEPT and len(table.manifest()["parts"]) < 3


def test_later_arrivals_join_the_same_table(spark, scratch):
    files = spark.sql("SELECT * FROM VALUES (5L, TIMESTAMP'2026-03-01'), (2L, TIMESTAMP'2026-05-01') AS t(file_id, received_at)")
    merge_arrivals(spark, f"{scratch}/t", points_frame(spark, A), files, CleanSettings())
    table = merge_arrivals(spark, f"{scratch}/t", points_frame(spark, B + C), files, CleanSettings())
    assert _keys(table) == KEPT


def test_stream_with_a_new_checkpoint_keeps_every_point(spark, scratch):
    for number, rows in enumerate([A, B, C]):
        points_frame(spark, rows).write.parquet(f"{scratch}/in-{number}")
        stream = spark.readStream.schema(POINT_SCHEMA).parquet(f"{scratch}/in-{number}")
        run_to_end(clean_arrivals(stream, f"{scratch}/t", f"{scratch}/checkpoint-{number}", CleanSettings(), f"{scratch}/corrections"))
    assert _keys(PositionTable(spark, f"{scratch}/t", POINT_SCHEMA)) == KEPT
    moved = spark.read.parquet(f"{scratch}/corrections").collect()
    assert sorted((r.X, tuple(r.old), tuple(r.new)) for r in moved) == [
        (0.0, (5, 0), (2, 6)), (1.0, (5, 1), (2, 7)), (2.0, (5, 2), (2, 8)), (3.0, (5, 3), (2, 3))]


def plain_corrections(rows):
    """(day, x, old, new) for rows (day, file, record, x), day by day."""
    kept, log = {}, []
    for day in sorted({r[0] for r in rows}, key=lambda d: (d is None, d)):
        now = dict(kept)
        for _, file, record, x in (r for r in rows if r[0] == day):
            now[x] = min(now.get(x, (file, record)), (file, record))
        log += [(day, x, kept[x], now[x]) for x in kept if kept[x] != now[x]]
        kept = now
    return sorted(log, key=repr)


def test_corrections_do_not_depend_on_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(position_table, "MOST_PARTS", 3)
    rng = random.Random(5)
    days = [datetime.date(2026, 3, 1 + i // 2) for i in range(12)] + [None]
    files = [100 - 7 * i + rng.randrange(7) for i in range(len(days))]  # late files mostly have lower numbers
    files[3], files[8] = files[8], files[3]
    rows = [(day, file, record, float(rng.randrange(9))) for day, file in zip(days, files) for record in range(6)]
    rows += [(days[3], 200, 0, -0.0), *rows[:5]]
    rows.sort(key=lambda r: (r[0] is None, r[0]))
    expected = plain_corrections(rows)
    assert len(expected) > 15

    def found(log):
        return sorted(((r.batch, r.X, (r.old_file_id, r.old_point_idx), (r.new_file_id, r.new_point_idx)) for r in log.read().collect()), key=repr)

    for name, cuts in (("whole", []), ("cut", [17, 30, 31, 58]), ("again", [40])):
        log = CorrectionsLog(spark, f"{scratch}/{name}")
        assert found(log) == []
        for start, stop in zip([0, *cuts], [*cuts, len(rows)]):
            part = spark.createDataFrame(rows[start:stop], "batch date, file_id long, point_idx long, X double")
            part = part.withColumns({"Y": F.lit(1.0), "Z": F.lit(2.0)})
            for _ in range(2 if name == "again" else 1):  # a stopped stream runs its last batch again
                log.add(part)
        assert found(log) == expected


def test_a_restarted_stream_goes_on_with_the_log(spark, scratch):
    files = spark.sql("SELECT * FROM VALUES (5L, TIMESTAMP'2026-03-01 23:00:00'), (2L, TIMESTAMP'2026-03-02') AS t(file_id, received_at)")
    for rows in (A, B, [(1, 0, 3.0, 0.0, 0.0)]):
        points_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(POINT_SCHEMA).parquet(f"{scratch}/in")
        run_to_end(log_corrections(stream, files, f"{scratch}/log", f"{scratch}/checkpoint", CleanSettings()))
    log = CorrectionsLog(spark, f"{scratch}/log").read().orderBy("batch", "X").collect()
    day = datetime.date(2026, 3, 2)
    assert [(r.batch, r.X, r.old_file_id, r.old_point_idx, r.new_file_id, r.new_point_idx) for r in log] == [
        (None, 3.0, 2, 3, 1, 0), (day, 0.0, 5, 0, 2, 6), (day, 1.0, 5, 1, 2, 7), (day, 2.0, 5, 2, 2, 8), (day, 3.0, 5, 3, 2, 3)]
