"""Export ingestion over the given tables against a plain-Python version of the same rules."""

import math
import re

import duckdb
import numpy as np
import pytest

from pointsieve.plans import export_runs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]")
NAMES = ["x", "y", "z", "intensity", "scananglerank"]


def brute_force(folder):
    rows = duckdb.sql(f"SELECT export_id, line_no, path, line FROM '{folder}/text_exports.parquet'").fetchall()
    by = {}
    for e, n, p, line in rows:
        by.setdefault(e, {})[n] = (p, line)
    good, rejected, summary = [], [], []
    for e, lines in by.items():
        pos, ok, width = {}, False, 0
        if 1 in lines:
            h = lines[1][1]
            h = h[:-1] if h.endswith("\r") else h
            h = h[1:] if h.startswith("﻿") else h
            names = []
            for f in h.split(","):
                f = f.strip(" ")
                if len(f) >= 2 and f[0] == f[-1] == '"':
                    f = f[1:-1]
                names.append(f.lower())
            pos = {c: names.index(c) for c in NAMES if c in names}
            ok, width = len(pos) == 5, len(names)
        data = good_n = rej_n = blank_n = 0
        for n, (_, line) in sorted(lines.items()):
            t = line[:-1] if line.endswith("\r") else line
            blank = n > 1 and t == ""
            data += n > 1 and not blank
            blank_n += blank
            if not ok:
                rejected.append((e, n, "header", line))
                rej_n += n > 1 and not blank
                continue
            if n == 1 or blank:
                continue
            fs = t.split(",")
            reason = None
            if len(fs) != width:
                reason = "field_count"
            else:
                v = {c: fs[i].strip(" ") for c, i in pos.items()}
                if any(x == "" for x in v.values()):
                    reason = "empty_field"
                elif not all(NUMBER.fullmatch(x) for x in v.values()):
                    reason = "bad_number"
                elif not (re.fullmatch(r"[0-9]+", v["intensity"]) and int(v["intensity"]) <= 65535):
                    reason = "intensity_range"
            if reason:
                rejected.append((e, n, reason, line))
                rej_n += 1
            else:
                good_n += 1
                good.append((e, n, float(v["x"]), float(v["y"]), float(v["z"]), int(v["intensity"]),
                             float(np.float32(v["scananglerank"]))))
        summary.append((e, min(p for p, _ in lines.values()), ok, data, good_n, rej_n, blank_n))
    return good, rejected, summary


def _key(rows):
    return sorted(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ingestion_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    good, rejected, summary = brute_force(folder)
    assert _key(export_runs.ingest_text_exports(spark, folder).collect()) == _key(good)
    assert _key(export_runs.text_line_rejects(spark, folder).collect()) == _key(rejected)
    assert _key(export_runs.text_export_summary(spark, folder).collect()) == _key(summary)


def test_cleaning_ingested_points_keeps_first_per_position(spark, data_root):
    folder = f"{data_root}/sf0.01"
    good, _, _ = brute_force(folder)
    passing = [g for g in good if not any(math.isnan(v) for v in g[2:5]) and abs(g[6]) <= 15 and 50 <= g[5] <= 1000
               and 0.5 <= math.sqrt(g[2] * g[2] + g[3] * g[3] + g[4] * g[4]) <= 100]
    first = {}
    for g in sorted(passing):
        first.setdefault((g[2] + 0.0, g[3] + 0.0, g[4] + 0.0), g)
    got = export_runs.clean_text_exports_flagship(spark, folder).collect()
    assert _key(got) == _key(first.values())
