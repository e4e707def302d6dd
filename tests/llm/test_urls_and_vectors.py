"""Address rules and vector search against plain-Python versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pointsieve.llm import jobs, url_filter, vector_search
from pointsieve.llm.url_filter import Rule


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:]
        path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_urls(spark):
    rules = jobs.URL_RULES + [Rule("block", "a.example.org", ""), Rule("allow", "a.example.org", "/x/y"), Rule("allow", "a.example.org", "/x/y"),
                              Rule("block", "a.example.org", "/x/y"), Rule("allow", "com", "/de/4")]
    rng = random.Random(1)
    urls = [None, "", "no address", "http://", "://", "HTTP://Example.ORG", "http://example.org/", "http://org/en/1", "a://b://example.org/es/"]
    for _ in range(600):
        host = ".".join(rng.choice(["a", "example", "Example", "org", "com", "es", ""]) for _ in range(rng.randint(1, 4)))
        path = "".join(rng.choice(["/", "/es/", "/en/1", "/de/", "/fr/", "2", "x/y", "?q=/es/", "#"]) for _ in range(rng.randint(0, 3)))
        urls.append(f"https://{host}{path}")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def plain_top(rows, k):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for q, a in good:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


def test_files_that_share_a_task_in_any_order(spark, monkeypatch):
    keep = vector_search.stored

    def sixteen_files(df, name):
        return keep(df.repartitionByRange(16, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), name)

    monkeypatch.setattr(vector_search, "stored", sixteen_files)
    monkeypatch.setattr(vector_search, "LEADERS", 20)
    rng = np.random.default_rng(4)
    rows = [(i, [round(40 - i / 100)] * 8 if i < 1500 else rng.normal(size=8).tolist()) for i in range(3000)]  # long ones compress well
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    found = vector_search.top_inner_products(df, F.col("vec_id") % 500 == 7, 10).collect()
    vectors = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    for q in range(7, 3000, 500):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEADERS", 40)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 30)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 8)) * rng.exponential(size=(400, 1))).astype(np.float32).tolist()
    vectors[50:120] = [vectors[50]] * 70  # one common vector
    vectors += [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [2.0, 1.0]]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    for k in (1, 10):
        found = vector_search.top_inner_products(df, F.col("vec_id") % 5 == 0, k).collect()
        assert sorted(map(tuple, found)) == sorted(plain_top(rows, k))
    few = vector_search.top_inner_products(df.limit(3), F.lit(True), 10)
    assert few.count() == 6 and vector_search.top_inner_products(df.limit(0), F.lit(True), 10).count() == 0
