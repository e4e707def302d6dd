"""LAS files as a Spark data source: distributed reads by record range, committed writes.

Reading. The Spark driver lists the files and cuts them into byte ranges of
even size, small files together; no header passes through it. Each task reads
the headers of its own files, fails on those that cannot be read (bad
signature, the compression bit, fewer bytes than the header promises), and
decodes the records that begin in its range with NumPy into Arrow batches.

Writing. Rows are hash-partitioned by (file key, point_idx // part size)
and sorted, so a large file is encoded by many tasks. Each of its parts is a
LAS file with its true count and bounds, under a temporary name. A second job
puts one file per key in place, `<key>.las`, joining the parts of large ones
in record order. A retried or speculative task attempt never adds points.

Files are accessed through `pyarrow.fs`, so any path the cluster's storage
supports (local, HDFS, S3, ...) works, as long as every executor reaches it.
"""

from __future__ import annotations

import math
import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from pointsieve.schema import BASE_RECORD_LENGTH, FORMATS_BY_VERSION, POINT_COLUMNS, POINT_SCHEMA
from pointsieve.sources.las_format import (
    LasError,
    LasHeader,
    Vlr,
    decode_records,
    encode_records,
    header_bytes,
    parse_header,
)

FORMAT_NAME = "pointsieve_las"
_HEADER_PROBE = 64 * 1024
#: Bytes before the payload of a record behind the points.
EXTENDED_HEADER_SIZE = 60
#: Bytes held at a time while a file is copied.
COPY_BYTES = 16 * 1024 * 1024
_NAME = re.compile(r"^(\d+)\.las$", re.IGNORECASE)
DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024
#: A small file counts as this many bytes when files are shared out among tasks.
OPEN_COST_BYTES = 4 * 1024 * 1024
#: Records that a task encodes at a time.
DEFAULT_PART_RECORDS = 1_000_000


def _fs(path: str):
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def list_las(path: str, compressed: bool = False) -> list[tuple[str, int]]:
    """(path, size) of every .las file under `path` (a file or a folder), sorted by path.

    A .laz file raises, or is listed with `compressed`.
    """
    import pyarrow.fs as pafs

    fs, root = _fs(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [(root, info.size)]
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    out = []
    for f in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        name = os.path.basename(f.path)
        if f.type != pafs.FileType.File or any(n.startswith(("_", ".")) for n in f.path[len(root) :].split("/")):
            continue
        if name.lower().endswith(".laz") and not compressed:
            raise LasError(f"{f.path}: compressed (LAZ) point data is not supported", "compressed")
        if name.lower().endswith((".las", ".laz")):
            out.append((f.path, f.size))
    return sorted(out)


def read_header(path: str, size: int, fs=None) -> LasHeader:
    fs = fs or _fs(path)[0]
    with fs.open_input_file(path) as f:
        data = f.read(min(size, _HEADER_PROBE))
        h = parse_header(data, size, path)
        if h.offset_to_points > len(data):
            f.seek(0)
            h = parse_header(f.read(h.offset_to_points), size, path)
    return h


def box_meets(bounds: tuple, low: float | None, high: float | None) -> bool:
    """Whether a box (min and max of X, Y and Z) can hold a point whose distance from the origin lies in [low, high]."""
    sides = list(zip(bounds[::2], bounds[1::2]))
    if any(math.isnan(b) for b in bounds):
        return True  # such bounds tell nothing
    nearest = math.sqrt(sum(n * n for n in (max(least, -most, 0.0) for least, most in sides)))
    farthest = math.sqrt(sum(f * f for f in (max(abs(least), abs(most)) for least, most in sides)))
    return (high is None or nearest <= high) and (low is None or farthest >= low)


def extended_ranges(path: str, h: LasHeader, fs) -> list[tuple[int, int]]:
    """(start, payload length) of every record that LAS 1.4 keeps behind the points."""
    start, count = h.extended
    out = []
    with fs.open_input_file(path) as f:
        for _ in range(count):
            f.seek(start)
            head = f.read(EXTENDED_HEADER_SIZE)
            if len(head) < EXTENDED_HEADER_SIZE:
                raise LasError(f"{path}: ends before its last record", "truncated")
            length = struct.unpack_from("<Q", head, 20)[0]
            out.append((start, length))
            start += EXTENDED_HEADER_SIZE + length
    return out


def copy_bytes(f, out, size: int | None = None) -> None:
    """Stream `size` bytes, or all that are left, from one open file to another."""
    while size != 0 and (data := f.read(min(COPY_BYTES, size or COPY_BYTES))):
        out.write(data)
        size = None if size is None else size - len(data)
    if size:
        raise LasError("a file ended while it was copied", "truncated")


def numbered_files(path: str | list[str], file_id: str = "name") -> list[tuple[str, int, int]]:
    """(path, size, file id) of every LAS file, sorted by path.

    `file_id="name"` takes the id from names `<id>.las`, and a single file of
    any other name is file 0; `"rank"` numbers files in path order from 0.
    """
    files = sorted(f for p in (path if isinstance(path, list) else [path]) for f in list_las(p))
    if file_id == "rank":
        return [(p, size, rank) for rank, (p, size) in enumerate(files)]
    names = [_NAME.match(os.path.basename(p)) for p, _ in files]
    if len(files) == 1 and not names[0]:
        return [(*files[0], 0)]
    seen: set[int] = set()
    for (p, _), name in zip(files, names):
        if not name:
            raise LasError(f"{p}: file name does not carry a file id")
        if int(name[1]) in seen:
            raise LasError(f"{p}: another file has the same file id")
        seen.add(int(name[1]))
    return [(p, size, int(name[1])) for (p, size), name in zip(files, names)]


class LasRanges(InputPartition):
    """Byte ranges that one task reads: (path, file size, file id, start, stop)."""

    def __init__(self, ranges: list[tuple[str, int, int, int, int]]):
        self.ranges = ranges


class _LasReader(DataSourceReader):
    def __init__(self, options):
        import json

        self.options = options
        self.columns = json.loads(options["columns"]) if "columns" in options else None
        self.distance = json.loads(options.get("distance", "null"))

    def __getstate__(self) -> dict:
        return {"columns": self.columns, "distance": self.distance}  # all that tasks need besides their ranges

    def partitions(self):
        import json

        path = self.options.get("path")
        if "listing" in self.options:
            with _fs(self.options["listing"])[0].open_input_file(_fs(self.options["listing"])[1]) as f:
                path = json.loads(f.read())
        files = numbered_files(path, self.options.get("file_id", "name"))
        total = sum(max(size, OPEN_COST_BYTES) for _, size, _ in files)
        even = max(OPEN_COST_BYTES, total // int(self.options.get("tasks", 1)))
        most = int(self.options.get("split_bytes", min(DEFAULT_SPLIT_BYTES, even)))
        tasks, filled = [[]], 0
        for p, size, fid in files:
            for start in range(0, max(size, 1), most):
                stop = min(start + most, size)
                if tasks[-1] and filled + stop - start > most:
                    tasks.append([])
                    filled = 0
                tasks[-1].append((p, size, fid, start, stop))
                filled += max(stop - start, OPEN_COST_BYTES)
        return [LasRanges(ranges) for ranges in tasks]

    def read(self, part: LasRanges) -> Iterator[pa.RecordBatch]:
        for path, size, file_id, start, stop in part.ranges:
            fs = _fs(path)[0]
            h = read_header(path, size, fs)
            if self.distance and not box_meets(h.bounds, *self.distance):
                continue
            first, last = (min(max(0, -((h.offset_to_points - at) // h.record_length)), h.point_count) for at in (start, stop))
            chunk = max(1, (16 * 1024 * 1024) // h.record_length)
            with fs.open_input_file(path) as f:
                for s in range(first, last, chunk):
                    e = min(s + chunk, last)
                    f.seek(h.offset_to_points + s * h.record_length)
                    buf = f.read((e - s) * h.record_length)
                    if len(buf) != (e - s) * h.record_length:
                        raise LasError(f"{path}: short read at record {s}")
                    yield decode_records(buf, h, file_id, s, self.columns)


@dataclass
class PartWritten(WriterCommitMessage):
    key: int
    first_idx: int
    temp_path: str
    count: int


def _settings_lookup(path: str | None, keys: list[int]) -> dict:
    """Per-key header settings from the settings table written for this job."""
    if not path:
        return {}
    import pyarrow.dataset as ds

    t = ds.dataset(path, format="parquet").to_table(filter=ds.field("key").isin(keys))
    return {r["key"]: r for r in t.to_pylist()}


class _LasWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.path = options["path"]
        self.key = options.get("key", "file_id")
        self.settings = options.get("settings")
        self.defaults = {
            "version_minor": int(options.get("version_minor", 2)),
            "point_format": int(options.get("point_format", 3)),
            "record_length": int(options.get("record_length", 0)),
            "scale": tuple(float(v) for v in options.get("scale", "0.01,0.01,0.01").split(",")),
            "offset": tuple(float(v) for v in options.get("offset", "0,0,0").split(",")),
        }
        self.part_records = int(options.get("max_records_per_part", DEFAULT_PART_RECORDS))
        self.keep_index = options.get("keep_index", "false") == "true"
        self.temp = f"{self.path}/_temporary/{options.get('job', 'job')}"

    def _header_for(self, key, settings: dict) -> LasHeader:
        s = settings.get(key)
        d = self.defaults
        fmt = int(s["point_format"]) if s else d["point_format"]
        minor = int(s["version_minor"]) if s else d["version_minor"]
        if fmt not in FORMATS_BY_VERSION.get(minor, ()):
            minor = 4
        reclen = int(s["record_length"]) if s else (d["record_length"] or BASE_RECORD_LENGTH[fmt])
        h = LasHeader(version_minor=minor, point_format=fmt, record_length=max(reclen, BASE_RECORD_LENGTH[fmt]))
        if s:
            h.scale = (s["scale_x"], s["scale_y"], s["scale_z"])
            h.offset = (s["offset_x"], s["offset_y"], s["offset_z"])
            h.vlrs = [Vlr(v["user_id"] or "", int(v["record_id"] or 0), v["description"] or "", v["payload"] or b"")
                      for v in (s.get("vlrs") or [])]
            h.system_id = s.get("system_id") or ""
            h.creation_day = int(s.get("creation_day") or 0)
            h.creation_year = int(s.get("creation_year") or 0)
            h.global_encoding = int(s.get("global_encoding") or 0)
        else:
            h.scale, h.offset, h.global_encoding = d["scale"], d["offset"], 1
        h.software = "pointsieve"
        if self.keep_index:
            from pointsieve.sources.las_format import (
                EXTRA_BYTES_RECORD,
                SPEC_USER,
                index_extra_bytes_vlr,
            )

            undocumented = h.record_length - BASE_RECORD_LENGTH[fmt]
            own = [v for v in h.vlrs if v.user_id == SPEC_USER and v.record_id == EXTRA_BYTES_RECORD]
            h.vlrs = [v for v in h.vlrs if v not in own]
            h.vlrs.append(index_extra_bytes_vlr(undocumented, b"".join(v.payload for v in own)))
            h.record_length += 8
            h.index_dimension = True
        return h

    def write(self, batches: Iterator[pa.RecordBatch]):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}" if ctx else uuid.uuid4().hex
        fs = _fs(self.temp)[0]
        fs.create_dir(self.temp, recursive=True)
        messages: list[PartWritten] = []
        settings_cache: dict = {}
        pending: dict = {"key": None, "chunks": [], "n": 0, "first": None}

        def flush():
            if pending["key"] is None or pending["n"] == 0:
                return
            key = pending["key"]
            h = self._header_for(key, {key: settings_cache[int(key)]} if settings_cache.get(int(key)) else {})
            batch = pa.Table.from_batches(pending["chunks"]).combine_chunks().to_batches()[0]
            body, xyz, returns = encode_records(batch, h)
            h.point_count = batch.num_rows
            h.returns = tuple(int(r) for r in returns)
            h.bounds = (xyz[:, 0].min(), xyz[:, 0].max(), xyz[:, 1].min(), xyz[:, 1].max(), xyz[:, 2].min(), xyz[:, 2].max())
            temp = f"{self.temp}/{attempt}-{len(messages):05d}.las"
            with fs.open_output_stream(temp) as out:
                out.write(header_bytes(h))
                out.write(body)
            messages.append(PartWritten(int(key), int(pending["first"]), temp, batch.num_rows))
            pending.update(chunks=[], n=0, first=None)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(batch.schema.get_field_index(self.key)).to_numpy(zero_copy_only=False)
            idx = batch.column(batch.schema.get_field_index("point_idx")).to_numpy(zero_copy_only=False)
            new = [int(k) for k in np.unique(keys) if int(k) not in settings_cache]
            if new:
                settings_cache.update(_settings_lookup(self.settings, new))
                for k in new:
                    settings_cache.setdefault(k, None)
            chunks = idx // self.part_records
            change = (keys[1:] != keys[:-1]) | (chunks[1:] != chunks[:-1])
            bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:]):
                seg = (keys[a], chunks[a])
                if pending.get("seg") != seg:
                    flush()
                    pending["key"], pending["seg"] = keys[a], seg
                if pending["first"] is None:
                    pending["first"] = idx[a]
                pending["chunks"].append(batch.slice(a, b - a))
                pending["n"] += b - a
        flush()
        return _Messages(messages)

    def commit(self, messages):
        """List the parts of the attempts that count, for `publish`."""
        import pyarrow.parquet as pq

        parts = [(p.key, p.first_idx, p.temp_path) for m in messages if m for p in m.parts]
        columns = [pa.array(c, t) for c, t in zip(zip(*parts) if parts else ([], [], []), (pa.int64(), pa.int64(), pa.string()))]
        fs, temp = _fs(self.temp)
        fs.create_dir(temp, recursive=True)
        pq.write_table(pa.table(columns, ["key", "first_idx", "part"]), f"{temp}/parts.parquet", filesystem=fs)

    def abort(self, messages):
        """Nothing is in place yet; `write_las` removes what the job left."""


def publish_file(target: str, parts: list[str], source: str | None = None, empty: LasHeader | None = None) -> None:
    """Put one LAS file in place from its parts in record order; doing so again changes nothing.

    The records behind the points of the file `source` follow the new file's
    points, streamed at any size. Without parts, the file has the header `empty` and no points.
    """
    import pyarrow.fs as pafs

    fs, target = _fs(target)
    parts = [_fs(p)[1] for p in parts]
    if parts and fs.get_file_info(parts[0]).type == pafs.FileType.NotFound and fs.get_file_info(target).type == pafs.FileType.File:
        return  # an earlier attempt has moved it
    behind, source_size = [], 0
    if source:
        origin, source = _fs(source)
        source_size = origin.get_file_info(source).size
        behind = extended_ranges(source, read_header(source, source_size, origin), origin)
    whole = parts[0] if parts else f"{os.path.dirname(target)}/_{os.path.basename(target)}"
    if len(parts) != 1 or behind:
        heads = [read_header(p, fs.get_file_info(p).size, fs) for p in parts]
        h = heads[0] if heads else empty
        if heads:
            bounds = np.array([x.bounds for x in heads])
            h.returns = tuple(sum(r) for r in zip(*(x.returns for x in heads)))
            h.bounds = tuple(np.where(np.arange(6) % 2, bounds.max(axis=0), bounds.min(axis=0)).tolist())
        starts = [x.offset_to_points for x in heads]
        h.point_count = sum(x.point_count for x in heads)
        h.extended = (0, len(behind))
        whole = f"{whole}-{uuid.uuid4().hex[:8]}"
        with fs.open_output_stream(whole) as out:
            out.write(header_bytes(h))
            for p, start in zip(parts, starts):
                with fs.open_input_file(p) as f:
                    f.seek(start)
                    copy_bytes(f, out)
            if behind:
                with origin.open_input_file(source) as f:
                    for start, length in behind:
                        f.seek(start)
                        copy_bytes(f, out, EXTENDED_HEADER_SIZE + length)
    fs.move(whole, target)


def publish(spark: SparkSession, path: str, temp: str, options: dict | None = None, target: str | None = None,
            every_file: bool = False) -> None:
    """Put every file of a finished write in place, each by one task.

    With `every_file`, keys that have settings but no points get a file too.
    `target` is the place of the only file, instead of a numbered name under `path`.
    """
    settings = (options or {}).get("settings")

    def run(batches):
        writer = _LasWriter({"path": path, **(options or {})})
        for pdf in batches:
            known = _settings_lookup(settings, [int(k) for k in pdf["key"]])
            for key, parts in zip(pdf["key"], pdf["parts"]):
                own = known.get(key)
                publish_file(target or f"{path}/{key:020d}.las", [p["part"] for p in parts] if parts is not None else [],
                             own and own["source"], writer._header_for(key, known))
            yield pdf[["key"]]

    parts = F.sort_array(F.collect_list(F.struct("first_idx", "part"))).alias("parts")
    files = spark.read.parquet(f"{temp}/parts.parquet").groupBy("key").agg(parts)
    if every_file and settings:
        files = files.join(spark.read.parquet(settings).select("key").distinct(), "key", "full")
    if target and files.count() > 1:
        raise ValueError("points of several files cannot become one file; give them one key and an order first")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.repartition(tasks).mapInPandas(run, "key long").write.format("noop").mode("overwrite").save()


def _clean_up(path: str, temp: str) -> None:
    """Remove a job's own temporary folder; other jobs' files stay."""
    import pyarrow.fs as pafs

    fs, folder = _fs(temp)
    if fs.get_file_info(folder).type == pafs.FileType.Directory:
        fs.delete_dir(folder)
    _remove_if_empty(f"{path}/_temporary")


def _remove_if_empty(path: str) -> None:
    """Remove a folder that this module made, once nothing is left in it."""
    import pyarrow.fs as pafs

    fs, root = _fs(path)
    if fs.get_file_info(root).type == pafs.FileType.Directory and not fs.get_file_info(pafs.FileSelector(root)):
        fs.delete_dir(root)


@dataclass
class _Messages(WriterCommitMessage):
    parts: list


class LasDataSource(DataSource):
    """`spark.read.format("pointsieve_las")` / `df.write.format("pointsieve_las")`."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        import json

        if "columns" in self.options:
            wanted = json.loads(self.options["columns"])
            from pyspark.sql.types import StructType

            return StructType([f for f in POINT_SCHEMA.fields if f.name in wanted])
        return POINT_SCHEMA

    def reader(self, schema):
        return _LasReader(self.options)

    def writer(self, schema, overwrite):
        return _LasWriter(self.options)


def register(spark: SparkSession) -> None:
    from pointsieve.session import ship_packages

    ship_packages(spark)
    spark.dataSource.register(LasDataSource)


def read_las(
    spark: SparkSession,
    path: str | list[str],
    file_id: str = "name",
    split_bytes: int | None = None,
    columns: list[str] | None = None,
    distance: tuple | None = None,
) -> DataFrame:
    """Load LAS files (a file, a folder or a list of files) as a point table, one row per record.

    `columns` limits decoding to those point columns (a Python source cannot
    prune columns by itself), in table order.

    With `distance=(low, high)`, no records are read of files that, by the
    bounds in their header, hold no point at such a distance from the origin.
    All points of the other files are returned. Headers with wrong bounds lose
    points this way.
    """
    import json

    from pointsieve.session import run_dir

    register(spark)
    r = spark.read.format(FORMAT_NAME).option("file_id", file_id)
    r = r.option("tasks", str(spark.sparkContext.defaultParallelism))
    if isinstance(path, list):  # options go to every task, a long list does not
        folder = run_dir(spark, "las-files")
        fs, root = _fs(folder)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/files.json") as f:
            f.write(json.dumps(path).encode())
        r = r.option("listing", f"{folder}/files.json")
    else:
        r = r.option("path", path)
    if columns is not None:
        unknown = set(columns) - set(POINT_COLUMNS)
        if unknown:
            raise ValueError(f"unknown point columns {sorted(unknown)}")
        r = r.option("columns", json.dumps([c for c in POINT_COLUMNS if c in columns]))
    if distance is not None:
        r = r.option("distance", json.dumps(distance))
    if split_bytes:
        r = r.option("split_bytes", str(split_bytes))
    return r.load()


SETTINGS_COLUMNS = [
    "key", "version_minor", "point_format", "record_length", "scale_x", "scale_y", "scale_z",
    "offset_x", "offset_y", "offset_z", "vlrs", "system_id", "creation_day", "creation_year", "global_encoding",
    "source",
]


def refuse_existing(path: str) -> None:
    """Raise if `path` already holds LAS files, which a new output must not mix with."""
    import pyarrow.fs as pafs

    fs, root = _fs(path)
    if fs.get_file_info(root).type != pafs.FileType.NotFound and list_las(path):
        raise FileExistsError(f"{path} already holds LAS files")


def write_las(
    df: DataFrame,
    path: str,
    key: str = "file_id",
    settings: DataFrame | None = None,
    scale: tuple | None = None,
    offset: tuple | None = None,
    point_format: int | None = None,
    version_minor: int | None = None,
    max_records_per_part: int = DEFAULT_PART_RECORDS,
    partitions: int | None = None,
    before_write=None,
    keep_index: bool = False,
    every_file: bool = False,
    one_file: bool = False,
    add: bool = False,
) -> None:
    """Write a point table as LAS: one file per value of `key`, records in point_idx order.

    With `one_file`, `path` is the name of the file itself, and all points must have the same key.

    Header settings come from `settings` (one row per key with the columns of
    SETTINGS_COLUMNS, e.g. derived from a file catalog), or else from the
    arguments, whose defaults are LAS 1.2, point format 3, scale 0.01 and
    offset 0. A version that does not allow the point format becomes 1.4.

    With `keep_index`, each record also carries its point_idx as an extra
    u64 dimension declared in an Extra Bytes record (LAS 1.4), so a filtered
    file still tells each point's record number in its source; the reader
    returns it as point_idx.

    Records behind the points are copied from the file that the settings name
    as `source`. With `every_file`, a key with settings but no points still
    gets its file.

    A file of more than `max_records_per_part` records is encoded by several
    tasks and then joined. Existing LAS files under `path` are refused, unless
    the new ones are to `add` to them; a file of the same key is then replaced at once.
    """
    spark = df.sparkSession
    register(spark)
    if not add:
        refuse_existing(path)
    job = uuid.uuid4().hex[:12]
    target = path if one_file else None
    if one_file:
        path = f"{os.path.dirname(path)}/_{os.path.basename(path)}-{job}"
    w = df.select(*[c for c in POINT_COLUMNS if c in df.columns], *([key] if key not in POINT_COLUMNS else []))
    # Without an explicit count, adaptive execution sizes (and coalesces) the write tasks.
    lead = [partitions] if partitions else []
    chunk = F.floor(F.col("point_idx") / F.lit(max_records_per_part))
    w = w.repartition(*lead, F.col(key), chunk)
    w = w.sortWithinPartitions(key, "point_idx")
    if before_write is not None:
        w = before_write(w)
    opts = {
        "path": path,
        "key": key,
        "job": job,
        "max_records_per_part": str(max_records_per_part),
        "keep_index": "true" if keep_index else "false",
    }
    if scale is not None:
        opts["scale"] = ",".join(str(float(v)) for v in scale)
    if offset is not None:
        opts["offset"] = ",".join(str(float(v)) for v in offset)
    if point_format is not None:
        opts["point_format"] = str(point_format)
    if version_minor is not None:
        opts["version_minor"] = str(version_minor)
    temp = f"{path}/_temporary/{job}"
    try:
        if settings is not None:
            opts["settings"] = f"{temp}/settings"
            settings.select(*SETTINGS_COLUMNS).sortWithinPartitions("key").write.parquet(opts["settings"])
        w.write.format(FORMAT_NAME).mode("append").options(**opts).save()
        publish(spark, path, temp, opts, target, every_file)
    finally:
        _clean_up(path, temp)
        if one_file:
            _remove_if_empty(path)


SETTINGS_SCHEMA = (
    "key bigint, version_minor int, point_format int, record_length int, scale_x double, scale_y double, "
    "scale_z double, offset_x double, offset_y double, offset_z double, "
    "vlrs array<struct<user_id string, record_id int, description string, payload binary>>, "
    "system_id string, creation_day int, creation_year int, global_encoding int, source string"
)


def catalog(spark: SparkSession, path: str | list[str], file_id: str = "name") -> DataFrame:
    """Header settings of every LAS file under `path`, keyed by file id, as `write_las` takes them.

    Tasks read the headers. `source` names a file whose records behind the points the writer is to copy.
    """
    import pandas as pd

    from pointsieve.session import ship_packages

    ship_packages(spark)

    def run(batches):
        for pdf in batches:
            rows = []
            for p, size, key in zip(pdf["path"], pdf["size"], pdf["key"]):
                fs = _fs(p)[0]
                h = read_header(p, int(size), fs)
                vlrs = [v for v in h.vlrs if not (v.user_id == "LASF_Spec" and v.record_id == 4 and h.index_dimension)]
                vlrs = [{"user_id": v.user_id, "record_id": v.record_id, "description": v.description, "payload": v.payload}
                        for v in vlrs]
                rows.append((key, h.version_minor, h.point_format, h.record_length - (8 if h.index_dimension else 0), *h.scale,
                             *h.offset, vlrs, h.system_id, h.creation_day, h.creation_year, h.global_encoding, p if h.extended[1] else None))
            yield pd.DataFrame(rows, columns=SETTINGS_COLUMNS)

    files = spark.createDataFrame(numbered_files(path, file_id), "path string, size long, key long")
    return files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(run, SETTINGS_SCHEMA)


def settings_from_catalog(files: DataFrame, version_minor: int | None = None) -> DataFrame:
    """Per-file LAS settings from a `scan_files`-like catalog, keyed by file_id."""
    minor = F.lit(version_minor) if version_minor is not None else F.col("version_minor")
    return files.select(
        F.col("file_id").alias("key"),
        minor.cast("int").alias("version_minor"),
        F.col("point_format").bitwiseAND(F.lit(127)).cast("int").alias("point_format"),
        F.col("record_length").cast("int").alias("record_length"),
        "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z", "vlrs", "system_id",
        F.col("creation_day").cast("int").alias("creation_day"),
        F.col("creation_year").cast("int").alias("creation_year"),
        F.lit(1).alias("global_encoding"),
        F.lit(None).cast("string").alias("source"),
    )
