"""Delimited point text: a committed CSV sink and a header-driven distributed reader.

Writing uses Spark's CSV writer. A large source file is cut into parts, written
by several tasks, and a second job joins the parts to one file per key.

Reading maps columns by each file's own header (reordered, quoted, lower
case or extra columns read the same) and numbers data lines without
collecting a file into one task: every line gets its position inside its
file split from `monotonically_increasing_id` taken at the scan, and each
split's offset from a small per-split count table. A malformed number fails
the read; an empty field is null.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType

from pointsieve.functions.text import NUMBER_PATTERN, header_names, split_fields, strip_bom, strip_line_end
from pointsieve.schema import POINT_FIELDS

TEXT_WRITE_COLUMNS = [n for n, _ in POINT_FIELDS if n not in ("file_id", "point_idx", "ExtraBytes")]
_TYPES = dict(POINT_FIELDS)
# Without any of these in a line, what a cast takes for a number is one by NUMBER_PATTERN.
UNUSUAL = r"[^-+0-9.,eE truefals]|[0-9.]f"


def write_text(
    df: DataFrame,
    path: str,
    key: str = "file_id",
    columns: list[str] | None = None,
    partitions: int | None = None,
    before_write=None,
    max_records_per_part: int = 1_000_000,
    one_file: bool = False,
) -> None:
    """Write points as comma-separated text, one file `<key>.csv` per value of `key`.

    With `one_file`, `path` is the name of the file itself, and all points must have the same key.

    Every file starts with a header line naming its columns; points follow in
    point_idx order; a null is an empty field. Numbers are written in full
    precision, so floats read back within 1e-9 relative. A file of more than
    `max_records_per_part` points is written by several tasks and then joined.
    """
    from pointsieve.sources.las import _clean_up, _fs, _remove_if_empty

    fs, root = _fs(path)
    if fs.get_file_info(root).type != pafs.FileType.NotFound:
        raise FileExistsError(path)
    cols = columns or [c for c in TEXT_WRITE_COLUMNS if c in df.columns]
    part = F.floor(F.col("point_idx") / F.lit(max_records_per_part)).alias("_part")
    lead = [partitions] if partitions else []
    w = df.select(key, part, "point_idx", *cols).repartition(*lead, key, "_part").sortWithinPartitions(key, "_part", "point_idx")
    if before_write is not None:
        w = before_write(w)
    job = uuid.uuid4().hex[:12]
    folder = f"{os.path.dirname(path)}/_{os.path.basename(path)}-{job}" if one_file else path
    temp = f"{folder}/_temporary/{job}"
    try:
        w.drop("point_idx").write.partitionBy(key, "_part").option("header", True).csv(f"{temp}/parts")
        _join_parts(df.sparkSession, f"{temp}/parts", folder, path if one_file else None, cols)
    finally:
        _clean_up(folder, temp)
        if one_file:
            _remove_if_empty(folder)


def _join_parts(spark: SparkSession, parts: str, folder: str, target: str | None, columns: list[str]) -> None:
    """Put one text file per key in place from its parts, each by one task; without any, `target` gets just its header."""
    from pointsieve.session import ship_packages
    from pointsieve.sources.las import _fs, copy_bytes

    ship_packages(spark)
    fs, root = _fs(parts)
    header = (",".join(columns) + "\n").encode()
    found = []
    for f in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        name = re.search(r"=(-?[0-9]+)/_part=([0-9]+)/part-[^/]*$", f.path)
        if name:
            found.append((int(name[1]), int(name[2]), f.path))
    if target and len({key for key, _, _ in found}) > 1:
        raise ValueError("points of several files cannot become one file; give them one key and an order first")
    _fs(folder)[0].create_dir(_fs(folder)[1], recursive=True)
    if target and not found:
        with fs.open_output_stream(_fs(target)[1]) as out:
            out.write(header)
    if not found:
        return

    def run(batches):
        for pdf in batches:
            for key, own in zip(pdf["key"], pdf["parts"]):
                fs, place = _fs(target or f"{folder}/{key:020d}.csv")
                whole = f"{root}/joined-{key}-{uuid.uuid4().hex[:8]}"
                with fs.open_output_stream(whole) as out:
                    for i, p in enumerate(own):
                        with fs.open_input_file(p["path"]) as f:
                            if i:  # only the first part's header stays
                                f.seek(len(header))
                            copy_bytes(f, out)
                fs.move(whole, place)
            yield pdf[["key"]]

    files = spark.createDataFrame(found, "key long, part long, path string").groupBy("key")
    files = files.agg(F.sort_array(F.collect_list(F.struct("part", "path"))).alias("parts"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.repartition(tasks).mapInPandas(run, "key long").write.format("noop").mode("overwrite").save()


def _parse(texts: Column, names: list[str], dtype: DataType, plain: Column) -> Column:
    """Typed values from an array of text fields, one for each name: empty is null, anything that does not parse fails the read.

    `plain` tells that the line has none of UNUSUAL, so that its fields need no check of their own.
    """

    def value(field: Column, place: Column) -> Column:
        if isinstance(dtype, BooleanType):
            value = F.when(F.lower(field) == "true", F.lit(True)).when(F.lower(field) == "false", F.lit(False))
        else:
            number = plain | field.rlike(NUMBER_PATTERN) | field.isin("Infinity", "-Infinity")
            value = F.when(number, field.try_cast(dtype))
        name = F.element_at(F.array(*map(F.lit, names)), place + 1)
        bad = F.raise_error(F.concat(F.lit("malformed "), name, F.lit(" value: "), field)).cast(dtype)
        return F.when(field != "", F.coalesce(value, bad))

    return F.transform(texts, value)


def read_text(
    spark: SparkSession,
    path: str | list[str],
    key: str = "file_id",
    columns: list[str] | None = None,
) -> DataFrame:
    """Load comma-separated point files (a folder or glob) with one row per data line.

    The file key comes from a `key=<value>` folder or from the digits of the
    file name; point_idx is the data line position within the key, from 0,
    across its parts in name order.
    """
    from pointsieve.session import run_dir

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Written once, so that the text is read once for it, and Spark knows its size when it picks the join."""
        out = run_dir(spark, name)
        df.write.parquet(out)
        return spark.read.schema(df.schema).parquet(out)

    raw = spark.read.option("recursiveFileLookup", "false").text(path)
    own_key = [F.col(key).cast("long").alias("key")] if key in raw.columns else []
    lines = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("fp"),
        F.col("_metadata.file_block_start").alias("bs"),
        F.monotonically_increasing_id().alias("lid"),
        *own_key,
    )
    # One row per input split (bounded by data size / split size). Whatever depends on the file alone is worked out here, not for each line.
    blocks = stored(lines.groupBy(*(["key"] if own_key else []), "fp", "bs").agg(
        F.count(F.lit(1)).alias("n"), F.min("lid").alias("first_lid"), F.min_by("line", "lid").alias("first_line")
    ), "text-splits")
    if not own_key:
        stem = F.regexp_extract(F.col("fp"), r"([0-9]+)[^/]*$", 1)
        blocks = blocks.withColumn("key", F.when(stem != "", stem.cast("long")))
    in_file = Window.partitionBy("fp").orderBy("bs")
    blocks = blocks.withColumns(
        {
            "before_in_file": F.coalesce(
                F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "header": F.first("first_line").over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    files = blocks.groupBy("key", "fp").agg(F.sum("n").alias("file_lines"))
    in_key = Window.partitionBy("key").orderBy("fp").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn(
        "data_before", F.coalesce(F.sum(F.col("file_lines") - 1).over(in_key), F.lit(0))
    ).drop("file_lines")
    wanted = columns or [n for n, _ in POINT_FIELDS if n not in ("file_id", "point_idx", "ExtraBytes")]
    # Keyed by a hash of the path.
    offsets = blocks.join(files, ["key", "fp"]).select(
        F.xxhash64("fp").alias("fph"),
        "bs",
        "key",
        (F.col("before_in_file") - F.col("first_lid")).alias("line_shift"),
        "data_before",
        header_names(split_fields(strip_bom(strip_line_end(F.col("header"))))).alias("names"),
    )
    places = [F.array_position("names", name.lower()).cast("int").alias(f"pos_{i}") for i, name in enumerate(wanted)]
    offsets = stored(offsets.select("*", *places).drop("names"), "text-offsets")
    numbered = (
        lines.drop("key").withColumn("fph", F.xxhash64("fp"))
        .join(offsets, ["fph", "bs"])
        .withColumn("file_line", F.col("line_shift") + F.col("lid"))
    )
    line = F.when(F.endswith("line", F.lit("\r")), strip_line_end(F.col("line"))).otherwise(F.col("line"))
    data = numbered.where((F.col("file_line") > 0) & (line != "")).select(
        "key",
        (F.col("data_before") + F.col("file_line") - 1).cast("long").alias("point_idx"),
        split_fields(line).alias("__fields"),
        (~line.rlike(UNUSUAL)).alias("__plain"),
        *[F.col(f"pos_{i}") for i in range(len(wanted))],
    )

    def text(i: int) -> Column:
        missing = F.raise_error(F.lit(f"line without a {wanted[i]} field")).cast("string")
        place = F.col(f"pos_{i}")
        return F.trim(F.when(place > F.size("__fields"), missing).when(place > 0, F.try_element_at("__fields", place)))

    # Columns of one type are parsed as an array: code for each column by itself grows too long for the JVM to compile.
    by_type: dict[DataType, list[int]] = {}
    for i, name in enumerate(wanted):
        by_type.setdefault(_TYPES.get(name, DoubleType()), []).append(i)
    parsed = {
        f"__v_{t.simpleString()}": _parse(F.array(*map(text, own)), [wanted[i] for i in own], t, F.col("__plain"))
        for t, own in by_type.items()
    }
    values = {i: F.col(f"__v_{t.simpleString()}")[n].alias(wanted[i]) for t, own in by_type.items() for n, i in enumerate(own)}
    rows = data.select("key", "point_idx", *[v.alias(name) for name, v in parsed.items()])
    return rows.select(F.col("key").alias(key), "point_idx", *[values[i] for i in range(len(wanted))])
