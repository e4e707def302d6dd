"""LAS 1.2-1.4 headers and point records: parsing, encoding and decoding with NumPy.

Record layouts follow the ASPRS LAS 1.4 specification. Everything is
little-endian. Decoding turns a block of fixed-length records into columns
of the point schema at once; no per-point Python runs.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pointsieve.schema import BASE_RECORD_LENGTH, COMPRESSED_BIT, HEADER_SIZE_BY_VERSION, POINT_SCHEMA

SIGNATURE = b"LASF"
VLR_HEADER_SIZE = 54
PROJECTION_USER = "LASF_Projection"
WKT_RECORD = 2112
# The Extra Bytes record of LAS 1.4 describes the bytes after the standard fields.
SPEC_USER = "LASF_Spec"
EXTRA_BYTES_RECORD = 4
EXTRA_DESCRIPTOR_SIZE = 192
# Name of the extra dimension that carries a point's record number in its source file.
INDEX_DIMENSION = "point_idx"
_U64 = 7


class LasError(ValueError):
    """A LAS file that cannot be read. `reason` is signature, compressed, truncated or header."""

    def __init__(self, message: str, reason: str = "header"):
        super().__init__(message)
        self.reason = reason


@dataclass
class Vlr:
    user_id: str
    record_id: int
    description: str
    payload: bytes


@dataclass
class LasHeader:
    version_major: int = 1
    version_minor: int = 4
    point_format: int = 0
    record_length: int = 20
    header_size: int = 375
    offset_to_points: int = 375
    point_count: int = 0
    scale: tuple = (0.001, 0.001, 0.001)
    offset: tuple = (0.0, 0.0, 0.0)
    bounds: tuple = (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)  # min_x, max_x, min_y, max_y, min_z, max_z
    system_id: str = ""
    software: str = ""
    creation_day: int = 0
    creation_year: int = 0
    global_encoding: int = 0
    source_id: int = 0
    vlrs: list = field(default_factory=list)
    returns: tuple = ()
    extended: tuple = (0, 0)  # where the records behind the points start, and their number
    raw_format: int = 0
    index_dimension: bool = False

    @property
    def extra_width(self) -> int:
        """Bytes after the standard fields, without the record-number dimension."""
        return self.record_length - BASE_RECORD_LENGTH[self.point_format] - (8 if self.index_dimension else 0)


def _extra_descriptors(payload: bytes) -> list[tuple[int, int, str]]:
    """(data type, options, name) of each Extra Bytes descriptor."""
    out = []
    for pos in range(0, len(payload) - EXTRA_DESCRIPTOR_SIZE + 1, EXTRA_DESCRIPTOR_SIZE):
        dtype, opts = payload[pos + 2], payload[pos + 3]
        out.append((dtype, opts, _text(payload[pos + 4 : pos + 36])))
    return out


def _described_width(payload: bytes) -> int:
    """Bytes of a record that Extra Bytes descriptors account for."""
    sizes = (1, 1, 2, 2, 4, 4, 8, 8, 4, 8)  # data types 1 to 10; 11 to 30 are pairs and triples of them
    return sum(options if kind == 0 else sizes[(kind - 1) % 10] * ((kind - 1) // 10 + 1)
               for kind, options, _ in _extra_descriptors(payload))


def index_extra_bytes_vlr(width: int, described: bytes = b"") -> Vlr:
    """Extra Bytes record for `width` bytes and the u64 record-number dimension after them.

    The source's own descriptors are kept; bytes without one are declared as opaque.
    """
    descs, missing = described, width - _described_width(described)
    while missing > 0:
        d = bytearray(EXTRA_DESCRIPTOR_SIZE)
        d[2], d[3] = 0, min(missing, 255)
        d[4:36] = _fixed("extra", 32)
        descs += bytes(d)
        missing -= d[3]
    d = bytearray(EXTRA_DESCRIPTOR_SIZE)
    d[2] = _U64
    d[4:36] = _fixed(INDEX_DIMENSION, 32)
    d[160:192] = _fixed("record number in source file", 32)
    descs += bytes(d)
    return Vlr(SPEC_USER, EXTRA_BYTES_RECORD, "Extra Bytes", descs)


def _text(b: bytes) -> str:
    return b.split(b"\0", 1)[0].decode("utf-8", "replace")


def parse_header(data: bytes, file_size: int, path: str = "") -> LasHeader:
    """Parse and check a header (and its VLRs) from the first bytes of a file."""
    if data[:4] != SIGNATURE:
        raise LasError(f"{path}: not a LAS file (bad signature)", "signature")
    if len(data) < HEADER_SIZE_BY_VERSION[2]:
        raise LasError(f"{path}: file ends within its header", "truncated")
    h = LasHeader()
    h.source_id, h.global_encoding = struct.unpack_from("<HH", data, 4)
    h.version_major, h.version_minor = data[24], data[25]
    h.system_id = _text(data[26:58])
    h.software = _text(data[58:90])
    h.creation_day, h.creation_year = struct.unpack_from("<HH", data, 90)
    h.header_size, h.offset_to_points, n_vlrs = struct.unpack_from("<HII", data, 94)
    h.raw_format, h.record_length = struct.unpack_from("<BH", data, 104)
    if h.raw_format & COMPRESSED_BIT:
        raise LasError(f"{path}: compressed (LAZ) point data is not supported", "compressed")
    h.point_format = h.raw_format
    if h.point_format >= len(BASE_RECORD_LENGTH):
        raise LasError(f"{path}: unknown point format {h.point_format}")
    if h.record_length < BASE_RECORD_LENGTH[h.point_format]:
        raise LasError(f"{path}: record length {h.record_length} too short for format {h.point_format}")
    legacy_count = struct.unpack_from("<I", data, 107)[0]
    h.scale = struct.unpack_from("<3d", data, 131)
    h.offset = struct.unpack_from("<3d", data, 155)
    mx, nx, my, ny, mz, nz = struct.unpack_from("<6d", data, 179)
    h.bounds = (nx, mx, ny, my, nz, mz)
    h.point_count = legacy_count
    h.returns = struct.unpack_from("<5I", data, 111)
    if h.version_minor >= 4 and h.header_size >= 375 and len(data) >= 375:
        h.point_count = struct.unpack_from("<Q", data, 247)[0] or legacy_count
        h.extended = struct.unpack_from("<QI", data, 235)
        h.returns = struct.unpack_from("<15Q", data, 255)
    pos = h.header_size
    for _ in range(n_vlrs):
        if pos + VLR_HEADER_SIZE > len(data):
            break
        _, user, rec, length = struct.unpack_from("<H16sHH", data, pos)
        desc = data[pos + 22 : pos + 54]
        payload = data[pos + 54 : pos + 54 + length]
        h.vlrs.append(Vlr(_text(user), rec, _text(desc), bytes(payload)))
        pos += VLR_HEADER_SIZE + length
    for v in h.vlrs:
        if v.user_id == SPEC_USER and v.record_id == EXTRA_BYTES_RECORD:
            descs = _extra_descriptors(v.payload)
            if descs and descs[-1][0] == _U64 and descs[-1][2] == INDEX_DIMENSION:
                h.index_dimension = h.record_length - BASE_RECORD_LENGTH[h.point_format] >= 8
    need = h.offset_to_points + h.point_count * h.record_length
    if file_size < need:
        raise LasError(f"{path}: file is shorter ({file_size} bytes) than its header promises ({need})", "truncated")
    return h


def _fixed(s: str, n: int) -> bytes:
    b = s.encode("utf-8")[:n]
    return b + b"\0" * (n - len(b))


#: Header flags that a rewritten file keeps: GPS time type, synthetic return numbers, WKT. Waveforms are not written.
KEPT_FLAGS = 0b11001


def header_bytes(h: LasHeader) -> bytes:
    """Encode a header and its VLRs. The places of the points and of the records behind them are derived."""
    size = HEADER_SIZE_BY_VERSION[h.version_minor]
    vlr_bytes = b"".join(
        struct.pack("<H16sHH", 0, _fixed(v.user_id, 16), v.record_id, len(v.payload))
        + _fixed(v.description, 32)
        + v.payload
        for v in h.vlrs
    )
    offset = size + len(vlr_bytes)
    legacy = h.point_count if (h.point_format < 6 and h.point_count < 2**32) else 0
    returns = list(h.returns) + [0] * (15 - len(h.returns))
    legacy_returns = [r if (h.point_format < 6 and r < 2**32) else 0 for r in returns[:5]]
    encoding = h.global_encoding & KEPT_FLAGS
    if any(v.user_id == PROJECTION_USER and v.record_id == WKT_RECORD for v in h.vlrs):
        encoding |= 16
    out = bytearray(size)
    struct.pack_into("<4sHH16s", out, 0, SIGNATURE, h.source_id, encoding, b"\0" * 16)
    struct.pack_into("<BB32s32sHH", out, 24, h.version_major, h.version_minor, _fixed(h.system_id, 32),
                     _fixed(h.software, 32), h.creation_day, h.creation_year)
    struct.pack_into("<HIIBH", out, 94, size, offset, len(h.vlrs), h.point_format, h.record_length)
    struct.pack_into("<I5I", out, 107, legacy, *legacy_returns)
    struct.pack_into("<3d3d", out, 131, *h.scale, *h.offset)
    nx, mx, ny, my, nz, mz = h.bounds
    struct.pack_into("<6d", out, 179, mx, nx, my, ny, mz, nz)
    if h.version_minor >= 3:
        struct.pack_into("<Q", out, 227, 0)
    if h.version_minor >= 4:
        behind = offset + h.point_count * h.record_length if h.extended[1] else 0
        struct.pack_into("<QIQ15Q", out, 235, behind, h.extended[1], h.point_count, *returns)
    return bytes(out) + vlr_bytes


def _dtype(fmt: int, record_length: int, index_dimension: bool = False) -> np.dtype:
    """Structured dtype of one record of format `fmt`, trailing bytes as `extra`."""
    if fmt < 6:
        f = [("x", "<i4"), ("y", "<i4"), ("z", "<i4"), ("intensity", "<u2"), ("a", "u1"), ("b", "u1"),
             ("angle", "i1"), ("user", "u1"), ("source", "<u2")]
        if fmt in (1, 3, 4, 5):
            f.append(("gps", "<f8"))
        if fmt in (2, 3, 5):
            f += [("red", "<u2"), ("green", "<u2"), ("blue", "<u2")]
        if fmt in (4, 5):
            f.append(("wave", "V29"))
    else:
        f = [("x", "<i4"), ("y", "<i4"), ("z", "<i4"), ("intensity", "<u2"), ("c", "u1"), ("d", "u1"),
             ("cls", "u1"), ("user", "u1"), ("angle", "<i2"), ("source", "<u2"), ("gps", "<f8")]
        if fmt in (7, 8, 10):
            f += [("red", "<u2"), ("green", "<u2"), ("blue", "<u2")]
        if fmt in (8, 10):
            f.append(("nir", "<u2"))
        if fmt in (9, 10):
            f.append(("wave", "V29"))
    extra = record_length - BASE_RECORD_LENGTH[fmt] - (8 if index_dimension else 0)
    if extra > 0:
        f.append(("extra", f"V{extra}"))
    if index_dimension:
        f.append(("index", "<u8"))
    dt = np.dtype(f)
    assert dt.itemsize == record_length
    return dt


def _bit(v: np.ndarray, shift: int, width: int = 1) -> np.ndarray:
    return (v >> shift) & ((1 << width) - 1)


def decode_records(
    buf: bytes, h: LasHeader, file_id: int, first_idx: int, columns: list[str] | None = None
) -> pa.RecordBatch:
    """Decode consecutive records into an Arrow batch of the point schema (or of `columns`)."""
    rec = np.frombuffer(buf, dtype=_dtype(h.point_format, h.record_length, h.index_dimension))
    n = len(rec)
    if columns is not None and set(columns) <= {"file_id", "point_idx", "X", "Y", "Z", "Intensity", "ScanAngleRank"}:
        return _decode_core(rec, h, file_id, first_idx, columns)
    sx, sy, sz = h.scale
    ox, oy, oz = h.offset
    fmt = h.point_format
    cols = {
        "file_id": pa.array(np.full(n, file_id, dtype=np.int64)),
        "point_idx": pa.array(
            rec["index"].astype(np.int64) if h.index_dimension else np.arange(first_idx, first_idx + n, dtype=np.int64)
        ),
        "X": pa.array(rec["x"].astype(np.float64) * sx + ox),
        "Y": pa.array(rec["y"].astype(np.float64) * sy + oy),
        "Z": pa.array(rec["z"].astype(np.float64) * sz + oz),
        "Intensity": pa.array(rec["intensity"].astype(np.int32)),
    }
    null_bool = pa.nulls(n, pa.bool_())
    null_short = pa.nulls(n, pa.int16())
    if fmt < 6:
        a, b = rec["a"], rec["b"]
        cols["ScanAngleRank"] = pa.array(rec["angle"].astype(np.float32))
        cols["Classification"] = pa.array(_bit(b, 0, 5).astype(np.int16))
        cols["ReturnNumber"] = pa.array(_bit(a, 0, 3).astype(np.int16))
        cols["NumberOfReturns"] = pa.array(_bit(a, 3, 3).astype(np.int16))
        cols["ScanDirectionFlag"] = pa.array(_bit(a, 6).astype(bool))
        cols["EdgeOfFlightLine"] = pa.array(_bit(a, 7).astype(bool))
        cols["Synthetic"] = pa.array(_bit(b, 5).astype(bool))
        cols["KeyPoint"] = pa.array(_bit(b, 6).astype(bool))
        cols["Withheld"] = pa.array(_bit(b, 7).astype(bool))
        cols["Overlap"] = null_bool
        cols["ScanChannel"] = null_short
    else:
        c, d = rec["c"], rec["d"]
        cols["ScanAngleRank"] = pa.array((rec["angle"].astype(np.float64) * 0.006).astype(np.float32))
        cols["Classification"] = pa.array(rec["cls"].astype(np.int16))
        cols["ReturnNumber"] = pa.array(_bit(c, 0, 4).astype(np.int16))
        cols["NumberOfReturns"] = pa.array(_bit(c, 4, 4).astype(np.int16))
        cols["ScanDirectionFlag"] = pa.array(_bit(d, 6).astype(bool))
        cols["EdgeOfFlightLine"] = pa.array(_bit(d, 7).astype(bool))
        cols["Synthetic"] = pa.array(_bit(d, 0).astype(bool))
        cols["KeyPoint"] = pa.array(_bit(d, 1).astype(bool))
        cols["Withheld"] = pa.array(_bit(d, 2).astype(bool))
        cols["Overlap"] = pa.array(_bit(d, 3).astype(bool))
        cols["ScanChannel"] = pa.array(_bit(d, 4, 2).astype(np.int16))
    cols["UserData"] = pa.array(rec["user"].astype(np.int16))
    cols["PointSourceId"] = pa.array(rec["source"].astype(np.int32))
    names = rec.dtype.names
    cols["GpsTime"] = pa.array(rec["gps"]) if "gps" in names else pa.nulls(n, pa.float64())
    for color in ("red", "green", "blue"):
        cols[color.capitalize()] = pa.array(rec[color].astype(np.int32)) if color in names else pa.nulls(n, pa.int32())
    cols["Infrared"] = pa.array(rec["nir"].astype(np.int32)) if "nir" in names else pa.nulls(n, pa.int32())
    if "extra" in names:
        width = rec.dtype["extra"].itemsize
        raw = np.ascontiguousarray(rec["extra"]).view(np.uint8).reshape(n, width)
        offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
        cols["ExtraBytes"] = pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(raw.tobytes())])
    else:
        cols["ExtraBytes"] = pa.nulls(n, pa.binary())
    names = columns or [f.name for f in POINT_SCHEMA.fields]
    return pa.RecordBatch.from_arrays([cols[n] for n in names], names=names)


def _decode_core(rec, h: LasHeader, file_id: int, first_idx: int, columns: list[str]) -> pa.RecordBatch:
    """Only the order columns, coordinates, intensity and scan angle: the common pruned read."""
    n = len(rec)
    make = {
        "file_id": lambda: pa.array(np.full(n, file_id, dtype=np.int64)),
        "point_idx": lambda: pa.array(
            rec["index"].astype(np.int64) if h.index_dimension else np.arange(first_idx, first_idx + n, dtype=np.int64)
        ),
        "X": lambda: pa.array(rec["x"].astype(np.float64) * h.scale[0] + h.offset[0]),
        "Y": lambda: pa.array(rec["y"].astype(np.float64) * h.scale[1] + h.offset[1]),
        "Z": lambda: pa.array(rec["z"].astype(np.float64) * h.scale[2] + h.offset[2]),
        "Intensity": lambda: pa.array(rec["intensity"].astype(np.int32)),
        "ScanAngleRank": lambda: pa.array(
            rec["angle"].astype(np.float32)
            if h.point_format < 6
            else (rec["angle"].astype(np.float64) * 0.006).astype(np.float32)
        ),
    }
    return pa.RecordBatch.from_arrays([make[c]() for c in columns], names=list(columns))


def quantize(values: np.ndarray, scale: float, offset: float, axis: str) -> np.ndarray:
    """round((v - offset) / scale), halves away from zero, as int32; raise on overflow or NaN."""
    q = (values - offset) / scale
    if np.isnan(q).any():
        raise LasError(f"{axis}: a null or NaN coordinate cannot be stored")
    t = np.trunc(q)
    r = np.where(np.abs(q - t) >= 0.5, t + np.sign(q), t)
    if len(r) and (r.min() < -(2**31) or r.max() > 2**31 - 1):
        raise LasError(f"{axis}: coordinate overflows the stored 32-bit integer (scale {scale}, offset {offset})")
    return r.astype(np.int32)


def _col(batch: pa.RecordBatch, name: str, dtype, default=0) -> np.ndarray:
    i = batch.schema.get_field_index(name)
    if i < 0:
        return np.full(batch.num_rows, default, dtype=dtype)
    arr = batch.column(i)
    if pa.types.is_boolean(arr.type):
        arr = arr.cast(pa.int8())
    if arr.null_count:
        arr = arr.fill_null(default)
    return arr.to_numpy(zero_copy_only=False).astype(dtype)


def _fixed_width(arr: pa.Array, width: int) -> np.ndarray:
    """A binary column as fixed-width byte strings, padded with zeros; longer ones raise."""
    import pyarrow.compute as pc

    n = len(arr)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if (pc.max(pc.binary_length(arr)).as_py() or 0) > width:
        raise LasError(f"ExtraBytes longer than the {width} bytes that the record holds")
    if arr.null_count == 0 and n and (pc.binary_length(arr).to_numpy() == width).all():
        offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset : arr.offset + n + 1]
        data = np.frombuffer(arr.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        return data.view(f"V{width}")
    raw = b"".join((v or b"").ljust(width, b"\0") for v in arr.to_pylist())
    return np.frombuffer(raw, dtype=f"V{width}")


def _whole(batch: pa.RecordBatch, name: str, most: int) -> np.ndarray:
    """A column of whole numbers from 0 to `most`, nulls as 0; a value that does not fit raises."""
    values = _col(batch, name, np.int64)
    if len(values) and (values.min() < 0 or values.max() > most):
        raise LasError(f"{name} holds values outside 0 to {most}, which the point format cannot store")
    return values


def encode_records(batch: pa.RecordBatch, h: LasHeader):
    """Encode an Arrow batch of points as records.

    Returns the record bytes, the XYZ values as stored (n x 3, what a reader
    decodes) and the point counts by return number 1 to 15.
    """
    fmt = h.point_format
    dt = _dtype(fmt, h.record_length, h.index_dimension)
    n = batch.num_rows
    rec = np.zeros(n, dtype=dt)
    xyz = []
    for axis, key, s, o in (("X", "x", h.scale[0], h.offset[0]), ("Y", "y", h.scale[1], h.offset[1]),
                            ("Z", "z", h.scale[2], h.offset[2])):
        v = batch.column(batch.schema.get_field_index(axis)).to_numpy(zero_copy_only=False).astype(np.float64)
        q = quantize(v, s, o, axis)
        rec[key] = q
        xyz.append(q.astype(np.float64) * s + o)
    rec["intensity"] = _whole(batch, "Intensity", 0xFFFF)
    rn = _whole(batch, "ReturnNumber", 7 if fmt < 6 else 15)
    nr = _whole(batch, "NumberOfReturns", 7 if fmt < 6 else 15)
    sdf = _col(batch, "ScanDirectionFlag", np.int64)
    edge = _col(batch, "EdgeOfFlightLine", np.int64)
    syn = _col(batch, "Synthetic", np.int64)
    kp = _col(batch, "KeyPoint", np.int64)
    wh = _col(batch, "Withheld", np.int64)
    cls = _whole(batch, "Classification", 31 if fmt < 6 else 255)
    angle = _col(batch, "ScanAngleRank", np.float64)
    if fmt < 6:
        rec["a"] = (rn & 7) | ((nr & 7) << 3) | ((sdf & 1) << 6) | ((edge & 1) << 7)
        rec["b"] = (cls & 31) | ((syn & 1) << 5) | ((kp & 1) << 6) | ((wh & 1) << 7)
        rec["angle"] = np.clip(np.round(angle), -128, 127).astype(np.int8)
    else:
        ov = _col(batch, "Overlap", np.int64)
        ch = _whole(batch, "ScanChannel", 3)
        rec["c"] = (rn & 15) | ((nr & 15) << 4)
        rec["d"] = (syn & 1) | ((kp & 1) << 1) | ((wh & 1) << 2) | ((ov & 1) << 3) | ((ch & 3) << 4) | ((sdf & 1) << 6) | ((edge & 1) << 7)
        rec["cls"] = cls & 255
        rec["angle"] = np.clip(np.round(angle / 0.006), -32768, 32767).astype(np.int16)
    rec["user"] = _whole(batch, "UserData", 255)
    rec["source"] = _whole(batch, "PointSourceId", 0xFFFF)
    names = dt.names
    if "gps" in names:
        rec["gps"] = _col(batch, "GpsTime", np.float64, 0.0)
    for color in ("red", "green", "blue"):
        if color in names:
            rec[color] = _whole(batch, color.capitalize(), 0xFFFF)
    if "nir" in names:
        rec["nir"] = _whole(batch, "Infrared", 0xFFFF)
    if "extra" in names:
        width = dt["extra"].itemsize
        i = batch.schema.get_field_index("ExtraBytes")
        if i >= 0:
            rec["extra"] = _fixed_width(batch.column(i), width)
    if h.index_dimension:
        rec["index"] = _col(batch, "point_idx", np.int64).astype(np.uint64)
    returns = np.bincount(np.clip(rn, 0, 15), minlength=16)[1:16]
    return rec.tobytes(), np.column_stack(xyz) if n else np.zeros((0, 3)), returns
