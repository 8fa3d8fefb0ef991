"""TFRecord sink: rows written as ``tf.train.Example`` records from every executor.

Usage::

    register(spark)
    df.write.format("tfrecord").option("partitionBy", "fold").save(path)

Each task encodes its Arrow batches and writes one file per partition value
under a temporary name inside the target; the job commit (on the Spark
driver, once every task has succeeded) renames the files reported by the
successful attempts, so a retried or speculative task never leaves a
duplicate or partial file behind.  The target must be empty or absent: the
sink never deletes existing data.

Column types: integers and booleans become ``int64_list``, floats and doubles
``float_list``, strings and binary ``bytes_list``; arrays of those become
lists; NULL values are omitted from the record.  Nested structs and maps are
rejected, so project sparse vectors to flat columns first.

Framing: little-endian ``uint64`` length, masked CRC-32C of the length bytes,
payload, masked CRC-32C of the payload.

Reading back::

    spark.read.format("tfrecord").schema(schema).load(path)

reads every ``.tfrecord`` file under ``path`` as one input partition,
checking both checksums of every record while streaming through the file.
Columns missing from a record come back NULL; a column absent from the
records but present in the file's ``name=value`` folder (``partitionBy``)
is taken from the folder.  ``float_list`` values are 32-bit, so doubles come
back rounded to single precision.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DataType, DoubleType,
                               FloatType, IntegerType, LongType, ShortType, StringType, StructType)

FORMAT = "tfrecord"

_CRC_POLY = 0x82F63B78  # CRC-32C (Castagnoli), reflected
_MASK_DELTA = 0xA282EAD8


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ _CRC_POLY if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()


_CHUNK = 256


def _chunk_table() -> np.ndarray:
    """What ``_CHUNK`` zero bytes make of a checksum, for each value of each of its four bytes."""
    crc = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(_CHUNK):
        crc = _TABLE[crc & 0xFF] ^ (crc >> 8)
    return crc


_SKIP = _chunk_table()


def crc32c_many(buffers: list[bytes]) -> np.ndarray:
    """CRC-32C of many byte strings at once.

    Leading zero bytes don't change a checksum that starts at 0, so every string is padded in front
    to whole chunks.  All chunks are stepped through together and then joined string by string, so
    memory follows the number of bytes, however long a single string is.
    """
    if not buffers:
        return np.zeros(0, dtype=np.uint32)
    sizes = np.fromiter(map(len, buffers), dtype=np.int64, count=len(buffers))
    n_chunks = np.maximum(-(-sizes // _CHUNK), 1)
    ends = np.cumsum(n_chunks)
    data = np.frombuffer(bytearray().join(
        part for b, n in zip(buffers, n_chunks.tolist()) for part in (bytes(n * _CHUNK - len(b)), b)), dtype=np.uint8)
    # The standard starts from all ones: that inverts the first four bytes.
    for i in range(4):
        data[(ends * _CHUNK - sizes + i)[sizes > i]] ^= 0xFF
    chunks = data.reshape(-1, _CHUNK)
    crc = np.zeros(len(chunks), dtype=np.uint32)
    for j in range(_CHUNK - min(int(sizes.max()), _CHUNK), _CHUNK):
        crc = _TABLE[(crc ^ chunks[:, j]) & 0xFF] ^ (crc >> 8)
    first = ends - n_chunks
    out = crc[first]
    live, step = np.flatnonzero(n_chunks > 1), 1
    while len(live):
        c = out[live]
        out[live] = (_SKIP[0][c & 0xFF] ^ _SKIP[1][(c >> 8) & 0xFF] ^ _SKIP[2][(c >> 16) & 0xFF] ^ _SKIP[3][c >> 24]
                     ^ crc[first[live] + step])
        step += 1
        live = live[n_chunks[live] > step]
    short = sizes < 4
    out[short] ^= np.uint32(0xFFFFFFFF) >> (8 * sizes[short]).astype(np.uint32)
    return out ^ np.uint32(0xFFFFFFFF)


def crc32c(data: bytes) -> int:
    return int(crc32c_many([data])[0])


def _mask(crc: np.ndarray) -> np.ndarray:
    crc = crc.astype(np.uint64)
    rotated = ((crc >> np.uint64(15)) | (crc << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(_MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def frame_records(payloads: list[bytes]) -> bytes:
    """Frame serialized Examples as TFRecord bytes."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    len_crc = _mask(crc32c_many(lengths))
    data_crc = _mask(crc32c_many(payloads))
    parts = []
    for k, p in enumerate(payloads):
        parts.append(lengths[k])
        parts.append(struct.pack("<I", int(len_crc[k])))
        parts.append(p)
        parts.append(struct.pack("<I", int(data_crc[k])))
    return b"".join(parts)


def read_records(data: bytes) -> list[bytes]:
    """Split TFRecord bytes back into payloads, checking both checksums."""
    return list(_iter_framed(io.BytesIO(data)))


# -- Example encoding -----------------------------------------------------------

def _varint(v: int) -> bytes:
    if v < 0:
        v += 1 << 64
    out = bytearray()
    while True:
        bits = v & 0x7F
        v >>= 7
        if v:
            out.append(bits | 0x80)
        else:
            out.append(bits)
            return bytes(out)


def _field(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


_INT, _FLOAT, _BYTES = "int64", "float", "bytes"


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType, BooleanType)):
        return _INT
    if isinstance(dtype, (DoubleType, FloatType)):
        return _FLOAT
    if isinstance(dtype, (StringType, BinaryType)):
        return _BYTES
    raise TypeError(f"TFRecord cannot hold column type {dtype.simpleString()}; flatten it first")


def column_kinds(schema: StructType) -> list[tuple[str, str, bool]]:
    """(name, kind, is_list) for every column, rejecting nested types."""
    kinds = []
    for f in schema.fields:
        if isinstance(f.dataType, ArrayType):
            kinds.append((f.name, _kind(f.dataType.elementType), True))
        else:
            kinds.append((f.name, _kind(f.dataType), False))
    return kinds


def _feature(kind: str, values) -> bytes:
    if kind == _INT:
        packed = b"".join(_varint(int(v)) for v in values if v is not None)
        return _field(3, _field(1, packed) if values else b"")
    if kind == _FLOAT:
        vals = [float(v) for v in values if v is not None]
        packed = struct.pack(f"<{len(vals)}f", *vals)
        return _field(2, _field(1, packed) if vals else b"")
    parts = []
    for v in values:
        if v is None:
            continue
        raw = v.encode("utf-8") if isinstance(v, str) else bytes(v)
        parts.append(_field(1, raw))
    return _field(1, b"".join(parts))


def encode_example(row: dict, kinds: list[tuple[str, str, bool]]) -> bytes:
    """Serialize one row (a dict of column values) as a ``tf.train.Example``."""
    entries = []
    for name, kind, is_list in kinds:
        value = row.get(name)
        if value is None:
            continue
        values = list(value) if is_list else [value]
        entry = _field(1, name.encode("utf-8")) + _field(2, _feature(kind, values))
        entries.append(_field(1, entry))
    return _field(1, b"".join(entries))


# -- the data source ------------------------------------------------------------

def _fs_and_path(path: str):
    from pyarrow import fs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path)


@dataclass
class TFRecordCommit(WriterCommitMessage):
    files: list[tuple[str, str]]  # (temporary path, final path)
    records: int


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType, partition_by: str | None):
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.kinds = column_kinds(schema)
        self.scratch = f"_temporary/{uuid.uuid4().hex[:12]}"  # of all attempts of this job

    def write(self, iterator):
        from pyspark import TaskContext
        fs, root = _fs_and_path(self.path)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = uuid.uuid4().hex[:12]
        streams: dict[str, object] = {}
        files = []
        n = 0
        try:
            for batch in iterator:
                rows = batch.to_pylist()
                groups: dict[str, list[bytes]] = {}
                for row in rows:
                    sub = "" if not self.partition_by else f"{self.partition_by}={row[self.partition_by]}"
                    groups.setdefault(sub, []).append(encode_example(row, self.kinds))
                for sub, payloads in groups.items():
                    if sub not in streams:
                        name = f"part-{part:05d}-{attempt}.tfrecord"
                        final = "/".join(x for x in (root, sub, name) if x)
                        tmp = "/".join(x for x in (root, self.scratch, sub, name) if x)
                        fs.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
                        streams[sub] = fs.open_output_stream(tmp)
                        files.append((tmp, final))
                    streams[sub].write(frame_records(payloads))
                    n += len(payloads)
        finally:
            for s in streams.values():
                s.close()
        return TFRecordCommit(files=files, records=n)

    def commit(self, messages):
        fs, root = _fs_and_path(self.path)
        for m in messages:
            for tmp, final in m.files:
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                fs.move(tmp, final)
        self._clear()
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(root + "/_SUCCESS"):
            pass

    def abort(self, messages):
        self._clear()

    def _clear(self):
        """Delete what this job's attempts left, failed ones included."""
        from pyarrow.fs import FileSelector, FileType
        fs, root = _fs_and_path(self.path)
        for folder in (f"{root}/{self.scratch}", f"{root}/_temporary"):
            if fs.get_file_info(folder).type == FileType.Directory and (
                    folder.endswith(self.scratch) or not fs.get_file_info(FileSelector(folder))):
                fs.delete_dir(folder)


class TFRecordFile(InputPartition):
    def __init__(self, path: str, folder_values: dict[str, str]):
        super().__init__(path)
        self.path = path
        self.folder_values = folder_values


_READ_BYTES = 1 << 23


def _check(column: str, parts: list[bytes], checksums: list[int]) -> None:
    if (_mask(crc32c_many(parts)) != np.array(checksums, dtype=np.uint32)).any():
        raise ValueError(f"corrupt {column} checksum")


def _iter_framed(stream):
    """Payloads of the framed records in an open input stream.

    Checksums are checked for about ``_READ_BYTES`` of records at a time, before any of them is returned.
    """
    more = True
    while more:
        payloads, checksums, held = [], [], 0
        while held < _READ_BYTES:
            head = stream.read(12)
            if not head:
                more = False
                break
            if len(head) < 12:
                raise ValueError("truncated record header")
            length, length_crc = struct.unpack("<QI", head)
            _check("length", [head[:8]], [length_crc])
            body = stream.read(length + 4)
            if len(body) < length + 4:
                raise ValueError("truncated record")
            payloads.append(body[:length])
            checksums.append(struct.unpack_from("<I", body, length)[0])
            held += length + 16
        _check("payload", payloads, checksums)
        yield from payloads


def _scalar(dtype: DataType, value):
    if isinstance(dtype, StringType):
        return value.decode("utf-8")
    if isinstance(dtype, BooleanType):
        return bool(value)
    if isinstance(dtype, (DoubleType, FloatType)):
        return float(value)
    return value


def _from_folder(dtype: DataType, text: str):
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return int(text)
    if isinstance(dtype, (DoubleType, FloatType)):
        return float(text)
    if isinstance(dtype, BooleanType):
        return text.lower() == "true"
    return text


class TFRecordReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema

    def partitions(self):
        """One partition per ``.tfrecord`` file; only the file listing runs on the Spark driver."""
        from pyarrow.fs import FileSelector, FileType
        fs, root = _fs_and_path(self.path)
        infos = fs.get_file_info(FileSelector(root, recursive=True))
        files = sorted(i.path for i in infos if i.type == FileType.File and i.path.endswith(".tfrecord")
                       and "/_temporary/" not in i.path)
        parts = []
        for f in files:
            rel = f[len(root):].strip("/").split("/")[:-1]
            folder = dict(seg.split("=", 1) for seg in rel if "=" in seg)
            parts.append(TFRecordFile(f, folder))
        return parts

    def read(self, partition: TFRecordFile | None):
        if partition is None:  # no files: Spark still runs one empty partition
            return
        fs, _ = _fs_and_path(self.path)
        fields = self.schema.fields
        with fs.open_input_stream(partition.path) as stream:
            for payload in _iter_framed(stream):
                record = decode_example(payload)
                row = []
                for f in fields:
                    values = record.get(f.name)
                    if values is None:
                        text = partition.folder_values.get(f.name)
                        row.append(None if text is None else _from_folder(f.dataType, text))
                    elif isinstance(f.dataType, ArrayType):
                        row.append([_scalar(f.dataType.elementType, v) for v in values])
                    else:
                        row.append(_scalar(f.dataType, values[0]) if values else None)
                yield tuple(row)


class TFRecordDataSource(DataSource):
    """``format("tfrecord")``: Example records; option ``partitionBy`` names one column on write."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("reading tfrecord files needs an explicit schema: spark.read.schema(...)")

    def reader(self, schema: StructType):
        path = self.options.get("path")
        if not path:
            raise ValueError("tfrecord source needs a path")
        column_kinds(schema)
        return TFRecordReader(path, schema)

    def writer(self, schema: StructType, overwrite: bool):
        path = self.options.get("path")
        if not path:
            raise ValueError("tfrecord sink needs a path")
        from pyarrow.fs import FileSelector, FileType
        fs, root = _fs_and_path(path)
        if fs.get_file_info(root).type == FileType.Directory and any(
                not i.path.rstrip("/").endswith("/_temporary") for i in fs.get_file_info(FileSelector(root))):
            raise FileExistsError(f"{path} is not empty; TFRecord output is never overwritten")
        return TFRecordWriter(path, schema, self.options.get("partitionBy"))


def register(spark) -> None:
    """Make ``format("tfrecord")`` available in this session."""
    spark.dataSource.register(TFRecordDataSource)


def write_tfrecords(df, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` (flat columns only) as TFRecord files under ``path``."""
    from chemfold.sources.shipping import ship_package
    ship_package(df.sparkSession)
    register(df.sparkSession)
    writer = df.write.format(FORMAT).mode("append")
    if partition_by:
        writer = writer.option("partitionBy", partition_by)
    writer.save(path)


def read_tfrecords(spark, path: str, schema: StructType | str):
    """Read the Example records under ``path`` back as rows of ``schema``."""
    from chemfold.sources.shipping import ship_package
    ship_package(spark)
    register(spark)
    return spark.read.format(FORMAT).schema(schema).load(path)


# -- reading back -----------------------------------------------------------------

def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire != 2:
            raise ValueError("unexpected wire type in Example")
        length, pos = _read_varint(buf, pos)
        yield number, buf[pos:pos + length]
        pos += length


def decode_example(payload: bytes) -> dict:
    """Decode a serialized ``tf.train.Example`` into ``{name: list of values}``."""
    out = {}
    for _, features in _fields(payload):
        for _, entry in _fields(features):
            name, value = None, []
            for num, part in _fields(entry):
                if num == 1:
                    name = part.decode("utf-8")
                else:
                    for kind, body in _fields(part):
                        lists = list(_fields(body))
                        if kind == 1:
                            value = [v for _, v in lists]
                        elif kind == 2:
                            raw = b"".join(v for _, v in lists)
                            value = list(struct.unpack(f"<{len(raw) // 4}f", raw))
                        else:
                            raw = b"".join(v for _, v in lists)
                            pos, value = 0, []
                            while pos < len(raw):
                                v, pos = _read_varint(raw, pos)
                                value.append(v - (1 << 64) if v >= 1 << 63 else v)
            out[name] = value
    return out


def tfrecord_stats(spark, path: str):
    """``path, n_records, checksums_ok`` for every ``.tfrecord`` file under ``path``."""
    import pandas as pd

    from chemfold.sources.shipping import ship_package
    ship_package(spark)

    def count(batches):
        for pdf in batches:
            rows = []
            for p in pdf["path"]:
                fs, file = _fs_and_path(p)
                try:
                    with fs.open_input_stream(file) as stream:
                        rows.append((p, sum(1 for _ in _iter_framed(stream)), True))
                except ValueError:
                    rows.append((p, 0, False))
            yield pd.DataFrame(rows, columns=["path", "n_records", "checksums_ok"])

    # Only the paths are taken from this source, which would load each file whole.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.tfrecord").load(path).select("path"))
    return files.mapInPandas(count, "path string, n_records bigint, checksums_ok boolean")
