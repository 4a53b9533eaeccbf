"""A compact binary format for token ids, with random access to any document.

The ids of all documents, in ascending ``doc_id`` order, form one stream. Each task writes a range of it as a shard.
A shard is split into chunks of a fixed number of ids. A chunk is transposed into byte or bit planes, and each plane is
compressed separately with zstandard: the high planes are almost constant and compress to nearly nothing.

    FOLDER/shards/NAME.planes   the frames of each chunk, lowest plane first;
                                the chunk index: the size of every frame, as uint32;
                                the number of ids (uint64), ids per chunk, bits per plane (uint32 each), b"PLN1"
    FOLDER/index/               Parquet: doc_id, start, n_tokens, shard, offset

All numbers are little-endian. ``start`` counts the ids before a document in the stream and ``offset`` in its shard.
Each task attempt writes to a unique file name, and the index, which is written last, lists only successful attempts.
A lost executor therefore leaves at most an orphaned file. Tasks access the folder through PyArrow file systems.
Empty input produces an empty index and no shards. Each task must fit at least one whole document's ids in memory.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.llm.corpus import quoted_columns
from docketmill.llm.execution import map_batches
from docketmill.runtime import get_default_parallelism, materialize

_MAGIC = b"PLN1"
_TRAILER_FORMAT = "<QII4s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_ID_BYTES = 4
_IDS_PER_READ_TASK = 1 << 24
_BYTES_PER_READ_BATCH = 1 << 22


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings: ids per chunk, bits per plane (8 or 1), and the zstandard compression level."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or not 0 < self.chunk_ids <= 1 << 28:
            raise ValueError(
                "A plane has 1 or 8 bits, and a chunk from 1 to 2**28 ids."
            )


def to_planes(packed: bytes, plane_bits: int) -> list[bytes]:
    byte_planes = np.ascontiguousarray(
        np.frombuffer(packed, np.uint8).reshape(-1, _ID_BYTES).T
    )
    if plane_bits == 8:
        return [plane.tobytes() for plane in byte_planes]
    return [
        np.packbits(plane & (1 << bit)).tobytes()
        for plane in byte_planes
        for bit in range(8)
    ]


def from_planes(planes: list[bytes], count: int) -> bytes:
    ids = np.zeros(count, "<u4")
    plane_bits = 8 * _ID_BYTES // len(planes)
    for i, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        ids |= (
            values if plane_bits == 8 else np.unpackbits(values, count=count)
        ).astype("<u4") << i * plane_bits
    return ids.tobytes()


class ShardWriter:
    """Streams packed ids to an open file, buffering less than one chunk between appends."""

    def __init__(self, file, layout: ShardLayout) -> None:
        self.count = 0
        self._file = file
        self._layout = layout
        self._waiting, self._frame_sizes = bytearray(), []
        self._compress = zstandard.ZstdCompressor(
            layout.level, write_checksum=True
        ).compress

    def _write_chunk(self) -> None:
        chunk_bytes = self._layout.chunk_ids * _ID_BYTES
        for plane in to_planes(self._waiting[:chunk_bytes], self._layout.plane_bits):
            self._frame_sizes.append(self._file.write(self._compress(plane)))
        del self._waiting[:chunk_bytes]

    def append(self, packed: bytes) -> int:
        """Append a document's ids and return its offset in the shard."""
        if len(packed) % _ID_BYTES:
            raise ValueError(
                f"{len(packed)} bytes are not a whole number of 32-bit ids."
            )
        offset, self.count = self.count, self.count + len(packed) // _ID_BYTES
        self._waiting += packed
        while len(self._waiting) >= self._layout.chunk_ids * _ID_BYTES:
            self._write_chunk()
        return offset

    def finish(self) -> None:
        if self._waiting:
            self._write_chunk()
        self._file.write(np.array(self._frame_sizes, "<u4").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT,
                self.count,
                self._layout.chunk_ids,
                self._layout.plane_bits,
                _MAGIC,
            )
        )


class ShardReader:
    """Reads any range of a shard's ids, fetching only the chunks that overlap the range."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        self.count, self._chunk_ids, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._planes = 8 * _ID_BYTES // plane_bits
        index_bytes = 4 * self._planes * -(-self.count // self._chunk_ids)
        frame_sizes = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), "<u4"
        )
        self._frame_bounds = np.append(0, np.cumsum(frame_sizes, dtype=np.int64))
        self._decompress, self._chunk = (
            zstandard.ZstdDecompressor().decompress,
            lru_cache(1)(self._read_chunk),
        )

    def _read_chunk(self, chunk_idx: int) -> bytes:
        bounds = self._frame_bounds[
            chunk_idx * self._planes : (chunk_idx + 1) * self._planes + 1
        ]
        frames, bounds = (
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]),
            bounds - bounds[0],
        )
        planes = [
            self._decompress(frames[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        return from_planes(
            planes, min(self._chunk_ids, self.count - chunk_idx * self._chunk_ids)
        )

    def read(self, offset: int, count: int) -> bytes:
        if offset < 0 or offset + count > self.count:
            raise IndexError(
                f"The shard has {self.count} ids, so not {count} from {offset} on."
            )
        parts = []
        while count > 0:
            chunk_idx, chunk_offset = divmod(offset, self._chunk_ids)
            num_ids = min(count, self._chunk_ids - chunk_offset)
            parts.append(
                self._chunk(chunk_idx)[
                    chunk_offset * _ID_BYTES : (chunk_offset + num_ids) * _ID_BYTES
                ]
            )
            offset, count = offset + num_ids, count - num_ids
        return b"".join(parts)


def _packed(ids: pa.Array) -> list[bytes]:
    if pa.types.is_list(ids.type):
        id_lists = (
            row.values.drop_null().cast(pa.uint32()) if row.is_valid else []
            for row in ids
        )
        return [np.asarray(id_list, "<u4").tobytes() for id_list in id_lists]
    return [packed or b"" for packed in ids.to_pylist()]


def write_token_files(
    docs: DataFrame,
    ids: Column,
    folder: str,
    eos_id: int | None = None,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Write the ``ids`` of each row of ``docs``, followed by ``eos_id`` if given. Fails if the index already exists.

    ``ids`` is an array of integers, or binary with little-endian unsigned 32-bit integers. It is evaluated after the
    rows are sorted, so the tokenizer runs once and the shuffle moves text, which is smaller. Null ids are dropped,
    and an id that exceeds 32 bits raises an error. Rows with a null ``doc_id`` sort last; rows with a duplicate
    ``doc_id`` are all written, in an order that depends only on their content.
    """
    spark = docs.sparkSession
    eos_bytes = b"" if eos_id is None else struct.pack("<I", eos_id)
    if filesystem.count_glob_matches(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files.")
    filesystem.make_directory(spark, f"{folder}/shards")
    shards_uri = filesystem.to_arrow_uri(spark, f"{folder}/shards")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
            writer = ShardWriter(file, layout)
            for batch in batches:
                offsets = np.array(
                    [
                        writer.append(packed + eos_bytes)
                        for packed in _packed(batch["ids"])
                    ],
                    np.int64,
                )
                columns = {
                    "n_tokens": np.diff(offsets, append=writer.count),
                    "shard": pa.repeat(name, len(batch)),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **columns, "offset": offsets}
                )
            writer.finish()

    order = [
        F.asc_nulls_last("doc_id"),
        F.xxhash64(*(column.cast("string") for column in quoted_columns(docs))),
    ]
    sorted_docs = (
        docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", ids.alias("ids"))
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, shard string, offset long"
    index = materialize(map_batches(sorted_docs, write_shard, schema))
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards = shards.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"),
    )
    start = (F.col("before") + F.col("offset")).alias("start")
    index.join(shards, "shard").select(
        "doc_id", start, "n_tokens", "shard", "offset"
    ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, id_bytes)`` per document, optionally filtering the index by ``predicate``."""
    index = spark.read.parquet(f"{folder}/index").filter(
        F.lit(True) if predicate is None else predicate
    )
    shards_uri = filesystem.to_arrow_uri(spark, f"{folder}/shards")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for name, shard_batches in groupby(
            _batch_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            with fs.open_input_file(f"{root}/{name}") as file:
                read = ShardReader(file).read
                for batch in shard_batches:
                    ids = pa.array(
                        map(
                            read,
                            batch["offset"].to_pylist(),
                            batch["n_tokens"].to_pylist(),
                        ),
                        pa.binary(),
                    )
                    yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                        "id_bytes", ids
                    )

    # The index is tiny compared with the token data, so Spark would create too few partitions by default.
    num_tasks = max(
        get_default_parallelism(spark),
        (index.agg(F.sum("n_tokens")).first()[0] or 0) // _IDS_PER_READ_TASK,
    )
    sorted_index = index.repartitionByRange(num_tasks, "start").sortWithinPartitions(
        "shard", "offset"
    )
    id_type = index.schema["doc_id"].dataType.simpleString()
    return map_batches(
        sorted_index,
        read_documents,
        f"doc_id {id_type}, start long, n_tokens long, id_bytes binary",
    )


def _batch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split index rows into batches that each reference a single shard and a few megabytes of ids."""
    for batch in batches:
        size_buckets = (
            np.cumsum(batch["n_tokens"].to_numpy()) * _ID_BYTES // _BYTES_PER_READ_BATCH
        )
        start = 0
        for _, group in groupby(zip(batch["shard"].to_pylist(), size_buckets.tolist())):
            shard_batch = batch.slice(start, len(list(group)))
            start += len(shard_batch)
            yield shard_batch
