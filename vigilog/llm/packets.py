"""Compact serialization of integers and small tables, for shuffle rows that hold many keys."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_from_strings,
    ragged_from_lists,
)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so that unused high-order bytes take almost no space."""
    byte_planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    )
    return b"".join(blocks) + compressor.flush()


def unpack(packet: bytes) -> np.ndarray:
    """Decompress integers packed by :func:`pack_integers`."""
    byte_planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def unpack_all(packets: pa.ChunkedArray) -> np.ndarray:
    """Decompress a column of packets and concatenate their integers."""
    return _unpack_and_concat(packets.to_pylist())


def pack_table(table: pa.Table) -> list[bytes]:
    """Compress integer, binary and integer list columns, the latter two as lengths and data.

    An integer ``key`` column is delta-encoded, which gives small values if it is sorted ascending.
    """
    parts = []
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_binary(field.type):
            data, bounds = ragged_from_strings(column)
            parts += [pack_integers(np.diff(bounds)), zstandard.compress(data, 1)]
        elif pa.types.is_list(field.type):
            data, bounds = ragged_from_lists(column.combine_chunks())
            parts += [pack_integers(np.diff(bounds)), pack_integers(data)]
        else:
            values = column.to_numpy()
            parts.append(
                pack_integers(
                    np.diff(values, prepend=0) if field.name == "key" else values
                )
            )
    return parts


def unpack_tables(packets: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Decompress tables packed by :func:`pack_table` and concatenate them in order."""
    part_iters = [iter(parts) for parts in packets.to_pylist()]
    columns = []
    for field in schema:
        first_parts = map(next, part_iters)
        if pa.types.is_binary(field.type):
            bounds = lengths_to_bounds(_unpack_and_concat(first_parts))
            data = b"".join(map(zstandard.decompress, map(next, part_iters)))
            columns.append(
                RaggedArray(np.frombuffer(data, np.uint8), bounds).to_binary()
            )
        elif pa.types.is_list(field.type):
            bounds = lengths_to_bounds(_unpack_and_concat(first_parts))
            columns.append(
                RaggedArray(
                    _unpack_and_concat(map(next, part_iters)), bounds
                ).to_lists()
            )
        elif field.name == "key":
            columns.append(
                pa.chunked_array(
                    [np.cumsum(unpack(part)) for part in first_parts], pa.int64()
                )
            )
        else:
            columns.append(_unpack_and_concat(first_parts))
    return pa.table(columns, schema=schema)


def _unpack_and_concat(packets: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack, packets)])
