"""Pack many small integer records into one binary row, far smaller than one row per record.

Records are the columns of a ``uint64`` matrix whose values are mostly small. A **packet** holds
records of one ``kind`` for Spark to shuffle to one ``bucket``.
"""

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from carekin.llm.kernels.arrays import find_run_bounds

SCHEMA = "bucket INT, kind INT, packet BINARY"
# Smaller values fit in two bytes. The rest are replaced by this marker and stored separately.
OVERFLOW_MARKER = 0xFFFF
_MIN_BATCH_SIZE = 1 << 18


def narrow_to_uint16(values):
    narrowed = np.minimum(values, OVERFLOW_MARKER).astype(np.uint16)
    return narrowed, values[np.flatnonzero(narrowed == OVERFLOW_MARKER)]


def widened(narrowed, overflow):
    values = narrowed.astype(np.uint64)
    values[np.flatnonzero(narrowed == OVERFLOW_MARKER)] = overflow
    return values


def pack(records):
    """Serialise records, XOR-delta encoding each record's first field against the previous one."""
    values = records.flatten()
    values[1 : records.shape[1]] ^= records[0, :-1]
    narrowed, overflow = narrow_to_uint16(values)
    byte_planes = pa.compress(
        np.uint8([narrowed & 255, narrowed >> 8]), "zstd", asbytes=True
    )
    return (
        np.uint64([*records.shape, len(overflow)]).tobytes()
        + overflow.tobytes()
        + byte_planes
    )


def unpack(packet):
    num_fields, num_records, num_overflow = np.frombuffer(packet, np.uint64, 3).tolist()
    header = np.frombuffer(packet, np.uint64, 3 + num_overflow)
    byte_planes = pa.decompress(
        packet[header.nbytes :], 2 * num_fields * num_records, "zstd"
    )
    low, high = np.frombuffer(byte_planes, np.uint8).reshape(
        2, num_fields * num_records
    )
    records = widened(high.astype(np.uint16) << 8 | low, header[3:]).reshape(
        num_fields, num_records
    )
    records[0] = np.bitwise_xor.accumulate(records[0])
    return records


def to_packet_row(bucket, kind, records):
    return _to_record_batch([bucket], kind, [pack(records)])


def partition_into_packets(buckets, kind, records):
    """Partition records by bucket and yield a ``SCHEMA`` batch with one packet per bucket."""
    if len(buckets):
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        bounds = find_run_bounds(buckets[order])
        packets = [
            pack(records.take(order[start:end], 1)) for start, end in pairwise(bounds)
        ]
        yield _to_record_batch(buckets[order[bounds[:-1]]], kind, packets)


def unpack_batches(batches):
    """Yield ``(bucket, kind, records)`` for each row."""
    for batch in batches:
        for bucket, kind, packet in zip(
            batch["bucket"], batch["kind"], batch["packet"]
        ):
            yield bucket.as_py(), kind.as_py(), unpack(packet.as_buffer())


def group_by_bucket(batches):
    """Yield each bucket with its ``(kind, records)`` chunks. Input is sorted by bucket and kind."""

    def iter_chunks(rows):
        for kind, group in groupby(rows, itemgetter(1)):
            for records in coalesce_parts(map(itemgetter(2), group)):
                yield kind, records

    for bucket, rows in groupby(unpack_batches(batches), itemgetter(0)):
        yield bucket, iter_chunks(rows)


def coalesce_parts(parts):
    """Concatenate consecutive parts until they reach ``_MIN_BATCH_SIZE``, never splitting one."""
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        if (count := count + part.shape[-1]) >= _MIN_BATCH_SIZE:
            chunk, buffer, count = np.hstack(buffer), [], 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _to_record_batch(buckets, kind, packets):
    columns = np.int32(buckets), np.full(len(packets), kind, np.int32), packets
    return pa.record_batch([*columns], ["bucket", "kind", "packet"])
