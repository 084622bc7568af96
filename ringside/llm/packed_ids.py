"""Patched frame-of-reference blocks of token ids.

A block holds 256 ids. Its smallest id is subtracted, the rest is packed with
the bit width that a chosen percentile of the block needs, and ids that need
more bits are kept whole in an exception list. The byte at which every block
starts is stored beside the payload, so one block can be read by itself.

Layout of a block, little-endian: smallest id (4 bytes), width (1), number of
exceptions (2), one unused byte, packed ids (32 bytes for each bit of width),
exception places (1 byte each), exception ids (4 bytes each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("odd", "<u2"), ("unused", "u1")])


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 256 values below 2**width into rows of 4 * width 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64 if width else 0):
        at, shift = divmod(i * width, 64)
        words[at] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[at + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), 4 * width)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    if not width:
        return np.zeros((len(words), BLOCK), np.uint32)
    packed = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes, mask = np.empty((64, packed.shape[1]), np.uint32), np.uint64((1 << width) - 1)
    for i in range(64):
        at, shift = divmod(i * width, 64)
        value = packed[at] >> np.uint64(shift)
        if shift + width > 64:
            value = value | packed[at + 1] << np.uint64(64 - shift)
        lanes[i] = value & mask
    return np.ascontiguousarray(lanes.T).reshape(-1, BLOCK)


def pack(ids: np.ndarray, percentile: float = 0.9) -> tuple[bytes, np.ndarray]:
    """Payload and start of each block, for any number of ids below 2**32."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return b"", np.zeros(0, np.int32)
    rows = np.full(n * BLOCK, ids[-1], np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(n, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    usual = np.partition(rest, int(percentile * (BLOCK - 1)), axis=1)[:, int(percentile * (BLOCK - 1))]
    width = np.frexp(usual.astype(np.float64))[1].astype(np.int64)  # bits of the percentile
    odd = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    count = odd.sum(axis=1)
    sizes = HEADER.itemsize + 32 * width + 5 * count
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    head = np.zeros(n, HEADER)
    head["least"], head["width"], head["odd"] = least, width, count
    bodies: list[bytes] = [b""] * n
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        packed = pack_bits(np.where(odd[own], 0, rest[own]), int(w))
        for i, row in zip(own, packed, strict=True):
            bodies[i] = row.tobytes()
    where, ends = np.nonzero(odd)[1].astype(np.uint8), np.cumsum(count)
    whole = rows[odd].astype("<u4")
    payload = b"".join(
        part
        for i in range(n)
        for part in (head[i].tobytes(), bodies[i], where[ends[i] - count[i]: ends[i]].tobytes(),
                     whole[ends[i] - count[i]: ends[i]].tobytes())
    )
    return payload, starts.astype(np.int32)


def unpack(payload: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """All ids of a payload made by ``pack``."""
    n = len(starts)
    if not n:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(payload, np.uint8)
    head = data[np.asarray(starts)[:, None] + np.arange(HEADER.itemsize)].reshape(-1).view(HEADER)
    rows = np.empty((n, BLOCK), np.uint32)
    body = np.asarray(starts, np.int64) + HEADER.itemsize
    for w in np.unique(head["width"]):
        own, w = np.flatnonzero(head["width"] == w), int(w)
        packed = data[body[own][:, None] + np.arange(32 * w)].reshape(-1).view("<u8")
        rows[own] = unpack_bits(packed.reshape(len(own), 4 * w), w) + head["least"][own][:, None]
    for i in np.flatnonzero(head["odd"]):
        at, k = body[i] + 32 * int(head["width"][i]), int(head["odd"][i])
        rows[i, data[at: at + k]] = np.frombuffer(payload, "<u4", k, at + k)
    return rows.reshape(-1)[:n_ids]
