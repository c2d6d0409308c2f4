"""Simple-8b coding of token ids with numpy: as many ids per 64-bit word as their widths allow.

The upper 4 bits of a word select how many ids it holds and how wide each is.
Every FRAME ids start a new word, and the words before each frame are counted,
so all frames are packed and unpacked at once. Values of 61 bits or more are
escaped: the frame holds 0, and position and value stand in a list beside it.
"""

from __future__ import annotations

import numpy as np

FRAME = 4096
#: By selector: ids in a word and bits for each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, words before each frame, positions of escaped values) of unsigned 64-bit values."""
    escaped = np.flatnonzero(values >> np.uint64(60))
    frames = -(-len(values) // FRAME)
    grid = np.zeros(frames * FRAME, np.uint64)
    grid[:len(values)] = values
    grid[escaped] = 0
    # Bits of each value, and the most bits among the next 1, 2, ... values of its frame.
    bits = np.zeros((frames, FRAME + 60), np.uint8)
    bits[:, :FRAME] = np.ceil(np.log2(grid.astype(np.float64) + 1)).astype(np.uint8).reshape(frames, FRAME)
    exact = grid >> np.minimum(bits[:, :FRAME].ravel(), 63).astype(np.uint64)
    bits[:, :FRAME] += (exact > 0).reshape(frames, FRAME)
    best = np.full((frames, FRAME), len(COUNTS) - 1, np.int8)
    widest = bits[:, :FRAME].copy()
    selector = {int(n): k for k, n in enumerate(COUNTS)}
    for n in range(2, 61):
        np.maximum(widest, bits[:, n - 1:n - 1 + FRAME], out=widest)
        if n in selector:
            best[widest <= WIDTHS[selector[n]]] = selector[n]
    best = best.ravel()
    # One word of every frame at each step.
    place, frame, at, of = np.zeros(frames, np.int64), np.arange(frames), [], []
    while len(frame):
        at.append(frame * FRAME + place[frame])
        of.append(frame)
        place[frame] += COUNTS[best[at[-1]]]
        frame = frame[place[frame] < np.minimum(FRAME, len(values) - frame * FRAME)]
    if not at:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), escaped
    at, of = np.concatenate(at), np.concatenate(of)
    at.sort()
    chosen = best[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    stop = (at // FRAME + 1) * FRAME
    for k, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        rows = np.flatnonzero(chosen == k)
        for j in range(count):
            inside = rows[at[rows] + j < stop[rows]] if j else rows
            words[inside] |= grid[at[inside] + j] << np.uint64(j * width)
    return words, np.searchsorted(at, np.arange(frames) * FRAME), escaped


def unpack(words: np.ndarray, before: np.ndarray, size: int) -> np.ndarray:
    """The `size` values that `pack` took, escaped ones as 0."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    starts = ends - COUNTS[chosen]
    frame = np.repeat(np.arange(len(before)), np.diff(np.append(before, len(words))))
    starts += frame * FRAME - starts[before][frame] if len(before) else 0
    values = np.zeros(len(before) * FRAME + 60, np.uint64)
    stop = (frame + 1) * FRAME
    for k, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        rows = np.flatnonzero(chosen == k)
        for j in range(count):
            inside = rows[starts[rows] + j < stop[rows]] if j else rows
            values[starts[inside] + j] = (words[inside] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    return values[:size]
