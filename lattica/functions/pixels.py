"""Per-image NumPy kernels used inside Spark tasks (one image row at a time).

Each function takes and returns NumPy arrays; the DataFrame operators in
:mod:`lattica.operators.image` call them from Arrow-batched map functions, so a whole image is
handled where its row already lies and never crosses a shuffle.
"""

from __future__ import annotations

import numpy as np

# Luminance weights of the gray conversion, applied to red, green and blue.
GRAY_WEIGHTS = (0.299, 0.587, 0.114)
# Tap order of the filter sum: centre, W, E, N, NW, NE, S, SW, SE as (dy, dx) offsets.
FILTER_SUM_ORDER = ((0, 0), (0, -1), (0, 1), (-1, 0), (-1, -1), (-1, 1), (1, 0), (1, -1), (1, 1))
# Row-major tap order of the truncating filter: NW, N, NE, W, C, E, SW, S, SE.
ROW_MAJOR_ORDER = tuple((dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
BAND_ROWS = 256  # rows of an image filtered at once


def planes(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Interleaved samples as a ``(height, width, channels)`` uint8 array."""
    return np.frombuffer(data, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)


def bgr_to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Reorder B, G, R(, A) samples to R, G, B, dropping alpha; one channel is unchanged."""
    if pixels.shape[2] == 1:
        return pixels
    return np.ascontiguousarray(pixels[:, :, 2::-1])


def gray_truncating(rgb: np.ndarray) -> np.ndarray:
    """``floor((0.299 r + 0.587 g) + 0.114 b)`` in double precision, left to right."""
    if rgb.shape[2] == 1:
        return rgb[:, :, 0].copy()
    r = rgb[:, :, 0].astype(np.float64)
    g = rgb[:, :, 1].astype(np.float64)
    b = rgb[:, :, 2].astype(np.float64)
    wr, wg, wb = GRAY_WEIGHTS
    return np.floor((wr * r + wg * g) + wb * b).astype(np.uint8)


def gray_rounded(rgb: np.ndarray) -> np.ndarray:
    """The same weights in float32, each product and sum rounded to float32, then rounded
    to the nearest integer with ties to even."""
    wr, wg, wb = (np.float32(w) for w in GRAY_WEIGHTS)
    r = rgb[:, :, 0].astype(np.float32)
    g = rgb[:, :, 1].astype(np.float32)
    b = rgb[:, :, 2].astype(np.float32)
    s = (wr * r + wg * g) + wb * b
    return np.rint(s).astype(np.int32)


def clamp(raw: np.ndarray) -> np.ndarray:
    """255 above 255, 0 below 0, otherwise truncated toward zero."""
    return np.where(raw > 255, 255, np.where(raw < 0, 0, np.trunc(raw))).astype(np.int32)


def filter_sum(plane: np.ndarray, weights, padded: bool = False) -> np.ndarray:
    """Float32 3x3 weighted sums, taps added centre, W, E, N, NW, NE, S, SW, SE.

    ``weights`` are nine values row-major (NW, N, NE, W, C, E, SW, S, SE), not flipped.
    Without ``padded`` the result covers interior pixels only, shape ``(h-2, w-2)``; with
    it, every pixel, reading outside neighbours as 0.
    """
    w = np.asarray(weights, dtype=np.float32).reshape(3, 3)
    p = plane.astype(np.float32)
    if padded:
        p = np.pad(p, 1)
    h, wd = p.shape
    acc = None
    for dy, dx in FILTER_SUM_ORDER:
        tap = p[1 + dy : h - 1 + dy, 1 + dx : wd - 1 + dx] * w[dy + 1, dx + 1]
        acc = tap if acc is None else acc + tap
    return acc


def with_black_border(inner: np.ndarray, height: int, width: int) -> np.ndarray:
    """Place interior results in a ``height x width`` image whose border is 0."""
    out = np.zeros((height, width), dtype=np.int32)
    if height >= 3 and width >= 3:
        out[1:-1, 1:-1] = inner
    return out


def in_bands(plane: np.ndarray, interior) -> np.ndarray:
    """Byte values of one plane whose inner pixels ``interior(plane)`` gives, with a black border.

    The plane is cut into bands that share their edge rows, so the float sums of a large image
    never exist all at once."""
    h, w = plane.shape
    out = np.zeros((h, w), dtype=np.uint8)
    if w >= 3:
        for top in range(1, h - 1, BAND_ROWS):
            end = min(top + BAND_ROWS, h - 1)
            out[top:end, 1:-1] = interior(plane[top - 1 : end + 1])
    return out


def filter_plane(plane: np.ndarray, weights) -> np.ndarray:
    """Clamped float32 3x3 filter of one plane with a black border."""
    return in_bands(plane, lambda band: clamp(filter_sum(band, weights)))


def filter_plane_padded(plane: np.ndarray, weights) -> np.ndarray:
    """Clamped float32 3x3 filter of every pixel, outside neighbours read as 0."""
    return clamp(filter_sum(plane, weights, padded=True))


def filter_plane_truncating(plane: np.ndarray, weight: float = 1.0 / 9.0) -> np.ndarray:
    """Uniform-weight filter whose double running sum is truncated after every tap, taps
    in row-major order, then clamped; black border."""
    h, w = plane.shape
    if h < 3 or w < 3:
        return np.zeros((h, w), dtype=np.int32)
    p = plane.astype(np.float64)
    acc = np.zeros((h - 2, w - 2), dtype=np.float64)
    for dy, dx in ROW_MAJOR_ORDER:
        acc = np.trunc(acc + p[1 + dy : h - 1 + dy, 1 + dx : w - 1 + dx] * weight)
    return with_black_border(clamp(acc), h, w)


def filter_image(pixels: np.ndarray, weights) -> np.ndarray:
    """:func:`filter_plane` on every channel of a ``(h, w, c)`` image, as uint8."""
    return np.stack([filter_plane(pixels[:, :, c], weights) for c in range(pixels.shape[2])], axis=2)


def edge_plane(plane: np.ndarray, across, down) -> np.ndarray:
    """``sqrt(gx^2 + gy^2)``, clamped, where gx and gy are the unclamped filter sums of one plane
    for two kernels; black border."""

    def slopes(band: np.ndarray) -> np.ndarray:
        gx, gy = (filter_sum(band, weights).astype(np.float64) for weights in (across, down))
        return clamp(np.sqrt(gx * gx + gy * gy))

    return in_bands(plane, slopes)
