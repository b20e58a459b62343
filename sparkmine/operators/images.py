"""Per-image pixel operations used inside Arrow batches.

Images are row-major with the top row first: for index i of a w x h image,
column c = i mod w and row r = floor(i / w). These helpers work on one
image's numpy array; Spark distributes the images (``mapInPandas``).
"""

from __future__ import annotations

import functools
import math

import numpy as np


@functools.lru_cache(maxsize=512)
def lanczos_weights(in_size: int, out_size: int, a: int = 3) -> np.ndarray:
    """out x in resampling matrix of an anti-aliased Lanczos filter (support widened when shrinking); kept for the next image."""
    scale = in_size / out_size
    support = a * max(scale, 1.0)
    filt_scale = max(scale, 1.0)
    w = np.zeros((out_size, in_size))
    for o in range(out_size):
        centre = (o + 0.5) * scale
        lo = max(int(math.floor(centre - support)), 0)
        hi = min(int(math.ceil(centre + support)), in_size)
        idx = np.arange(lo, hi)
        t = (idx + 0.5 - centre) / filt_scale
        k = np.sinc(t) * np.sinc(t / a)
        k[np.abs(t) >= a] = 0.0
        total = k.sum()
        w[o, lo:hi] = k / total if total != 0 else 0.0
    w.flags.writeable = False
    return w


def resize_lanczos(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Separable Lanczos-3 resize of a 2-D array, rounded and clipped to 0..255."""
    wy = lanczos_weights(img.shape[0], out_h)
    wx = lanczos_weights(img.shape[1], out_w)
    out = wy @ img.astype(float) @ wx.T
    return np.clip(np.rint(out), 0, 255).astype(np.int64)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with pixel-centre alignment (no rounding)."""
    h, w = img.shape

    def axis(n_in, n_out):
        pos = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    y0, y1, fy = axis(h, out_h)
    x0, x1, fx = axis(w, out_w)
    a = img.astype(float)
    top = a[y0][:, x0] * (1 - fx) + a[y0][:, x1] * fx
    bot = a[y1][:, x0] * (1 - fx) + a[y1][:, x1] * fx
    return top * (1 - fy)[:, None] + bot * fy[:, None]


def local_binary_histogram(img: np.ndarray) -> np.ndarray:
    """256-bin histogram of 8-neighbour, radius-1 codes over interior cells.

    Neighbour k = 0..7 runs clockwise from the top-left; bit k is set when the
    neighbour is at least the centre value.
    """
    c = img[1:-1, 1:-1]
    h, w = img.shape
    offsets = [(-1, -1), (-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1)]
    code = np.zeros_like(c, dtype=np.int64)
    for k, (dr, dc) in enumerate(offsets):
        nb = img[1 + dr:h - 1 + dr, 1 + dc:w - 1 + dc]
        code |= (nb >= c).astype(np.int64) << k
    return np.bincount(code.ravel(), minlength=256)


def ink_box(img: np.ndarray, threshold: float = 0) -> tuple[int, int, int, int] | None:
    """1-based (min_col, max_col, min_row, max_row) of cells >= threshold that are non-zero, or None."""
    mask = (img != 0) & (img >= threshold)
    if not mask.any():
        return None
    rows = np.where(mask.any(axis=1))[0]
    cols = np.where(mask.any(axis=0))[0]
    return int(cols[0]) + 1, int(cols[-1]) + 1, int(rows[0]) + 1, int(rows[-1]) + 1


def round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def shift(img: np.ndarray, dr: int, dc: int) -> np.ndarray:
    """Move content by (dr, dc); cells moved out are lost, new cells are 0."""
    out = np.zeros_like(img)
    h, w = img.shape
    src_r = slice(max(0, -dr), min(h, h - dr))
    dst_r = slice(max(0, dr), min(h, h + dr))
    src_c = slice(max(0, -dc), min(w, w - dc))
    dst_c = slice(max(0, dc), min(w, w + dc))
    out[dst_r, dst_c] = img[src_r, src_c]
    return out


def patch_origins(length: int, tile: int, stride: int) -> list[int]:
    """0, stride, 2 stride, ... while the tile fits, plus a last origin at length - tile."""
    if length < tile:
        return []
    xs = list(range(0, length - tile + 1, stride))
    if xs[-1] != length - tile:
        xs.append(length - tile)
    return xs


def rotate_about_centre(img: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate an image about its centre (bilinear sampling, zero outside)."""
    if degrees == 0:
        return img.astype(float)
    h, w = img.shape
    t = math.radians(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w].astype(float)
    sx = math.cos(t) * (xx - cx) + math.sin(t) * (yy - cy) + cx
    sy = -math.sin(t) * (xx - cx) + math.cos(t) * (yy - cy) + cy
    x0 = np.floor(sx).astype(int)
    y0 = np.floor(sy).astype(int)
    fx, fy = sx - x0, sy - y0
    a = img.astype(float)

    def at(y, x):
        ok = (y >= 0) & (y < h) & (x >= 0) & (x < w)
        return np.where(ok, a[np.clip(y, 0, h - 1), np.clip(x, 0, w - 1)], 0.0)

    return (at(y0, x0) * (1 - fx) * (1 - fy) + at(y0, x0 + 1) * fx * (1 - fy)
            + at(y0 + 1, x0) * (1 - fx) * fy + at(y0 + 1, x0 + 1) * fx * fy)


def patch_stride(width: int, height: int, tile: int, stride: int | None = None) -> int:
    """Stride of a patch grid: floor(tile / 2) by default, capped at short side - tile, at least 1."""
    s = tile // 2 if stride is None else stride
    return max(1, min(s, min(width, height) - tile))


def rotated_crop(img: np.ndarray, x: int, y: int, size: int, degrees: float) -> np.ndarray:
    """The size x size square at (x, y) turned by ``degrees`` about its centre, sampled from the whole image.

    Sampling the whole image (bilinear, zero outside) keeps real pixels in the
    corners that a turned square sweeps in, instead of the blanks a rotation of
    the cut square alone would leave.
    """
    if degrees == 0:
        return img[y:y + size, x:x + size].astype(float)
    h, w = img.shape
    t = math.radians(degrees)
    cy, cx = y + (size - 1) / 2.0, x + (size - 1) / 2.0
    yy, xx = np.mgrid[y:y + size, x:x + size].astype(float)
    sx = math.cos(t) * (xx - cx) + math.sin(t) * (yy - cy) + cx
    sy = -math.sin(t) * (xx - cx) + math.cos(t) * (yy - cy) + cy
    x0 = np.floor(sx).astype(int)
    y0 = np.floor(sy).astype(int)
    fx, fy = sx - x0, sy - y0
    a = img.astype(float)

    def at(r, c):
        ok = (r >= 0) & (r < h) & (c >= 0) & (c < w)
        return np.where(ok, a[np.clip(r, 0, h - 1), np.clip(c, 0, w - 1)], 0.0)

    return (at(y0, x0) * (1 - fx) * (1 - fy) + at(y0, x0 + 1) * fx * (1 - fy)
            + at(y0 + 1, x0) * (1 - fx) * fy + at(y0 + 1, x0 + 1) * fx * fy)
