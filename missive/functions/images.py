"""Small per-image helpers run inside Arrow-batched Python tasks.

``probe_image`` checks that PNG or JPEG bytes decode (structure, checksums and, for PNG, the
compressed pixel stream) and reports their size. ``gaussian_blur_regions`` blurs rectangles of
a decoded BGR pixel buffer with NumPy.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels per PNG colour type: grey, RGB, palette (expanded to RGB), grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 interlace passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
         (0, 1, 1, 2)]


def _png_stream_size(width, height, bit_depth, color_type, interlace):
    samples = PNG_SAMPLES[color_type]

    def rows(w, h):
        return 0 if w == 0 or h == 0 else h * (1 + (w * samples * bit_depth + 7) // 8)

    if interlace == 0:
        return rows(width, height)
    total = 0
    for x0, y0, dx, dy in ADAM7:
        total += rows((width - x0 + dx - 1) // dx if width > x0 else 0,
                      (height - y0 + dy - 1) // dy if height > y0 else 0)
    return total


def _probe_png(data: bytes):
    pos, idat, header, ended = 8, [], None, False
    while pos + 12 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            return None
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            return None
        if header is None and kind != b"IHDR":
            return None
        if kind == b"IHDR":
            if length != 13:
                return None
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        return None
    width, height, bit_depth, color_type, _, _, interlace = header
    if width == 0 or height == 0 or color_type not in PNG_CHANNELS:
        return None
    try:
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            return None
    except zlib.error:
        return None
    if len(raw) < _png_stream_size(width, height, bit_depth, color_type, interlace):
        return None
    return height, width, PNG_CHANNELS[color_type]


_JPEG_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def _probe_jpeg(data: bytes):
    pos, size, scanned = 2, None, False
    while pos + 4 <= len(data):
        if data[pos] != 0xFF:
            return None
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        if pos + 2 + length > len(data):
            return None
        if marker in _JPEG_SOF and length >= 8:
            height, width, comps = struct.unpack(">HHB", data[pos + 5:pos + 10])
            size = (height, width, comps)
        if marker == 0xDA:
            scanned = True
            break
        pos += 2 + length
    if size is None or not scanned or not data.rstrip(b"\x00").endswith(b"\xff\xd9"):
        return None
    height, width, comps = size
    if height == 0 or width == 0 or comps not in (1, 3, 4):
        return None
    return height, width, comps


def probe_image(data) -> tuple | None:
    """(height, width, channels) when the bytes decode as PNG or JPEG, else None.

    The format is taken from the bytes, never from the file name.
    """
    if data is None:
        return None
    data = bytes(data)
    if data.startswith(PNG_SIGNATURE):
        return _probe_png(data)
    if data.startswith(b"\xff\xd8"):
        return _probe_jpeg(data)
    return None


def gaussian_kernel(size: int = 25, sigma: float = 7.0) -> np.ndarray:
    offsets = np.arange(size, dtype=np.float64) - (size - 1) / 2.0
    kernel = np.exp(-(offsets ** 2) / (2.0 * sigma * sigma))
    return kernel / kernel.sum()


def _blur_axis(block: np.ndarray, kernel: np.ndarray, axis: int) -> np.ndarray:
    half = len(kernel) // 2
    pad = [(0, 0)] * block.ndim
    pad[axis] = (half, half)
    padded = np.pad(block, pad, mode="reflect")
    windows = np.lib.stride_tricks.sliding_window_view(padded, len(kernel), axis=axis)
    return windows @ kernel


def blur_crop(crop: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Separable Gaussian blur of one crop on its own, mirroring without repeating the edge."""
    smoothed = _blur_axis(_blur_axis(crop.astype(np.float64), kernel, 1), kernel, 0)
    return np.clip(np.rint(smoothed), 0, 255).astype(np.uint8)


def gaussian_blur_regions(pixels: np.ndarray, rects, size: int = 25, sigma: float = 7.0) -> np.ndarray:
    """Blur each (x0, y0, x1, y1) rectangle in order; later rectangles see earlier results."""
    kernel = gaussian_kernel(size, sigma)
    out = pixels.copy()
    for x0, y0, x1, y1 in rects:
        if x1 <= x0 or y1 <= y0:
            continue
        out[y0:y1, x0:x1] = blur_crop(out[y0:y1, x0:x1], kernel)
    return out
