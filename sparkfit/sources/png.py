"""PNG reading and writing for one image at a time, used inside Arrow batch functions.

Only the standard library's zlib and NumPy are used.  Reading checks that the bytes are
one complete PNG (signature, chunk lengths and CRCs, IHDR first, IEND last with nothing
after it, and exactly the expected amount of image data); anything else is unreadable.
Non-interlaced images of every colour type and bit depth are decoded.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class NotAnImage(ValueError):
    pass


def _chunks(data: bytes):
    if len(data) < 8 or data[:8] != PNG_SIGNATURE:
        raise NotAnImage("no PNG signature")
    pos = 8
    while True:
        if pos + 12 > len(data):
            raise NotAnImage("truncated chunk")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            raise NotAnImage("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise NotAnImage("bad CRC")
        yield ctype, body
        pos = end
        if ctype == b"IEND":
            if pos != len(data):
                raise NotAnImage("data after IEND")
            return


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters, row by row or along diagonals.

    Filters 3 and 4 need the pixels to the left, above and above left.  Those lie on the two
    diagonals before a pixel's own, so all pixels of one diagonal are computed at once.
    """
    buf = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds, width = buf[:, 0], stride // bpp
    if kinds.max(initial=0) > 4:
        raise NotAnImage("unknown filter")
    if kinds.max(initial=0) < 3:
        out = np.zeros((height + 1, stride), np.uint8)
        for r, kind in enumerate(kinds):
            line = buf[r, 1:]
            if kind == 1:
                line = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(-1)
            out[r + 1] = line + out[r] if kind == 2 else line
        return out[1:]
    lines = buf[:, 1:].reshape(height, width, bpp).astype(np.int16)
    # done[t + 2, r + 1] is the pixel of row r on diagonal t = r + column; the borders stay 0.
    done = np.zeros((height + width + 1, height + 1, bpp), np.int16)
    for t in range(height + width - 1):
        rows = np.arange(max(0, t - width + 1), min(height, t + 1))
        first, last = rows[0], rows[-1] + 1
        left, up, corner = done[t + 1, first + 1 : last + 1], done[t + 1, first:last], done[t, first:last]
        guess = left + up - corner
        off_left, off_up, off_corner = abs(guess - left), abs(guess - up), abs(guess - corner)
        nearest = np.where((off_left <= off_up) & (off_left <= off_corner), left, np.where(off_up <= off_corner, up, corner))
        kind = kinds[first:last, None]
        added = np.choose(kind, (0, left, up, (left + up) >> 1, nearest))
        done[t + 2, first + 1 : last + 1] = (lines[rows, t - rows] + added) & 255
    r, c = np.ogrid[:height, :width]
    return done[r + c + 2, r + 1].astype(np.uint8).reshape(height, stride)


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of a PNG as an (height, width, 3) uint8 array in blue, green, red order.

    Grey is repeated to three channels, alpha is dropped, 16-bit samples keep their
    high byte and low bit depths are scaled to 0-255.  Raises NotAnImage otherwise.
    """
    header, palette, parts = None, None, []
    for ctype, body in _chunks(data):
        if header is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise NotAnImage("IHDR must come first")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            parts.append(body)
    width, height, depth, colour, _, _, interlace = header
    if colour not in CHANNELS or width == 0 or height == 0 or interlace != 0:
        raise NotAnImage("unsupported header")
    ch = CHANNELS[colour]
    bits = ch * depth
    stride = (width * bits + 7) // 8
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(parts)) + inflater.flush()
    except zlib.error as exc:
        raise NotAnImage("bad image data") from exc
    if not inflater.eof or len(raw) != height * (stride + 1):
        raise NotAnImage("image data size")
    rows = _unfilter(raw, height, stride, max(1, bits // 8))
    if depth == 16:
        samples = rows.reshape(height, width * ch, 2)[:, :, 0]
    elif depth == 8:
        samples = rows
    else:
        samples = np.unpackbits(rows, axis=1).reshape(height, -1, depth)[:, : width * ch]
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        samples = (samples * weights).sum(axis=2).astype(np.uint16)
        if colour == 0:
            samples = samples * 255 // ((1 << depth) - 1)
        samples = samples.astype(np.uint8)
    px = samples.reshape(height, width, ch)
    if colour == 3:
        if palette is None or px.max(initial=0) >= len(palette):
            raise NotAnImage("bad palette")
        rgb = palette[px[:, :, 0]]
    elif colour in (0, 4):
        rgb = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        rgb = px[:, :, :3]
    return np.ascontiguousarray(rgb[:, :, ::-1])


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def encode_png(rgb: np.ndarray) -> bytes:
    """An 8-bit RGB PNG of an (height, width, 3) uint8 array; the same pixels give the same bytes."""
    height, width, _ = rgb.shape
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8), rgb.reshape(height, width * 3)], axis=1)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        PNG_SIGNATURE + _chunk(b"IHDR", ihdr)
        + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + _chunk(b"IEND", b"")
    )
