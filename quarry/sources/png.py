"""Decoding of 8-bit greyscale PNG images, as used inside Arrow-batched UDFs.

Only what the image tables need: colour type 0, bit depth 8, no interlace.
Scanline filters 0-4 are reversed as in the PNG specification.  Anything
else, or a truncated file, decodes to ``None`` so the caller can quarantine
the row.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def decode_grey8(data: bytes | None) -> np.ndarray | None:
    """Pixels as a (height, width) uint8 array, or None when the bytes do not decode."""
    if data is None or len(data) < 8 or bytes(data[:8]) != SIGNATURE:
        return None
    data = bytes(data)
    pos, width, height, idat, ended = 8, None, None, [], False
    try:
        while pos + 8 <= len(data):
            length, kind = struct.unpack(">I4s", data[pos:pos + 8])
            chunk = data[pos + 8:pos + 8 + length]
            if len(chunk) != length or pos + 12 + length > len(data):
                return None
            pos += 12 + length
            if kind == b"IHDR":
                width, height, depth, colour, _, _, interlace = struct.unpack(">IIBBBBB", chunk)
                if depth != 8 or colour != 0 or interlace != 0:
                    return None
            elif kind == b"IDAT":
                idat.append(chunk)
            elif kind == b"IEND":
                ended = True
                break
        if width is None or not idat or not ended:
            return None
        raw = zlib.decompress(b"".join(idat))
    except (zlib.error, struct.error):
        return None
    stride = width + 1
    if len(raw) != stride * height:
        return None
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride)
    out = np.zeros((height, width), dtype=np.uint8)
    prior = np.zeros(width, dtype=np.int64)
    for r in range(height):
        kind, line = rows[r, 0], rows[r, 1:].astype(np.int64)
        if kind == 0:
            recon = line
        elif kind == 1:
            recon = np.cumsum(line) % 256
        elif kind == 2:
            recon = (line + prior) % 256
        elif kind in (3, 4):
            recon = np.zeros(width, dtype=np.int64)
            left = 0
            for i in range(width):
                up = int(prior[i])
                if kind == 3:
                    value = (int(line[i]) + (left + up) // 2) % 256
                else:
                    upleft = int(prior[i - 1]) if i else 0
                    value = (int(line[i]) + _paeth(left, up, upleft)) % 256
                recon[i] = value
                left = value
        else:
            return None
        out[r] = recon
        prior = recon
    return out
