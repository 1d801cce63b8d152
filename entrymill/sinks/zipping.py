"""Write zip archives from chunks that were compressed in parallel by multiple tasks.

Each chunk is a dict with the `crc` and size (`text_bytes`) of its uncompressed content and the
`start` and `end` offsets of its compressed bytes. Raw Deflate streams that end with a sync flush
can be concatenated directly, so only the checksums need to be combined.
"""

from __future__ import annotations

import sys
import time
import zipfile
import zlib
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle

from entrymill.manifest import MANIFEST_FILE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CRC_POLYNOMIAL = 0xEDB88320
_READABLE_FILE_ATTRS = 0o644 << 16


def create_deflater() -> zlib._Compress:
    """Create a compressor for raw Deflate, the format used by zip members."""
    return zlib.compressobj(wbits=-zlib.MAX_WBITS)


def write_archive(
    out: pa.NativeFile,
    members: Mapping[str, Sequence[dict]],
    manifest: str,
    copy_chunk: Callable[[dict], None],
) -> None:
    """Write the members, then the manifest. `copy_chunk` appends a compressed chunk to `out`."""
    zip_infos = []
    for name, chunks in members.items():
        zip_info = _create_zip_info(name)
        zip_info.header_offset, zip_info.CRC = out.tell(), 0
        for chunk in chunks:
            zip_info.CRC = combine_crc32(
                zip_info.CRC, chunk["crc"], chunk["text_bytes"]
            )
            zip_info.file_size += chunk["text_bytes"]
            zip_info.compress_size += chunk["end"] - chunk["start"]
        out.write(zip_info.FileHeader())
        for chunk in chunks:
            copy_chunk(chunk)
        zip_infos.append(zip_info)

    # zipfile cannot accept precompressed data, so it only adds the manifest and central directory.
    with zipfile.ZipFile(out, "w") as archive:
        archive.filelist.extend(zip_infos)
        archive.writestr(_create_zip_info(MANIFEST_FILE), manifest)


def _create_zip_info(name: str) -> zipfile.ZipInfo:
    zip_info = zipfile.ZipInfo(name, time.gmtime()[:6])
    zip_info.compress_type, zip_info.external_attr = (
        zipfile.ZIP_DEFLATED,
        _READABLE_FILE_ATTRS,
    )
    return zip_info


def combine_crc32(crc1: int, crc2: int, len2: int) -> int:
    """Return the CRC-32 of two concatenated byte strings, given their CRCs and the second's length.

    Appending n bytes multiplies the first CRC by x^(8n), which takes log n squarings.
    """
    factor = 1 << (31 - 8)
    for bit in range(len2.bit_length()):
        if len2 >> bit & 1:
            crc1 = _multiply_crc_polynomials(crc1, factor)
        factor = _multiply_crc_polynomials(factor, factor)
    return crc1 ^ crc2


def _multiply_crc_polynomials(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC polynomial. The highest bit represents x^0."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = right >> 1 ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product
