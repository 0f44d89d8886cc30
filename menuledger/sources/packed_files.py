"""Finding the compressed files that cannot be unpacked, so that a folder can be read without them.

Told to ignore corrupt files, Spark would keep the lines before the damage, say nothing of the rest, and do the same to
a sound file after a network error. So the files are tested to their end, side by side, and left out whole.
"""

from __future__ import annotations

import bz2
import gzip
import io
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.sql import literals
from menuledger.sources.discovery import FileListing
from menuledger.workspace import ship_library

OPENERS = {"gz": gzip.open, "bz2": bz2.open}
# Validation loads each file as a single binary value. Larger files are assumed valid; if one is corrupt, the job fails
# with an error that names it.
MAX_VALIDATED_BYTES = 1_000_000_000
_CHUNK_BYTES = 1 << 20


def _is_corrupt(packing: str, content: bytes) -> bool:
    try:
        with OPENERS[packing](io.BytesIO(content)) as stream:
            while stream.read(_CHUNK_BYTES):
                pass
    except (OSError, EOFError, zlib.error):
        return True
    return False


def find_corrupt_files(listing: FileListing) -> DataFrame:
    """Return each compressed ``file`` that is truncated, corrupt or not an archive, flagged as ``damaged``.

    Uncompressed files are not opened.
    """
    ship_library(listing.filled.sparkSession)
    extension_expr = "lower(substring_index(_metadata.file_name, '.', -1))"
    compressed_df = listing.filled.filter(
        f"{extension_expr} IN ({literals(OPENERS)}) AND length <= {MAX_VALIDATED_BYTES}"
    )
    is_corrupt = F.udf(_is_corrupt, "boolean", useArrow=True)(
        F.expr(extension_expr), "content"
    )
    return compressed_df.filter(is_corrupt).selectExpr(
        "_metadata.file_path AS file", "TRUE AS damaged"
    )
