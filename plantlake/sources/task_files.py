"""File I/O for Python workers, which have no JVM access and use Arrow file systems instead."""

import posixpath
import re
from collections.abc import Iterable
from uuid import uuid4

from pyarrow import fs

from plantlake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping ``s3a`` to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.part"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
