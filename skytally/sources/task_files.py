"""Direct file I/O from tasks, for formats that Spark's built-in readers and writers do not support."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs

from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BUFFER_BYTES = 1 << 20


def open_file(location: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without inferring compression from its extension."""
    fs, path = _resolve(location)
    return fs.open_input_stream(path, compression=None)


@contextmanager
def published_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task failures and retries are safe."""
    fs, directory = _resolve(folder)
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{directory}/{name}")


def _resolve(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Arrow uses `s3` for Hadoop's `s3a` scheme, and takes local paths unescaped and without a scheme.
    """
    return pyarrow.fs.FileSystem.from_uri(
        location.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
