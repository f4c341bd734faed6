"""Binary files that tasks write to shared storage and read back by byte range."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs


class SharedFiles:
    """A folder on any filesystem that Arrow supports, such as a mounted disk, HDFS or an object store."""

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:"):
            self.storage = fs.LocalFileSystem()
            self.path = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self.storage, self.path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def open(self, name: str) -> pa.NativeFile:
        return self.storage.open_input_file(f"{self.path}/{name}")


class AtomicFileWriter:
    """Writes to a hidden temporary file, then renames it to its content hash on publish.

    Writes are idempotent: a failed task exposes no partial file, and a retry overwrites a published file with
    identical content.
    """

    def __init__(self, folder: SharedFiles) -> None:
        self._folder = folder
        self._hidden = f"{folder.path}/.{uuid.uuid4().hex}.open"
        self._stream = folder.storage.open_output_stream(
            self._hidden, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` and return its offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def publish(self, suffix: str) -> str:
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._folder.storage.move(self._hidden, f"{self._folder.path}/{name}")
        return name
