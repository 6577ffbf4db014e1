"""File access for Python code in tasks, on whatever file system a path names.

Spark's own readers and writers, and ``sinks.fs`` on the driver, go through
Hadoop. Tasks that pack archives need files too, so they open them with an
Arrow file-system client: local paths, ``hdfs``, ``s3`` (also written
``s3a``), ``gs`` and ``abfs`` work as they are. For any other scheme,
``register_client`` names the client to use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyarrow import fs

_REGISTERED: dict[str, Callable[[], fs.FileSystem]] = {}


def register_client(scheme: str, make: Callable[[], fs.FileSystem]) -> None:
    """Open paths ``scheme://authority/path`` as ``/path`` in the file system that ``make`` returns.

    ``make`` is sent to the tasks, so it must be picklable.
    """
    _REGISTERED[scheme] = make


@dataclass(frozen=True)
class Files:
    """Opens files by path. It knows the clients registered when it was made, and can be sent to tasks."""

    registered: dict[str, Callable[[], fs.FileSystem]] = field(default_factory=lambda: dict(_REGISTERED))

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """The client for a path, and the path inside its file system."""
        parts = urlsplit(path)
        if make := self.registered.get(parts.scheme):
            return make(), parts.path
        if "://" not in path and parts.scheme != "file":
            return fs.LocalFileSystem(), path
        if parts.scheme == "file":
            return fs.LocalFileSystem(), unquote(parts.path)
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))

    def read(self, path: str):
        """A file open for reading at any place."""
        client, inner = self.locate(path)
        return client.open_input_file(inner)

    def write(self, path: str):
        """A new file open for writing; folders above it are made."""
        client, inner = self.locate(path)
        client.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        return client.open_output_stream(inner)

    def names(self, folder: str) -> list[str]:
        client, inner = self.locate(folder)
        return sorted(info.base_name for info in client.get_file_info(fs.FileSelector(inner)))

    def move(self, source: str, target: str) -> None:
        client, inner = self.locate(source)
        client.move(inner, self.locate(target)[1])

    def delete(self, path: str) -> None:
        client, inner = self.locate(path)
        client.delete_file(inner)
