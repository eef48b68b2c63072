"""Read and write individual files from within Spark tasks.

Spark's built-in data sources skip empty files and names starting with ``_`` or ``.``, and generate
their own output file names. Tasks that need more control use ``pyarrow.fs``, which supports shared
mounts, HDFS and the common object stores.
"""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from io import BufferedReader
from math import inf

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SharedFolder:
    """A folder identified by its fully qualified URI. File names are relative to it."""

    uri: str

    def files(self, name: str = "") -> list[FileInfo]:
        """List a folder's files non-recursively, including hidden and empty ones."""
        listing = self._system.get_file_info(FileSelector(self._path(name)))
        return [entry for entry in listing if entry.is_file]

    def has(self, name: str) -> bool:
        return self._system.get_file_info(self._path(name)).is_file

    def open(self, name: str) -> NativeFile:
        return self._system.open_input_file(self._path(name))

    def lines(self, name: str, start: int = 0, end: float = inf) -> Iterator[bytes]:
        """Yield the lines that start in the byte range ``[start, end)``, without the line feed."""
        with BufferedReader(self.open(name), 1 << 20) as stream:
            if start:
                stream.seek(start - 1)
                start += len(stream.readline()) - 1
            while start < end and (line := stream.readline()):
                start += len(line)
                yield line.removesuffix(b"\n")

    def make(self) -> None:
        self._system.create_dir(self._path(""))

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Open a stream that writes ``name`` atomically via a temporary file."""
        self.make()
        temp_path = self._path(f"{uuid.uuid4().hex}.unfinished")
        with self._system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            yield stream
        self._system.move(temp_path, self._path(name))

    def create(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file unless it already exists."""
        if not self.has(name):
            with self.writing(name) as stream:
                stream.writelines(chunks)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", self.uri))

    @property
    def _system(self) -> FileSystem:
        return self._location[0]

    def _path(self, name: str) -> str:
        return f"{self._location[1]}/{name}"
