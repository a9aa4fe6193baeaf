"""Executor-side file I/O using Arrow file systems.

Each ``*_batches`` function is passed to ``mapInArrow``. This module is pickled by value and shipped to
the executors, so it must not import anything else from the package.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

# Buffered file contents are flushed to Spark once they reach this size.
_BATCH_BYTES = 1 << 20
_COPY_BYTES = 1 << 20

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_TEMP_FILE_PREFIX = "_draft-"
_TEMP_FILE_PATTERN = re.compile(f"{_TEMP_FILE_PREFIX}[0-9a-f]{{32}}")


def make_temp_path(folder: str) -> str:
    """Return a unique temp file path for an in-progress write."""
    return f"{folder}/{_TEMP_FILE_PREFIX}{uuid4().hex}"


class FileSystemResolver:
    """Resolves fully qualified Hadoop paths, caching one connection per bucket or NameNode."""

    def __init__(self):
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        authority, _, path = (rest[2:] if rest.startswith("//") else rest).partition(
            "/"
        )
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._connected:
            filesystem, resolved_path = fs.FileSystem.from_uri(root + quote(path))
            self._connected[root] = filesystem, resolved_path.removesuffix(path)
        filesystem, prefix = self._connected[root]
        return filesystem, prefix + path

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_stream(path, compression=None)

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it on success, so that task retries are idempotent."""
        filesystem, path = self.resolve(uri)
        folder = path.rpartition("/")[0]
        temp_path = make_temp_path(folder)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        filesystem, path = self.resolve(source)
        filesystem.move(path, self.resolve(target)[1])

    def is_file(self, uri: str) -> bool:
        filesystem, path = self.resolve(uri)
        return filesystem.get_file_info(path).is_file

    def entries(self, uri: str) -> list[dict]:
        """List a folder's files and subfolders, or a single file, skipping temp files left by failed tasks."""
        filesystem, path = self.resolve(uri)
        path_info = filesystem.get_file_info(path)
        return [
            {
                "path": uri + info.path[len(path) :],
                "modified_at": info.mtime,
                "size_bytes": info.size,
            }
            for info in (
                [path_info]
                if path_info.is_file
                else filesystem.get_file_info(fs.FileSelector(path))
            )
            if not _TEMP_FILE_PATTERN.fullmatch(info.base_name)
        ]

    def lines(self, uri: str, start: int, end: int) -> list[bytes]:
        """Read the complete lines that start in the byte range ``[start, end)``, without their line feeds."""
        filesystem, path = self.resolve(uri)
        with filesystem.open_input_file(path) as file:
            # Seek one byte early: a line starts exactly at the range boundary only if a line feed precedes it.
            file.seek(max(start - 1, 0))
            chunks = [(b"" if start else b"\n") + file.read(end - file.tell())]
            if b"\n" not in chunks[0]:
                return []
            while not chunks[-1].endswith(b"\n"):
                remainder, line_feed, _ = (file.read(_COPY_BYTES) or b"\n").partition(
                    b"\n"
                )
                chunks.append(remainder + line_feed)
        return b"".join(chunks).split(b"\n")[1:-1]


def list_batches(batches: Batches, recursive: bool) -> Batches:
    """Expand each folder row (null ``size_bytes``) into its entries, one folder at a time. File rows pass through."""
    resolver = FileSystemResolver()
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        pending_folders = batch.filter(batch["size_bytes"].is_null())[
            "path"
        ].to_pylist()
        while pending_folders:
            entries = resolver.entries(pending_folders.pop())
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
            pending_folders += (
                entry["path"]
                for entry in entries
                if recursive and entry["size_bytes"] is None
            )


def read_batches(batches: Batches) -> Batches:
    """Read the file at each row's ``path`` into a new ``content`` column."""
    resolver = FileSystemResolver()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with resolver.open(path) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def line_batches(batches: Batches, block_bytes: int) -> Batches:
    """Emit one row per ``line`` that starts in each block of a ``path``. ``block`` is the starting byte offset."""
    resolver = FileSystemResolver()
    for batch in batches:
        for path, offset in zip(batch["path"], batch["block"]):
            lines = resolver.lines(
                path.as_py(), offset.as_py(), offset.as_py() + block_bytes
            )
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(lines)),
                    "block": pa.repeat(offset, len(lines)),
                    "position": pa.array(range(len(lines)), pa.int32()),
                    "line": pa.array(lines, pa.binary()),
                }
            )


def write_batches(batches: Batches) -> Batches:
    """Write each row's ``content`` to its ``path``."""
    resolver = FileSystemResolver()
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with resolver.create(path.as_py()) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["path"])


def concatenate_batches(batches: Batches) -> Batches:
    """Concatenate each row's ``head`` file, if it exists, and the part files in its ``parts`` folder into ``path``."""
    resolver = FileSystemResolver()
    for batch in batches:
        for row in batch.to_pylist():
            head_uris = (
                [row["head"]] if row["head"] and resolver.is_file(row["head"]) else []
            )
            entries = resolver.entries(row["parts"]) if row["parts"] else []
            part_uris = sorted(
                entry["path"]
                for entry in entries
                if entry["path"].startswith(f"{row['parts']}/part-")
            )
            with resolver.create(row["path"]) as target:
                for uri in head_uris + part_uris:
                    with resolver.open(uri) as source:
                        _copy_lines(source, target)
        yield batch.select(["path"])


def _copy_lines(source: pa.NativeFile, target: pa.NativeFile) -> None:
    """Copy a text file, adding a trailing newline if missing so that its last line does not merge with the next."""
    last_chunk = b"\n"
    while chunk := source.read(_COPY_BYTES):
        target.write(chunk)
        last_chunk = chunk
    if not last_chunk.endswith(b"\n"):
        target.write(b"\n")
