"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_URI = r"(?s)(?:([a-zA-Z][\w+.-]*):)?(?://([^/]*))?(.*)"

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A directory handle for streaming file I/O in Python tasks, which have no JVM access.

    ``Folder.for_tasks`` resolves the session's mounts and forwards its storage settings. Storage
    other than shared disks and S3 is accessed through Hadoop's native library.
    """

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def file_names(self) -> list[str]:
        """List file names, including empty files but excluding those Spark treats as hidden."""
        filesystem, path = self._location
        entries = filesystem.get_file_info(arrow_fs.FileSelector(path))
        names = (entry.base_name for entry in entries if entry.is_file)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._location
        return filesystem.open_input_file(f"{path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it on success, so tasks can safely fail or run twice."""
        filesystem, path = self._location
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=1 << 16
        ) as stream:
            yield stream
        if "/" in name:
            filesystem.create_dir(f"{path}/{name.rpartition('/')[0]}")
        filesystem.move(temp_path, f"{path}/{name}")

    @cached_property
    def _location(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(_URI, self.uri).groups("")
        if scheme in ("", "file"):
            return arrow_fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a", "s3n"):
            options = {
                arrow_key: self.settings.get(hadoop_key)
                for hadoop_key, arrow_key in _S3_SETTINGS.items()
            }
            return arrow_fs.S3FileSystem(**options), authority + path
        host = f"{scheme}://{authority}"
        return (
            arrow_fs.HadoopFileSystem(host, port=0, extra_conf=dict(self.settings)),
            path,
        )


class Folder:
    """A directory on any file system that Spark can access. Paths are relative to the directory.

    ``uri`` is fully qualified, so it resolves the same way on every node. ``settings`` are applied
    on top of the session's Hadoop configuration.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: dict | None = None
    ):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in (settings or {}).items():
            self._settings.set(key, value)
        self._fs = path.getFileSystem(self._settings)
        self.uri = self._fs.makeQualified(path).toString()

    def __truediv__(self, path: str) -> str:
        return f"{self.uri}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str = "") -> list[str]:
        """List a subdirectory's entries, excluding those Spark treats as hidden."""
        return sorted(self._entries(path))

    def modified(self, path: str = "") -> dict[str, int]:
        """Return the modification time of each entry in ``names``, in epoch milliseconds."""
        return {
            name: entry.getModificationTime()
            for name, entry in self._entries(path).items()
        }

    def create(self, path: str = "") -> None:
        self._fs.mkdirs(self._path(path))

    def for_tasks(self) -> TaskFolder:
        """Return a serializable handle for use in tasks. The directory must exist."""
        uri = self._fs.resolvePath(self._path("")).toString()
        if uri.startswith("file:"):
            return TaskFolder(uri)
        return TaskFolder(uri, dict(self._settings.getValByRegex(r"^d?fs\.")))

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temp file and renaming it."""
        parent, slash, name = path.rpartition("/")
        temp_path = f"{parent}{slash}_{name}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def _entries(self, path: str) -> dict:
        entries = self._fs.listStatus(self._path(path)) if self.exists(path) else []
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return {
            name: entry
            for name, entry in named_entries
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def _path(self, path: str):
        return self._path_class(self / path)
