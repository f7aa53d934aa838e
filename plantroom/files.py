"""Directory listing and small control file I/O on Hadoop-compatible file systems."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return sorted names of children that match a glob or contain a match; empty if the directory is missing."""
        fs, glob = (self / pattern).resolve()
        paths = (status.getPath().toString() for status in fs.globStatus(glob) or ())
        return sorted({path.split("/")[-1 - pattern.count("/")] for path in paths})

    def read_text(self) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically overwrite the file with text, so readers never see a partial write."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically overwrite the file with binary content."""
        with self._replacing() as stream:
            stream.write(content)

    def write_joined(self, header: str, parts_dir: "Location", footer: str) -> None:
        """Overwrite the file by concatenating ``header``, the Spark text part files in order, and ``footer``."""
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with self._replacing() as stream:
            stream.write(header.encode())
            for name in parts_dir.children("part-*"):
                fs, path = (parts_dir / name).resolve()
                part_stream = fs.open(path)
                try:
                    copy_bytes(part_stream, stream, 1 << 16)
                finally:
                    part_stream.close()
            stream.write(footer.encode())

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        (fs, path), (_, destination) = self.resolve(), target.resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self._hadoop("fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    @contextmanager
    def _replacing(self) -> Iterator:
        fs, path = self.resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            yield stream
        finally:
            stream.close()
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(temp_path, path, options)
