"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def setting(self, name: str) -> str | None:
        """Return a value from the Hadoop configuration of this path's file system."""
        return self._files.getConf().get(name)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file. Never overwrites an existing file."""
        self._create(self._path, text)

    def publish_text(self, text: str, temp_path: str) -> None:
        """Create this file atomically by renaming a temp file. Never overwrites an existing file."""
        jvm_temp_path = self._new_path(temp_path)
        self._create(jvm_temp_path, text)
        self._rename(jvm_temp_path, self._path)

    def swap_in(self, temp_path: str, keep_as: str) -> None:
        """Move a fully written file or folder here, backing up any existing one to `keep_as`."""
        if self.exists():
            self._rename(self._path, self._new_path(keep_as))
        self._rename(self._new_path(temp_path), self._path)

    def byte_qtty(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def delete(self) -> None:
        """Delete this path recursively. Use only on uniquely named paths the caller created."""
        self._files.delete(self._path, True)

    def _create(self, path, text: str) -> None:
        stream = self._files.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _rename(self, source, target) -> None:
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())
