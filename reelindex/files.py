"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A directory that need not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        # Bypass Hadoop's local checksum files, which go stale when another program edits a file.
        self._gateway = spark.sparkContext._gateway
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a subdirectory."""
        self._fs.mkdirs(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others."""
        statuses = self._fs.globStatus(self._at(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _draft(self, text: str) -> str:
        name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return name

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a file. An interrupted write leaves no partial file at ``name``."""
        temp_path = self._at(self._draft(text))
        if not self._fs.rename(temp_path, self._at(name)):
            # Some file systems need an explicit overwrite option to rename onto an existing file.
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(temp_path, self._at(name), options)

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see partial content."""
        self.rename(self._draft(text), name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory without overwriting an existing ``new_name``."""
        self.move(name, self, new_name)

    def move(
        self, name: str, target_folder: "Folder", new_name: str | None = None
    ) -> None:
        """Move a file or subdirectory within the same file system, without overwriting."""
        target_path = target_folder._at(new_name or name)
        if self._fs.exists(target_path):
            raise FileExistsError(target_path.toString())
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._at(name), target_path):
            raise OSError(
                f"could not move {self.path}/{name} to {target_path.toString()}"
            )
