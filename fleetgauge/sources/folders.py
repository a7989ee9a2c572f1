"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path.

    Each instance tracks the entries it created and refuses to delete any others, so a
    misconfigured location cannot destroy existing files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.location).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def path(self, name: str = "") -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}" if name else self.location

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._resolve(name))

    def is_on_local_disk(self) -> bool:
        """Return whether the directory is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._resolve(""))

    def names(self, prefix: str, inside: str = "") -> list[str]:
        """List sorted names with ``prefix`` in this directory or the subdirectory ``inside``."""
        if not self.exists(inside):
            return []
        statuses = self._files.listStatus(self._resolve(inside))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, prefix: str) -> str | None:
        """Return the last name with ``prefix`` in sort order, or None if there is no match.

        Avoids fetching every entry from the JVM, since long-running jobs accumulate many.
        """
        statuses = self._files.globStatus(self._resolve(f"{prefix}*"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def holders_of(self, prefix: str, entry: str) -> list[str]:
        """List the sorted names of subdirectories with ``prefix`` that contain ``entry``."""
        statuses = self._files.globStatus(self._resolve(f"{prefix}*/{entry}")) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name for a new entry and mark it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def publish(self, staged: str, name: str) -> None:
        """Atomically rename a fully written staged entry to its final name."""
        if self.exists(name) or not self._files.rename(
            self._resolve(staged), self._resolve(name)
        ):
            raise OSError(
                f"could not publish {self.path(name)}; is another job writing there?"
            )
        self._made.remove(staged)
        self._made.add(name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staged = self.fresh_name("_draft-")
        stream = self._files.create(self._resolve(staged), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staged, name)

    def discard(self, name: str) -> None:
        """Delete an entry created by this instance, or a path inside one."""
        top_level, *subpath_parts = name.split("/")
        if top_level not in self._made or ".." in subpath_parts:
            raise PermissionError(f"{self.path(name)} was not made by this run")
        self._files.delete(self._resolve(name), True)
        self._made.discard(name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
