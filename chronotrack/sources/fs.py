"""Hadoop file-system calls through the session, so paths work on any cluster store."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def is_folder(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self.path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().toString() for s in self._fs.listStatus(self.path(p)) if s.isFile()]

    def rename(self, src: str, dst: str) -> bool:
        """Move without overwriting: fails when the destination exists."""
        if self.exists(dst):
            return False
        parent = self.path(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def write_text(self, p: str, text: str) -> None:
        """Create a small file; fails when it exists."""
        out = self._fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_marker(self, p: str, info: dict) -> None:
        """Create a commit marker in one step: written under another name, then renamed.

        A stopped write leaves no marker. Fails when the marker exists.
        """
        folder = p.rsplit("/", 1)[0]
        draft = f"{folder}/_draft-{uuid.uuid4().hex}"
        self.write_text(draft, json.dumps(info, default=str))
        if not self.rename(draft, p):
            self.delete_own(draft)
            raise FileExistsError(p)

    def marker(self, p: str) -> dict | None:
        """The content of a commit marker; None if it is absent or not whole."""
        if not self.exists(p):
            return None
        try:
            info = json.loads(self.read_text(p))
        except ValueError:
            return None
        return info if isinstance(info, dict) else None

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, p: str) -> None:
        """Remove a folder this job created in the same run (a finished temporary)."""
        self._fs.delete(self.path(p), True)


class Markers:
    """Commit markers of the numbered folders of one store. A marker never changes, so each is read once."""

    def __init__(self, fs: FileSystem, path_of):
        self._fs, self._path_of, self._known = fs, path_of, {}

    def get(self, n: int) -> dict | None:
        if n not in self._known:
            info = self._fs.marker(self._path_of(n))
            if info is None:
                return None
            self._known[n] = info
        return self._known[n]
