"""Following log files that are still being written.

The ``growing_files`` stream source delivers every finished line of the files in a folder once, with the
file's name and the byte at which the line starts. Its position is one byte count per file, logged in the
query's checkpoint: the end of the last finished line. Text after it waits until its end is written. Lines end at
``\\n``, ``\\r`` or ``\\r\\n``. Files may appear later; they must only grow. A log that is rotated should be renamed
out of the folder, as a new name is a new file.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "growing_files"
SCHEMA = "file string, position bigint, line string"
BLOCK = 4 << 20


class _Range(InputPartition):
    """Lines of one file that start in [first, stop); the file counts as written up to ``end``."""

    def __init__(self, name: str, first: int, stop: int, end: int):
        self.name, self.first, self.stop, self.end = name, first, stop, end


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.max_bytes = int(options.get("maxPartitionBytes", str(128 << 20)))
        self.ends: dict[str, tuple[int, int]] = {}  # file: size when last looked at, end of its last finished line

    def _folder(self):
        from pyarrow import fs

        path = self.path
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return fs.FileSystem.from_uri(path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The end of the last finished line of every file; only the tails of files that grew are read."""
        from pyarrow import fs as pafs

        fs, root = self._folder()
        for info in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True)):
            if info.type != pafs.FileType.File or info.base_name.startswith((".", "_")):
                continue
            size, end = self.ends.get(info.base_name, (0, 0))
            if info.size > size:
                self.ends[info.base_name] = info.size, self._last_end(fs, info.path, size, info.size) or end
        return {name: end for name, (_, end) in sorted(self.ends.items()) if end}

    @staticmethod
    def _last_end(fs, path: str, looked_at: int, size: int) -> int:
        """End of the last line that ends in [looked_at, size), 0 if none does; the file is read backwards."""
        with fs.open_input_file(path) as f:
            stop = size
            while stop > looked_at:
                start = max(looked_at, stop - BLOCK)
                f.seek(start)
                block = f.read(stop - start)
                found = max(block.rfind(b"\n"), block.rfind(b"\r"))
                if found >= 0:
                    return start + found + 1
                stop = start
        return 0

    def partitions(self, start: dict, end: dict):
        """What the files gained between two positions, large gains in several parts."""
        return [_Range(name, first, min(first + self.max_bytes, stop), stop)
                for name, stop in end.items() for first in range(start.get(name, 0), stop, self.max_bytes)]

    def read(self, part: _Range):
        import pyarrow as pa

        fs, root = self._folder()
        with fs.open_input_file(f"{root}/{part.name}") as f:
            for positions, lines in lines_from(f, part.first, part.stop, part.end):
                yield pa.RecordBatch.from_arrays([pa.array([part.name] * len(lines), pa.string()), pa.array(positions, pa.int64()),
                                                  pa.array(lines, pa.string())], ["file", "position", "line"])

    def commit(self, end: dict) -> None:
        pass


def lines_from(f, first: int, stop: int, end: int, block: int = BLOCK):
    """Batches of (positions, texts) of the lines of ``f`` that start in [first, stop).

    ``end`` is the end of a line. A line belongs to the part in which it starts, so a part other than a file's first one
    begins by finding the end of the line before it.
    """
    at = max(first - 1, 0)  # the byte before tells whether a line starts at ``first``
    f.seek(at)
    rest, skipping, last = b"", first > 0, False
    while at < stop and not last:
        more = f.read(min(block, end - at - len(rest)))
        if not more:
            raise OSError(f"a followed file is shorter than the {end} bytes that it had before")
        data = rest + more
        last = at + len(data) == end
        pieces, rest = data.splitlines(keepends=True), b""
        if not last and not pieces[-1].endswith(b"\n"):
            rest = pieces.pop()  # its end, or the second half of its end, is in the next block
        positions, lines = [], []
        for piece in pieces:
            start, at = at, at + len(piece)
            if skipping:
                skipping = False
            elif start < stop:
                positions.append(start)
                lines.append(piece.rstrip(b"\r\n").decode("utf-8", "replace"))
        if lines:
            yield positions, lines


class GrowingFiles(DataSource):
    """Stream source ``growing_files``: options ``path``, the folder, and ``maxPartitionBytes`` (default 128 MiB)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return GrowingFilesReader(self.options)


def stream_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the finished lines of the files in ``folder``: ``file, position, line``."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package installed
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format(FORMAT).option("path", folder).load()
