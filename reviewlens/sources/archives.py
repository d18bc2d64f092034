"""Reading landed ZIP archives of JSON-lines reviews.

Archives come as rows that hold their bytes, or as files that each task opens itself (local paths directly, remote
ones through PyArrow's file systems).  Members are read in the order of the archive's directory and lines leave a task
in bounded batches, so nothing passes through the driver.  A ZIP member can't be split, so an archive is read by one
task; landing many moderate archives keeps the work parallel.

An archive that can't be opened gives one row with the reason in ``error`` and no lines, and so does a damaged member;
all others are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_FIELDS = [
    T.StructField("member_no", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("position", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
]


def _archive_rows(handle) -> Iterator[tuple]:
    """member_no, member, line_no, position, line and error of everything in an open archive.

    Lines end at LF only, and what follows the last LF counts unless it is empty.  ``position`` counts the lines of
    the whole archive from 0.  Folders and empty members have a number but no lines.
    """
    import zipfile

    position = 0
    try:
        archive = zipfile.ZipFile(handle)
    except Exception as error:  # cut short, no archive at all, or a directory that makes no sense
        yield None, None, None, None, None, f"{type(error).__name__}: {error}"
        return
    for member_no, member in enumerate(archive.infolist(), start=1):
        try:
            with archive.open(member) as stream:  # reading to the end checks the member before any line leaves
                while stream.read(1 << 20):
                    pass
            with archive.open(member) as stream:
                for line_no, raw in enumerate(stream, start=1):
                    yield member_no, member.filename, line_no, position, raw.removesuffix(b"\n").decode("utf-8", errors="replace"), None
                    position += 1
        except Exception as error:
            yield member_no, member.filename, None, None, None, f"{type(error).__name__}: {error}"


def _reader(source: str, keep: list[str], open_source: Callable, batch_chars: int):
    """A ``mapInArrow`` function over archives: what ``open_source`` opens from column ``source``, with the ``keep`` columns."""

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            own = batch.select(keep)
            for i, value in enumerate(batch.column(source)):
                rows, held = [], 0

                def flush():
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    repeated = own.take(pa.array([i] * len(rows), pa.int64()))
                    return pa.RecordBatch.from_arrays([*repeated.columns, *columns], [*keep, *(f.name for f in MEMBER_FIELDS)])

                types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string()]
                with open_source(value.as_py()) as handle:
                    for row in _archive_rows(handle):
                        rows.append(row)
                        held += len(row[4] or "") + 100
                        if held > batch_chars:
                            yield flush()
                            rows, held = [], 0
                if rows:
                    yield flush()

    return read


def _open_bytes(content):
    import io

    return io.BytesIO(content or b"")


def _open_path(path):
    from urllib.parse import urlparse

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(parsed.path if parsed.scheme else path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def read_archives(archives: DataFrame, content: str = "content", batch_chars: int = 4 << 20) -> DataFrame:
    """Every line of every member of archives held in a binary column, with the other columns of its archive.

    Adds ``member_no``, ``member``, ``line_no``, ``position``, ``line`` and ``error`` (see ``_archive_rows``).
    """
    kept = [f for f in archives.schema.fields if f.name != content]
    parallel = archives.sparkSession.sparkContext.defaultParallelism
    reader = _reader(content, [f.name for f in kept], _open_bytes, batch_chars)
    return archives.repartition(parallel).mapInArrow(reader, T.StructType([*kept, *MEMBER_FIELDS]))


def scan_zip_lines(spark: SparkSession, path: str, batch_chars: int = 4 << 20) -> DataFrame:
    """Every line of every member of the archive files at ``path`` (a folder or glob), with its position.

    Rows carry ``(archive, member_no, member, line_no, position, line, error)``; archive order is (archive name,
    member_no, line_no).
    """
    paths = spark.read.format("binaryFile").load(path).select("path")
    parallel = spark.sparkContext.defaultParallelism
    read = paths.repartition(parallel).mapInArrow(
        _reader("path", ["path"], _open_path, batch_chars), T.StructType([T.StructField("path", T.StringType()), *MEMBER_FIELDS])
    )
    return read.select(F.substring_index("path", "/", -1).alias("archive"), *[f.name for f in MEMBER_FIELDS])


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_id`` increasing in archive order, computed without a single-task window."""
    from ..operators.logs import ranked_in_order

    order = (F.col("archive"), F.col("member_no"), F.col("line_no"))
    return ranked_in_order(lines, order).withColumnRenamed("rank", "line_id")
