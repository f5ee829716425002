"""Export a DataFrame as a single sorted CSV file without coalescing it to one partition.

Spark sorts the rows and writes part files in parallel. The parts are then concatenated using the most efficient
method the file system supports, and the result is renamed to the target path.
"""

from __future__ import annotations

import logging
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from commentlens.sources.commits import CountedRows
from commentlens.sources.csv_files import DIALECT
from commentlens.sources.files import file_system, hadoop_path

log = logging.getLogger(__name__)

_PART_NAME = re.compile(r"part-(\d+)-.*-c(\d+)\.csv")
_COPY_BUFFER_BYTES = 1 << 20


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """Write ``df`` to a new CSV file with a single header and all fields quoted, and return the row count.

    The file is created atomically, so a stream can safely watch its directory. ``df`` is evaluated twice, once to
    sample range boundaries for the sort, so it should be cheap to compute.
    """
    spark = df.sparkSession
    fs = file_system(spark, path)
    target = fs.makeQualified(hadoop_path(spark, path))
    if fs.exists(target):
        raise FileExistsError(path)
    staging_dir = f"{target.getParent()}/_{uuid.uuid4().hex}"
    counted = CountedRows(df.orderBy(*order_by))
    counted.write.options(**DIALECT).csv(
        staging_dir, quoteAll=True, lineSep="\n", compression="none"
    )

    merged_path = hadoop_path(spark, f"{staging_dir}/whole")
    concat_part_files(
        spark,
        merged_path,
        f"{','.join(df.columns)}\n".encode(),
        _list_part_files(spark, staging_dir),
    )
    if fs.exists(target) or not fs.rename(merged_path, target):
        raise OSError(f"could not create {path}; is another job writing there?")
    fs.delete(hadoop_path(spark, staging_dir), True)
    return counted.count


def concat_part_files(
    spark: SparkSession, merged_path: JavaObject, header: bytes, parts: list[JavaObject]
) -> None:
    """Concatenate the header and the part files into ``merged_path``.

    On a mounted file system, each task writes its own byte range. On HDFS, native concat relinks the blocks.
    Other stores allow only one writer per file, so the parts are streamed sequentially through a small buffer.
    """
    fs = file_system(spark, merged_path.toString())
    if merged_path.toUri().getScheme() == "file":
        _write_byte_ranges(spark, merged_path.toUri().getPath(), header, parts)
        return
    supports_concat = fs.hasPathCapability(merged_path, "fs.capability.paths.concat")
    with closing(fs.create(merged_path, False)) as output:
        output.write(header)
        if not supports_concat:
            log.warning(
                "%s cannot join files, so %d parts are copied in turn",
                fs.getUri(),
                len(parts),
            )
            copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
            for part in parts:
                with closing(fs.open(part.getPath())) as source:
                    copy_bytes(source, output, _COPY_BUFFER_BYTES)
    if supports_concat and parts:
        paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
        )
        paths[:] = [part.getPath() for part in parts]
        fs.concat(merged_path, paths)


def _list_part_files(spark: SparkSession, directory: str) -> list[JavaObject]:
    """Return the ``FileStatus`` of each non-empty part file, in row order."""
    parts_by_index = {}
    for status in file_system(spark, directory).listStatus(
        hadoop_path(spark, directory)
    ):
        if (
            match := _PART_NAME.fullmatch(status.getPath().getName())
        ) and status.getLen():
            parts_by_index[int(match[1]), int(match[2])] = status
    return [parts_by_index[index] for index in sorted(parts_by_index)]


def _write_byte_ranges(
    spark: SparkSession, merged_path: str, header: bytes, parts: list[JavaObject]
) -> None:
    """Copy the parts into ``merged_path`` in parallel. Offsets are fixed, so task retries are idempotent."""
    part_paths = [part.getPath().toUri().getPath() for part in parts]
    offsets = list(accumulate((part.getLen() for part in parts), initial=len(header)))
    with open(merged_path, "xb") as output:
        output.write(header)
        output.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                with open(part_paths[index], "rb") as source, open(
                    merged_path, "r+b"
                ) as target:
                    target.seek(offsets[index])
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
            yield batch

    tasks = spark.range(0, len(parts), 1, max(len(parts), 1))
    tasks.mapInArrow(copy_parts, tasks.schema).write.format("noop").mode(
        "append"
    ).save()
