"""Write text files with exact names and bytes, which Spark's built-in writers cannot do."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from spokehouse.filesystem import Folder
from spokehouse.tasks import map_batches

# Matches paths that escape the target directory, are invalid in Hadoop, or are hidden from readers.
_INVALID_PATH_PATTERN = r"(^|/)([._/]|\z)|:"


def _concat_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive chunks of the same file into ``(file_name, content)`` pairs."""
    runs = pc.run_end_encode(batch["file_name"])
    grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
    contents = pc.binary_join(grouped, pa.scalar(b"", batch["text"].type))
    return zip(runs.values.to_pylist(), contents.to_pylist())


def write_files(chunks_df: DataFrame, folder: str) -> None:
    """Write each ``text`` as UTF-8 to ``file_name`` under ``folder``, from the executors.

    A file's chunks must be contiguous within one partition. They are streamed, and the file gets
    its final name only once complete, so failed or duplicate task attempts are safe.
    """
    target = Folder(chunks_df.sparkSession, folder)
    target.create()
    task_folder = target.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _concat_file_chunks(batch))
        for name, file_chunks in groupby(chunks, key=itemgetter(0)):
            with task_folder.create(name) as stream:
                stream.writelines(content for _, content in file_chunks)
        yield from ()

    name = col("file_name")
    error = raise_error(concat(lit("Not a usable file name: "), name))
    valid_name = (
        when(name.rlike(_INVALID_PATH_PATTERN), error)
        .otherwise(name)
        .alias("file_name")
    )
    binary_df = chunks_df.select(valid_name, col("text").cast("binary"))
    map_batches(binary_df, write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()
