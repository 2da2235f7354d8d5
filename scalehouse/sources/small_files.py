"""Write a DataFrame to a large number of partition folders on a mounted file system.

Without its native library, Hadoop forks a process to set permissions on every folder, file and checksum file there.
That takes far longer than writing a low-volume site's rows, so Spark tasks write their files with Arrow instead.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from importlib.util import find_spec
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scalehouse.sources.files import Storage
from scalehouse.sources.table import NULL_PARTITION_VALUE

# Maximum number of Arrow batches that a task buffers at a time.
_BATCHES_PER_ROW_GROUP = 12


def can_write_small_files(storage: Storage, path: str) -> bool:
    """Return whether ``path`` is on a mounted file system and the ``mapInArrow`` dependencies are installed."""
    return bool(storage.mounted(path) and find_spec("pyarrow") and find_spec("pandas"))


def write_small_files(
    df: DataFrame, path: str, partition_by: Sequence[str], prefix: str
) -> None:
    """Write like ``df.write.partitionBy(*partition_by).parquet(path)``, given tasks sorted by those columns.

    Each task attempt writes to its own hidden folder, and only attempts that Spark reports as successful are committed.
    Failed or speculative attempts therefore add no extra rows. File names start with ``prefix``.
    """
    storage = Storage(df.sparkSession, path)
    partition_cols = list(partition_by)
    root = storage.mounted(path)
    # Weights, timestamps and offsets rarely repeat in a small file, so dictionary encoding them only adds overhead.
    dictionary_cols = [name for name, dtype in df.dtypes if dtype in ("string", "int")]
    options = {
        "use_dictionary": dictionary_cols,
        "store_schema": False,
        "write_page_checksum": True,
    }

    # Nested functions are pickled by value, so executors do not need this library installed.
    def format_partition_folder(key: str, value: str | None) -> str:
        escaped = re.sub(
            r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
            lambda match: f"%{ord(match[0]):02X}",
            value or "",
        )
        return f"{key}={escaped or NULL_PARTITION_VALUE}"

    def split_by_partition(batches: Iterator) -> Iterator[tuple]:
        from pyarrow.compute import run_end_encode

        for batch in batches:
            columns, data = {
                key: batch[key] for key in partition_cols
            }, batch.drop_columns(partition_cols)
            run_ends = {
                end
                for column in columns.values()
                for end in run_end_encode(column).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                path_parts = [
                    format_partition_folder(key, column[start].as_py())
                    for key, column in columns.items()
                ]
                yield path_parts, data[start:end]

    def write_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow.parquet import ParquetWriter

        attempt_id = uuid.uuid4().hex
        for file_index, (path_parts, slices) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            file = Path(
                root,
                f"_{attempt_id}",
                *path_parts,
                f"{prefix}-{file_index:05}-{attempt_id}.snappy.parquet",
            )
            file.parent.mkdir(parents=True, exist_ok=True)
            partition_batches = map(itemgetter(1), slices)
            row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
            with ParquetWriter(str(file), row_group[0].schema, **options) as writer:
                while row_group:
                    writer.write_table(pa.Table.from_batches(row_group))
                    row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
        yield pa.RecordBatch.from_pydict({"attempt": [attempt_id]})

    string_keyed_df = df.withColumns(
        {key: col(key).cast("string") for key in partition_cols}
    )
    for (attempt_id,) in string_keyed_df.mapInArrow(
        write_batches, "attempt string"
    ).collect():
        storage.move_contents(f"{path}/_{attempt_id}", path)
