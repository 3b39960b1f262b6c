"""Pack rows to keep repeated keys out of sorts and shuffles, and size partitions by row count.

A telemetry row is a few numeric values plus a series key of a few hundred bytes that many rows
share. A *pack* stores the key once and the values in arrays. Keys also compress so well that
partitions sized by shuffle bytes, as in adaptive query execution, get more rows than fit in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, expr, inline, lit, size

from rampline.functions.times import MINUTE, to_micros

ROWS_PER_TASK = 400_000
BYTES_PER_BLOCK = 32 * 2**20
PACK_INTERVAL = 10 * MINUTE


def stretch(time: str = "ts") -> Column:
    """Return the index of the ``PACK_INTERVAL`` bucket containing ``time``, used to split long series."""
    return expr(f"unix_micros({time}) div {to_micros(PACK_INTERVAL)}L")


def pack_blocks(
    df: DataFrame,
    *values: str,
    block_bytes: int = BYTES_PER_BLOCK,
    copies: str | None = None,
) -> DataFrame:
    """Collect the ``values`` columns into parallel arrays, grouping by all other columns.

    Each task packs one block of rows at a time, so there is no sort, spill or shuffle and no pack
    exceeds a block. Rows with the same key may therefore span several packs. If ``copies`` is set,
    rows are deduplicated within each block, and an extra array with that name holds their counts.
    """
    keys = [name for name in df.columns if name not in values]
    array_cols = [*values, copies] if copies else list(values)

    # These functions are nested so that they are serialized with the task closure.
    def encode_group_key(column: pa.Array) -> pa.Array:
        """Encode lists and maps as binary dictionary indices, since Arrow cannot group by them."""
        is_map = pa.types.is_map(column.type)
        if not is_map and not pa.types.is_list(column.type):
            return column
        children = [column.keys, column.items] if is_map else [column.values]
        encoded = [
            child.dictionary_encode(null_encoding="encode") for child in children
        ]
        indices = np.column_stack(
            [child.indices.to_numpy() for child in encoded]
        ).ravel()
        offsets = column.offsets.to_numpy() * (indices.itemsize * len(children))
        buffers = map(pa.py_buffer, [offsets, indices])
        binary_keys = pa.Array.from_buffers(pa.binary(), len(column), [None, *buffers])
        return pc.if_else(column.is_valid(), binary_keys, None)

    def group_row_indices(block: pa.RecordBatch, by: list[str]) -> pa.ListArray:
        key_arrays = {name: encode_group_key(block[name]) for name in by}
        groups = pa.table(key_arrays | {"_row": np.arange(len(block))}).group_by(
            by, use_threads=False
        )
        return groups.aggregate([("_row", "list")])["_row_list"].combine_chunks()

    def pack_block(block: pa.RecordBatch) -> pa.RecordBatch:
        if copies:
            duplicate_groups = group_row_indices(block, [*keys, *values])
            counts = pc.list_value_length(duplicate_groups)
            block = block.take(pc.list_element(duplicate_groups, 0)).append_column(
                copies, counts
            )
        groups = group_row_indices(block, keys)
        first_indices = pc.list_element(groups, 0)
        row_order = groups.values
        lists = [
            pa.ListArray.from_arrays(groups.offsets, block[v].take(row_order))
            for v in array_cols
        ]
        return pa.record_batch(
            [block[k].take(first_indices) for k in keys] + lists, [*keys, *array_cols]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield pack_block(pa.concat_batches(buffered))
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pack_block(pa.concat_batches(buffered))

    with_counts = df.withColumn(copies, lit(1)) if copies else df
    schema_df = with_counts.select(
        *keys, *[array(name).alias(name) for name in array_cols]
    )
    return df.mapInArrow(pack_partition, schema_df.schema.toNullable())


def pack_by_interval(df: DataFrame, *values: str) -> DataFrame:
    """Apply ``pack_blocks`` to ``ts`` and ``values``, keeping each pack within one ``PACK_INTERVAL``."""
    return pack_blocks(df.withColumn("_stretch", stretch()), "ts", *values).drop(
        "_stretch"
    )


def unpack(packs: DataFrame, *values: str) -> DataFrame:
    """Explode the packed ``values`` arrays back into individual rows."""
    other_cols = [name for name in packs.columns if name not in values]
    return packs.select(*other_cols, inline(arrays_zip(*values)))


def count_packed_rows(packs: DataFrame, column: str = "ts") -> int:
    """Return the unpacked row count of ``packs``, which should be stored or materialized."""
    return packs.agg(F.sum(size(column))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int | None:
    """Return the partition count for ``n_rows``, or None to let Spark decide for small inputs."""
    if n_rows <= ROWS_PER_TASK:
        return None
    return max(
        -(-n_rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``n_rows`` downstream."""
    n_partitions = estimate_num_partitions(df, n_rows)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
