"""Shared Spark helpers for the operators: checkpointing, size-checked broadcast joins and bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.llm.arrays import sizes_to_offsets
from matchlake.operators.joins import skew_safe_join
from matchlake.runtime import ScratchTable, estimate_size_bytes
from matchlake.session import set_default_arrow_batch_size, settings

BROADCAST_BYTES = 32 * 2**20
TEXT_BATCH_BYTES = 2**20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shuffle files are no longer needed once a result has been checkpointed.
_CHECKPOINT_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class CheckpointStore(ExitStack):
    """Checkpoints an operator's intermediate results to shared storage so they survive executor loss."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a scratch table that is deleted when the ``with`` block exits."""
        table = _write_scratch_table(df)
        self.callback(table.discard)
        return table.rows


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table in shared storage that is deleted when the application exits."""
    table = _write_scratch_table(df)
    table.discard_at_exit()
    return table.rows


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_key() -> Column:
    """Return a 64-bit hash of the full text, used as the key for joining results back to their rows."""
    return xxhash64(sanitize_text()).alias("text_key")


def unpack_document_columns(documents: DataFrame, *excluded: str) -> list[Column]:
    """Unpack the columns of ``documents``, except ``excluded``, from the ``document`` struct.

    The columns are nested in that struct to avoid name collisions.
    """
    return [
        col("document")[name].alias(name) for name in documents.drop(*excluded).columns
    ]


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if its files are small, else use a skew-safe shuffle join."""
    if estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_safe_join(df, lookup_df, keys, how)


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of about 1 MB, never splitting a text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in _batch_bounds(texts)]
        )

    set_default_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_batches, return_type)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to record batches holding about 1 MB of ``text``. ``func`` returns the output columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def apply_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _batch_bounds(batch["text"]):
                yield pa.record_batch(list(func(batch[start:end])), schema=arrow_schema)

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_batches, schema)


def cogroup_blocks(
    checkpoints: CheckpointStore,
    build_df: DataFrame,
    probe_df: DataFrame,
    row_weight: Column,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Cogroup ``build_df`` and ``probe_df`` by ``block`` and apply ``func`` to each pair of groups.

    A block's build side must be bounded in size. Its probe side can be any size, so probe rows are salted
    into buckets (``wave``) that are processed separately, with the build side replicated to each.
    ``row_weight`` is the fraction of a bucket's capacity that one probe row uses.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    bucket_counts = checkpoints.store(
        probe_df.groupBy("block").agg(ceil(F.sum(row_weight)).alias("waves"))
    )

    def group_by_salted_key(df: DataFrame, salt: Column):
        df = (
            join_lookup_table(df, bucket_counts, ["block"])
            .withColumn("wave", salt)
            .drop("waves")
        )
        return df.toDF(*df.columns).groupBy("block", "wave")

    def apply_to_cogroup(build_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        return pa.table(list(func(build_table, probe_table)), schema=arrow_schema)

    build_salts = explode(sequence(lit(0), col("waves") - 1))
    probe_salt = pmod(xxhash64(*probe_df.columns), "waves")
    cogrouped = group_by_salted_key(build_df, build_salts).cogroup(
        group_by_salted_key(probe_df, probe_salt)
    )
    return cogrouped.applyInArrow(apply_to_cogroup, schema)


def _write_scratch_table(df: DataFrame) -> ScratchTable:
    with settings(df.sparkSession, _CHECKPOINT_CONF):
        return ScratchTable(df)


def _batch_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    batch_ids = (
        sizes_to_offsets(np.asarray(pc.binary_length(texts)))[:-1] // TEXT_BATCH_BYTES
    )
    return pairwise([0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)])
