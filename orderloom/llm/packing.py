"""Pack tokenised documents into training sequences, splitting only oversized documents (Ding et al., 2024)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bpe import ID_TYPE, pack_id, token_count
from orderloom.llm.columns import let
from orderloom.llm.configuration_lp import plan_bins
from orderloom.operators.lineup import DistributedWindow
from orderloom.runtime.scratch import create_local_df, staged

MAX_SEQUENCE_LENGTH = 2048
_RUN_SCHEMA = "length long, first_piece long, end_piece long, copies long, first_sequence long, first_offset long"


def split_into_chunks(
    encoded_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's packed ``token_ids`` and split them into chunks of at most ``capacity`` ids.

    The result has ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the chunk's ``token_ids``.
    Null or empty ids yield one chunk containing only the EOS id. Duplicate rows yield duplicate chunks.
    """

    def build_chunks(ids: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            chunk_tokens = F.substring(
                ids,
                (start * ID_TYPE.itemsize + 1).cast("int"),
                capacity * ID_TYPE.itemsize,
            )
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                chunk_tokens.alias("token_ids"),
            )

        return F.transform(
            F.sequence(F.lit(0), token_count(ids) - 1, F.lit(capacity)), build_chunk
        )

    ids_with_eos = F.concat(F.coalesce("token_ids", F.lit(b"")), F.lit(pack_id(eos_id)))
    chunks = encoded_df.select("doc_id", F.inline(let(ids_with_eos, build_chunks)))
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        token_count(F.col("token_ids")).alias("length"),
        "token_ids",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, bin-packing chunks contiguously into few sequences.

    The packing plan is computed from the ``length`` histogram. Chunks are then numbered by length,
    ``doc_id`` and ``piece`` in evenly sized partitions and mapped to the plan by row number, so a
    frequent length causes no task skew. Duplicate rows and null ids each get their own assignment.
    Both new columns are null if the length is null, below 1 or above ``capacity``.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    with staged(
        chunks.select(valid_length.alias("length"), F.struct("*").alias("row"))
    ) as staged_df:
        length_counts = np.zeros(capacity + 1, np.int64)
        for length, count in staged_df.groupBy("length").count().dropna().collect():
            length_counts[length] = count
        order = [F.col("length").asc_nulls_last(), "row.doc_id", "row.piece"]
        numbered_df = DistributedWindow.of(staged_df, order).ahead("number").rows()
    runs = create_local_df(chunks.sparkSession, _plan_runs(length_counts), _RUN_SCHEMA)
    in_run = F.col("number").between(F.col("first_piece"), F.col("end_piece") - 1)
    assigned_df = numbered_df.join(
        F.broadcast(runs), [numbered_df["length"] == runs["length"], in_run], "left"
    )
    return assigned_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in chunks.columns
            if name.lower() not in ("sequence_id", "offset")
        ),
        F.expr("first_sequence + (number - first_piece) div copies").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + F.expr("(number - first_piece) % copies") * runs["length"]
        ).alias("offset"),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with packed ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = (
        assigned_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _plan_runs(length_counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield a run of chunk row numbers per length and bin configuration. The capacity bounds the run count."""
    next_chunk = (length_counts.cumsum() - length_counts).tolist()
    sequence_id = 0
    for configuration, n_bins in plan_bins(length_counts).items():
        offset = 0
        for length, per_bin in Counter(configuration).items():
            yield length, next_chunk[length], next_chunk[
                length
            ] + n_bins * per_bin, per_bin, sequence_id, offset
            next_chunk[length] += n_bins * per_bin
            offset += length * per_bin
        sequence_id += n_bins
