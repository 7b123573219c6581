"""Sequence packing: concatenate tokenized documents and split into fixed-length training sequences.

The first pass tokenizes each partition, records each document's local offset and materializes the
result. A prefix sum over the partitions' token counts gives their global offsets, and the second
pass splits documents at sequence boundaries. Tokens are never shuffled, and offsets are
materialized with the tokens, so task retries cannot change them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
)

from platelake.functions.evaluation import let
from platelake.llm.batches import chunks, iter_and_release_memory
from platelake.llm.columns import text_or_empty
from platelake.llm.tokens import ID_TYPE, Encoder, Vocabulary
from platelake.operators.joins import broadcast_if_small
from platelake.runtime import materialize

SEQUENCE_LENGTH = 4096

_CHUNK_BYTES = 4 * 2**20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences of `length` tokens, returning one row per document piece.

    - `doc_id`, `doc_tokens`: the document's key and token count, including the end token.
    - `start`, `length`, `ids`: the piece's span within the document, and its token IDs as bytes.
    - `sequence_id`, `offset`: its position in the output. Only the last sequence can be partial.

    Documents are packed in input order, including rows with null or duplicate keys. A null or empty
    text produces only the end token. Other columns are dropped, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError(f"a sequence needs at least one token, not {length}")
    texts = docs.select(col(key).alias("doc_id"), text_or_empty(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})
    key_type = texts.schema["doc_id"].dataType.simpleString()
    encoded = texts.mapInArrow(
        partial(_encode_partition, shared),
        f"doc_id {key_type}, ids binary, doc_tokens bigint, local_offset bigint",
    )
    materialized_docs = materialize(encoded.withColumn("part", spark_partition_id()))

    # The unpartitioned window is safe because it processes only one row per input partition.
    partition_totals = materialized_docs.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    partition_offsets = materialize(
        partition_totals.select("part", preceding_tokens.alias("part_offset"))
    )

    with_offsets = materialized_docs.join(broadcast_if_small(partition_offsets), "part")
    pieces = _split_into_pieces(
        col("part_offset") + col("local_offset"), col("doc_tokens"), length
    )
    return with_offsets.select("doc_id", "doc_tokens", inline(pieces))


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `length`, `n_tokens` and `boundaries`.

    Each group has at most `length` pieces, regardless of document sizes.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array([padding_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda record: record.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(Vocabulary(**shared.value["vocabulary"]))
    token_offset = 0
    for batch in iter_and_release_memory(batches):
        row_offset = 0
        for texts in chunks(batch["text"], _CHUNK_BYTES):
            ids = shared.value["encoder"].encode(texts)
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "ids": ids,
                    "doc_tokens": token_counts,
                    "local_offset": token_offset
                    + np.cumsum(token_counts)
                    - token_counts,
                }
            )
            row_offset += len(texts)
            token_offset += token_counts.sum()


def _split_into_pieces(doc_offset: Column, n_tokens: Column, length: int) -> Column:
    """Split a document of `n_tokens` tokens at sequence boundaries, given its global offset."""

    def get_sequence_id(offset: Column) -> Column:
        return call_function("div", offset, lit(length))

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        start = greatest(doc_offset, sequence_id * length)
        size = least(doc_offset + n_tokens, (sequence_id + 1) * length) - start
        piece_ids = substr(
            ids, (start - doc_offset) * ID_TYPE.itemsize + 1, size * ID_TYPE.itemsize
        )
        return struct(
            (start - doc_offset).alias("start"),
            size.alias("length"),
            piece_ids.alias("ids"),
            sequence_id.alias("sequence_id"),
            (start - sequence_id * length).alias("offset"),
        )

    sequence_ids = sequence(
        get_sequence_id(doc_offset), get_sequence_id(doc_offset + n_tokens - 1)
    )
    return let(
        col("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_piece(ids, sequence_id)
        ),
    )
