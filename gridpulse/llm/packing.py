"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson 2001).

``tokenize_and_split`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence and an offset, and
``assemble_sequences`` concatenates the tokens.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, NumericType, StructType
from tokenizers import Tokenizer

from gridpulse.llm.batches import (
    limit_arrow_batch_size,
    broadcast_with_cloudpickle,
    apply_arrow_udf,
)
from gridpulse.llm.columns import sanitize_text
from gridpulse.llm.tokens import BatchEncoder, as_uint32_bytes
from gridpulse.session import get_task_count

CAPACITY = 2048
OPEN_BINS = 1024

# Shards are packed independently, and each leaves about one partially filled sequence.
DOCUMENTS_PER_SHARD = 8192

# Each shard is processed in runs sorted longest first, so short pieces arrive while long pieces' bins are still open.
RUNS_PER_SHARD = 4


class BestFitPacker:
    """Online best-fit bin packer with at most ``limit`` open bins.

    ``rooms`` is a bitmask in which bit ``n`` is set if an open bin has exactly ``n`` tokens of free space.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.rooms, self.by_room = 0, defaultdict(list)
        self.n_open = self.n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest bin that fits it, and return the bin id and the offset within that bin.

        If no bin fits, open a new one, first closing the fullest bin if the open-bin limit would be exceeded.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into sequences of {self.capacity}."
            )
        if fit_mask := self.rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if length < self.capacity and self.n_open == self.limit:
                self._take(_lowest_set_bit(self.rooms))
            free_space, bin_id = self.capacity, self.n_made
            self.n_made += 1
        if remaining := free_space - length:
            self.by_room[remaining].append(bin_id)
            self.rooms |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self.by_room[free_space].pop()
        if not self.by_room[free_space]:
            self.rooms ^= 1 << free_space
        self.n_open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    by_words: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and ``ids``,
    encoded as little-endian uint32. A null or empty text yields one piece containing only ``end_id``. Every row yields
    its own pieces, even if its id is null or duplicated. See ``BatchEncoder`` for ``by_words``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = broadcast_with_cloudpickle(
        docs.sparkSession, BatchEncoder(tokenizer, by_words)
    )
    end_token = end_id.to_bytes(4, "little")
    bytes_per_piece = 4 * capacity

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded_docs = (
            ids + end_token for ids in as_uint32_bytes(encoder.value(texts)).to_pylist()
        )
        pieces = [
            [
                ids[start : start + bytes_per_piece]
                for start in range(0, len(ids), bytes_per_piece)
            ]
            for ids in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    tokenized = docs.select(
        "doc_id",
        apply_arrow_udf(tokenize_batch, sanitize_text(), "array<binary>").alias(
            "pieces"
        ),
    )
    return tokenized.selectExpr(
        "doc_id", "posexplode(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        "length(ids) div 4 AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = CAPACITY,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    ``n_documents`` determines the number of shards, which avoids tokenizing again just for a count. Pieces are
    hash-partitioned by ``doc_id`` and ``piece``, so long documents and duplicate texts are spread across shards, and
    the result is independent of cluster configuration and row order. Ties in length are broken by ``doc_id``, and
    duplicate rows are packed separately. A piece with a null or zero length gets a null ``sequence_id`` and ``offset``.
    Each task holds only its open bins and one batch of rows in memory.
    """
    if open_bins < 1:
        raise ValueError("At least one bin must be open.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length) if length else (None, None)
                sequence_ids.append(bin_id * n_shards + shard if length else None)
                offsets.append(offset)
            placement_columns = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [batch["row"], *placement_columns],
                names=["row", "sequence_id", "offset"],
            )

    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    limit_arrow_batch_size(spark)
    n_shards = max(1, math.ceil(n_documents / DOCUMENTS_PER_SHARD))
    run_expr = f"pmod(xxhash64(doc_id, piece), {n_shards * RUNS_PER_SHARD})"
    # Break ties between rows with the same id on their numeric and binary columns, so task retries are deterministic.
    tiebreakers = [
        F.col("row")[f.name]
        for f in pieces.schema
        if isinstance(f.dataType, (NumericType, BinaryType))
    ]
    sorted_pieces = (
        pieces.selectExpr(
            "struct(*) AS row",
            f"{run_expr} div {RUNS_PER_SHARD} AS shard",
            f"{run_expr} AS run",
            "length",
        )
        .repartition(get_task_count(spark), "shard")
        .sortWithinPartitions("run", F.desc("length"), "row.doc_id", *tiebreakers)
    )
    output_schema = (
        StructType([sorted_pieces.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sorted_pieces.mapInArrow(pack_partition, output_schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and ``length`` and the ``doc_ids`` and ``offsets`` of its pieces.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids)))"
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
