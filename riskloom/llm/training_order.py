"""Write and read token sequences in training order, stored as fixed-stride shards.

A keyed Feistel network with cycle-walking (Black and Rogaway, 2002) derives each sequence's slot
from its id alone. Each slot range is written by one task to one file of raw token ids. A trainer
reads the files sequentially and needs only the next slot number to resume.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.binary_files import new_file, read_bytes, token_dtype
from riskloom.llm.bpe import Tokenizer, map_encoded
from riskloom.llm.frames import long_array
from riskloom.sources import files
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir

_FEISTEL_STEPS = 8
_BLOCK_LEVEL, _SEQUENCE_LEVEL = 5, 1
_ZSTD_MATCH_BYTES = 4
_BLOCK_BYTES = 2**19
_READ_BYTES = 8 * 2**20
_DOC_IDS_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence storage layout. ``end_id`` terminates each document and pads short sequences."""

    end_id: int
    sequence_tokens: int = 4096
    shard_sequences: int = 4096
    token_bytes: int = 2

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.token_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.shard_sequences)
        return f"shard-{shard:08d}.bin", row * self.stride


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def permute(indices: pa.Array, count: int, key: str) -> pa.Array:
    """Map each index through a keyed permutation of 0 to ``count`` - 1.

    The Feistel domain is rounded up to a power of four. Out-of-range results are permuted again
    (cycle-walking), which always terminates and takes fewer than four passes on average.
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    slots = indices.to_numpy().astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ _splitmix64(right ^ round_key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return pa.array(slots.astype(np.int64))


def concat_with_end_ids(
    ids: pa.Array, end_id: int, token_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token id lists, appending ``end_id`` to each.

    Return the stream in the storage dtype and the length of each list including its ``end_id``.
    """
    dtype = token_dtype(token_bytes)
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    if (
        flat_ids.min(initial=end_id) < 0
        or flat_ids.max(initial=end_id) > np.iinfo(dtype).max
    ):
        raise ValueError(
            f"A token id is null or does not fit in {token_bytes} unsigned bytes."
        )
    return np.insert(flat_ids.astype(dtype), np.cumsum(sizes), end_id), sizes + 1


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], layout: SequenceLayout
) -> Iterator[tuple[np.ndarray, list]]:
    """Pack one partition into sequences, yielding the tokens and document ids of each."""
    chunks = []
    doc_ids = []
    capacity = layout.sequence_tokens
    for batch in batches:
        stream, sizes = concat_with_end_ids(
            batch["ids"], layout.end_id, layout.token_bytes
        )
        for doc_id, remaining in zip(
            batch["doc_id"].to_pylist(), np.split(stream, np.cumsum(sizes))
        ):
            while len(remaining):
                chunks.append(remaining[:capacity])
                doc_ids.append(doc_id)
                remaining = remaining[capacity:]
                capacity = capacity - len(chunks[-1])
                if not capacity:
                    yield np.concatenate(chunks), doc_ids
                    chunks = []
                    doc_ids = []
                    capacity = layout.sequence_tokens
    if chunks:
        yield np.concatenate(chunks), doc_ids


def _make_compressor(level: int, size_hint: int) -> Callable[[bytes], bytes]:
    """Build a zstd compressor for about ``size_hint`` bytes of token ids.

    The minimum match length is short because even a repeated pair of ids is worth matching.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=size_hint, min_match=_ZSTD_MATCH_BYTES
    )
    return zstandard.ZstdCompressor(compression_params=params).compress


def _stage_sequence_blocks(
    documents: DataFrame, layout: SequenceLayout, tokenizer: Tokenizer | None
) -> tuple[DataFrame, int]:
    """Return checkpointed blocks of sequences and the total sequence count.

    Sequence ids are contiguous, and ``first`` is each block's starting id. Slots cannot be assigned
    until the count is known, so adjacent sequences are compressed together at this stage.
    """
    sequences_per_block = max(_BLOCK_BYTES // layout.stride, 1)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _make_compressor(_BLOCK_LEVEL, _BLOCK_BYTES)
        sequences = _pack_sequences(batches, layout)
        first_id = 0
        while block := list(islice(sequences, sequences_per_block)):
            tokens, doc_ids = zip(*block)
            yield pa.record_batch(
                {
                    "first": [first_id],
                    "doc_ids": pa.array([doc_ids], pa.list_(_DOC_IDS_TYPE)),
                    "compressed": [compress(np.concatenate(tokens).tobytes())],
                }
            )
            first_id += len(block)

    schema = "first long, doc_ids array<array<long>>, compressed binary"
    if tokenizer is None:
        packed = documents.select("doc_id", "ids").mapInArrow(pack_blocks, schema)
    else:
        packed = map_encoded(documents, tokenizer, pack_blocks, schema)
    packed = checkpoint_dataframe(packed.withColumn("part", F.spark_partition_id()))
    sizes = dict(packed.groupBy("part").agg(F.sum(F.size("doc_ids"))).collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
        ),
    ]
    first_id = F.get(long_array(offsets), "part") + F.col("first")
    return packed.select(first_id.alias("first"), "doc_ids", "compressed"), offsets[-1]


def _assign_slots(
    blocks: DataFrame, layout: SequenceLayout, n_sequences: int, key: str
) -> DataFrame:
    """Assign each sequence a ``slot`` and recompress it individually for the shuffle."""

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _make_compressor(_SEQUENCE_LEVEL, layout.stride)
        for batch in batches:
            for first_id, doc_ids, compressed in zip(*batch.columns):
                sequences = _split_bytes(
                    zstandard.decompress(compressed.as_py()), layout.stride
                )
                sequence_ids = pa.array(first_id.as_py() + np.arange(len(sequences)))
                sizes = [len(sequence) // layout.token_bytes for sequence in sequences]
                yield pa.record_batch(
                    {
                        "slot": permute(sequence_ids, n_sequences, key),
                        "sequence_id": sequence_ids,
                        "n_tokens": pa.array(sizes, pa.int32()),
                        "doc_ids": doc_ids.values,
                        "compressed": list(map(compress, sequences)),
                    }
                )

    schema = "slot long, sequence_id long, n_tokens int, doc_ids array<long>, compressed binary"
    return blocks.mapInArrow(unpack_blocks, schema)


def _split_bytes(data: bytes, stride: int) -> list[bytes]:
    return [data[offset : offset + stride] for offset in range(0, len(data), stride)]


def write_training_order(
    documents: DataFrame,
    output_dir: str,
    layout: SequenceLayout,
    key: str,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Write the ``ids`` of all documents as shuffled sequences, and return the stored index.

    If a tokenizer is given, ``text`` is encoded inline instead, which is cheaper than a separate step.

    The documents of each input partition are concatenated in order and split into sequences; only
    the partition's last sequence is padded. No tokens are dropped. Null and empty lists are written
    as a single ``end_id``, duplicate rows are kept, and empty input produces no shards. Output is
    byte-identical for the same partitions and key; a different key reorders the same sequences.

    The index has ``slot``, ``sequence_id``, ``n_tokens`` (excluding padding) and ``doc_ids``. The
    manifest is written last. An existing manifest raises ``FileExistsError``; incomplete output
    is overwritten.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    if files.exists(spark, f"{output_dir}/manifest/{files.SUCCESS_MARKER}"):
        raise FileExistsError(f"{output_dir} already holds a training order.")
    padding = (
        layout.end_id.to_bytes(layout.token_bytes, "little") * layout.sequence_tokens
    )

    def get_shard_name(batch: pa.RecordBatch) -> str:
        return layout.locate(batch["slot"][0].as_py())[0]

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard_batches in groupby(batches, get_shard_name):
            with new_file(f"{output_dir}/shards/{name}") as file:
                for batch in shard_batches:
                    for data in map(
                        zstandard.decompress, batch["compressed"].to_pylist()
                    ):
                        file.write(data + padding[len(data) :])
                    yield batch.drop_columns(["compressed"])

    blocks, n_sequences = _stage_sequence_blocks(documents, layout, tokenizer)
    sequences = _assign_slots(blocks, layout, n_sequences, key)
    shard_id = F.expr(f"int(slot DIV {layout.shard_sequences})")
    sharded = sequences.repartitionById(
        max(math.ceil(n_sequences / layout.shard_sequences), 1), shard_id
    )
    index = sharded.sortWithinPartitions("slot").mapInArrow(
        write_shards, sequences.drop("compressed").schema
    )
    index.write.mode("overwrite").parquet(f"{output_dir}/index")

    metadata = {**asdict(layout), "sequences": n_sequences}
    columns = (F.lit(value).alias(name) for name, value in metadata.items())
    manifest = spark.range(1, numPartitions=1).select(*columns)
    manifest.write.mode("overwrite").json(f"{output_dir}/manifest")
    return spark.read.schema(index.schema).parquet(f"{output_dir}/index")


def read_training_order(
    spark: SparkSession, input_dir: str, first_slot: int = 0
) -> DataFrame:
    """Read each ``slot`` and its raw ``tokens`` bytes, starting at ``first_slot``.

    Earlier slots are not read. A directory without a manifest is incomplete and raises
    ``FileNotFoundError``.
    """
    input_dir = resolve_output_dir(spark, input_dir)
    if not files.exists(spark, f"{input_dir}/manifest/{files.SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{input_dir} holds no finished training order.")
    metadata = spark.read.json(f"{input_dir}/manifest").first().asDict()
    n_sequences = metadata.pop("sequences")
    layout = SequenceLayout(**metadata)
    stride = layout.stride
    slots_per_shard = layout.shard_sequences
    slots_per_read = max(_READ_BYTES // stride, 1)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stop = min((shard + 1) * slots_per_shard, n_sequences)
            for start in range(
                max(shard * slots_per_shard, first_slot), stop, slots_per_read
            ):
                slots = np.arange(start, min(start + slots_per_read, stop))
                name, offset = layout.locate(start)
                data = read_bytes(
                    f"{input_dir}/shards/{name}", offset, len(slots) * stride
                )
                yield pa.record_batch(
                    {"slot": slots, "tokens": _split_bytes(data, stride)}
                )

    shards = range(
        first_slot // slots_per_shard, math.ceil(n_sequences / slots_per_shard)
    )
    shard_ids = spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    )
    return shard_ids.mapInArrow(read_shards, "slot long, tokens binary")
