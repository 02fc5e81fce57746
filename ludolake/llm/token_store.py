"""Token id storage that compresses each document independently with a shared dictionary.

Short documents compress poorly on their own, and a single compressed stream does not allow random
access. A Zstandard dictionary trained on serialized id arrays supplies the context that each
document's frame lacks.

A store is a folder of three Parquet tables, so that Spark's commit protocol covers every file:

- `blocks`: the frames concatenated in ascending doc_id order, about 1 MB per row, with the
  dictionary hash and the frame offsets. A frame holds a document's ids as little-endian unsigned
  integers of `id_bytes` bytes.
- `index`: each document's block, the offset and length of its frame, and `start`, the number of ids
  before it in the store.
- `dictionary`: the dictionary, its SHA-256 and `id_bytes`. It is written last and marks the store
  as complete.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from posixpath import join

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.encoding import TokenIdSerializer
from ludolake.llm.tables import read_file
from ludolake.llm.tasks import WorkerSingleton, arrow_schema
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.joins import semi_join
from ludolake.sources.storage import materialize

_BLOCK_SCHEMA = (
    "part int, block int, dictionary_sha256 string, "
    "entries array<struct<doc_id: long, start: long, n_tokens: long, offset: int, length: int>>, "
    "frames binary"
)
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, frame_bytes int, ids array<int>"
)
_MAX_PARTS = 2_000_000
_SAMPLE_CHARACTERS = 4096
_MAX_PUSHDOWN_BLOCKS = 1000


def _zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _train_dictionary(
    documents: DataFrame,
    serializer: TokenIdSerializer,
    sample_documents: int,
    dictionary_bytes: int,
) -> bytes:
    """Train a dictionary on sampled text excerpts. Return empty bytes if there is too little data."""
    fraction = 2 * sample_documents / max(documents.count(), 1)
    is_sampled = F.pmod(F.xxhash64("doc_id"), 1 << 40) <= fraction * (1 << 40)
    n_starts = F.greatest(F.length("text") - _SAMPLE_CHARACTERS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", "text"), n_starts) + 1).cast("int")
    excerpts = documents.filter(is_sampled).select(
        F.substring("text", start, _SAMPLE_CHARACTERS).alias("text")
    )
    sample_df = (
        excerpts.dropna().orderBy(F.xxhash64("text"), "text").limit(sample_documents)
    )
    samples = list(
        serializer(pa.array([row.text for row in sample_df.collect()], pa.string()))
    )
    size = min(dictionary_bytes, sum(map(len, samples)) // 10)
    if size < 1024 or len(samples) < 20:
        return b""
    return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()


def _make_packer(
    worker_serializer: WorkerSingleton, dictionary: bytes, block_bytes: int
):
    schema = arrow_schema(_BLOCK_SCHEMA)
    sha256 = _sha256(dictionary)

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, bytearray]]:
        serializer = worker_serializer.get()
        compressor = zstandard.ZstdCompressor(dict_data=_zstd_dictionary(dictionary))
        entries, frames, start = [], bytearray(), 0
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), serializer(batch["text"])
            ):
                frame = compressor.compress(ids)
                n_tokens = len(ids) // serializer.id_bytes
                entries.append((doc_id, start, n_tokens, len(frames), len(frame)))
                frames += frame
                start += n_tokens
                if len(frames) >= block_bytes:
                    yield entries, frames
                    entries, frames = [], bytearray()
        if entries:
            yield entries, frames

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_id, (entries, frames) in enumerate(iter_blocks(batches)):
            values = partition_id, block_id, sha256, entries, bytes(frames)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema)

    return pack


def _sha256(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _make_unpacker(dictionary: bytes, id_bytes: int):
    schema = arrow_schema(_DOCUMENT_SCHEMA)
    sha256 = _sha256(dictionary)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=_zstd_dictionary(dictionary)
        )
        for block in (block for batch in batches for block in batch.to_struct_array()):
            if block["dictionary_sha256"].as_py() != sha256:
                raise ValueError("a block was compressed with another dictionary")
            entries, frames = block["entries"].values, block["frames"].as_py()
            offsets, lengths = (
                entries.field(name).to_numpy() for name in ("offset", "length")
            )
            documents = [
                decompressor.decompress(frames[offset : offset + length])
                for offset, length in zip(offsets, lengths)
            ]
            counts = np.array([len(ids) // id_bytes for ids in documents], np.int64)
            flat_ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype(
                np.int32
            )
            ids = pa.ListArray.from_arrays(
                np.append(0, counts.cumsum()).astype(np.int32), flat_ids
            )
            starts = entries.field("start").to_numpy() + block["part_start"].as_py()
            yield pa.record_batch(
                [entries.field("doc_id"), starts, counts, lengths, ids], schema
            )

    return unpack


def _with_part_offsets(blocks: DataFrame) -> DataFrame:
    """Add `part_start`, the total number of token ids in all preceding partitions."""
    last_entry = F.element_at("entries", -1)
    totals = blocks.groupBy("part").agg(
        F.max(last_entry["start"] + last_entry["n_tokens"])
    )
    totals = sorted(collect_bounded(totals, "parts of a store", _MAX_PARTS))
    parts = pa.array([part for part, _ in totals], pa.int32())
    starts = pa.array([0, *accumulate(total for _, total in totals)][:-1], pa.int64())
    offsets = blocks.sparkSession.createDataFrame(
        pa.table({"part": parts, "part_start": starts})
    )
    return blocks.join(F.broadcast(offsets), "part")


@dataclass(frozen=True)
class TokenStore:
    """A token store in `folder`, which may be on any file system that Spark can access."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        eos_id: int = 0,
        sample_documents: int = 2000,
        dictionary_bytes: int = 1 << 16,
        block_bytes: int = 1 << 20,
    ) -> "TokenStore":
        """Encode each full `text` with the tokenizers library, append `eos_id`, and store the ids.

        The dictionary is trained on at most `sample_documents` texts, using excerpts of long ones.
        A null or empty text is stored as just the EOS id. Every row is stored: rows with the same
        `doc_id` are ordered by text hash, and rows with a null `doc_id` come first. Other columns
        are ignored, and empty input produces an empty store. Raises an error if the folder already
        contains a store.
        """
        documents = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        tokenizer_json = read_file(self.spark, tokenizer_file).decode()
        serializer = TokenIdSerializer(tokenizer_json, eos_id)
        dictionary = _train_dictionary(
            documents, serializer, sample_documents, dictionary_bytes
        )

        sort_keys = ["doc_id", F.xxhash64("text")]
        worker_serializer = WorkerSingleton(
            self.spark, TokenIdSerializer, tokenizer_json, eos_id
        )
        pack = _make_packer(worker_serializer, dictionary, block_bytes)
        ordered = documents.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        # Rows are large and already compressed, so limit each row group to a few rows.
        options = {
            "compression": "none",
            "parquet.enable.dictionary": "false",
            "parquet.block.size": 8 * block_bytes,
            "parquet.page.size.row.check.min": 1,
        }
        ordered.mapInArrow(pack, _BLOCK_SCHEMA).write.options(**options).parquet(
            self._path("blocks")
        )

        blocks = _with_part_offsets(self._blocks())
        entries = blocks.select("part", "block", "part_start", F.inline("entries"))
        index = entries.withColumn("start", F.col("start") + F.col("part_start")).drop(
            "part_start"
        )
        index.write.parquet(self._path("index"))

        header = (
            F.lit(dictionary),
            F.lit(_sha256(dictionary)),
            F.lit(serializer.id_bytes),
        )
        metadata = self.spark.range(0, 1, 1, 1).select(*header)
        metadata.toDF("dictionary", "sha256", "id_bytes").write.parquet(
            self._path("dictionary")
        )
        return self

    def _path(self, table: str) -> str:
        return join(self.folder, table)

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(self._path("blocks"))

    def index(self) -> DataFrame:
        """Return each document's location: part, block, offset, length, start and n_tokens."""
        return self.spark.read.parquet(self._path("index"))

    def read(self) -> DataFrame:
        """Decompress every document into a (doc_id, start, n_tokens, frame_bytes, ids) row."""
        return self._unpacked(_with_part_offsets(self._blocks()))

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Like `read`, but decompress only the documents whose `doc_id` is in `doc_ids`.

        If they span few blocks, predicate pushdown skips row groups that contain none of them.
        """
        locations = semi_join(self.index(), doc_ids.select("doc_id"))
        entries = F.collect_list(F.struct("doc_id", "start", "offset", "length")).alias(
            "entries"
        )
        by_block = materialize(
            locations.groupBy("part", "block").agg(entries), "wanted_frames"
        )
        blocks = self._blocks().drop("entries").withColumn("part_start", F.lit(0))
        block_keys = (
            by_block.select("part", "block").limit(_MAX_PUSHDOWN_BLOCKS + 1).collect()
        )
        if len(block_keys) <= _MAX_PUSHDOWN_BLOCKS:
            for name in ("part", "block"):
                blocks = blocks.filter(
                    F.col(name).isin([row[name] for row in block_keys])
                )
        return self._unpacked(blocks.join(by_block, ["part", "block"]))

    def _unpacked(self, blocks: DataFrame) -> DataFrame:
        dictionary, sha256, id_bytes = self.spark.read.parquet(
            self._path("dictionary")
        ).first()
        if _sha256(dictionary) != sha256:
            raise ValueError("the store's dictionary is damaged")
        return blocks.mapInArrow(
            _make_unpacker(bytes(dictionary), id_bytes), _DOCUMENT_SCHEMA
        )
