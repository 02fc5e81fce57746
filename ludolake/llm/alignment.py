"""Align two tokenizers over a corpus to learn a mapping between their tokens.

Tokenizer A is a byte-level tokenizer from the `tokenizers` library, and B is a SentencePiece model.
Both tokenize the same bytes: the text with a leading space. A *group* ends at each token boundary
shared by both. A *link* is a pair of A and B token occurrences whose byte spans overlap.

Links are stored in an inverted index. For each block of documents and each token id pair, there is
one document bitmap (bit plane) per bit of the per-document link count. The popcount of the planes'
union gives the pair's document count, and the weighted popcounts of the planes give its link count.
Scores are mapped back to documents through the same bitmaps, so each text is encoded only once.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from posixpath import join

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ludolake.llm.bitmaps import (
    DOCUMENTS_PER_BLOCK,
    POSITION_BITS,
    invert,
    weighted_counts,
)
from ludolake.llm.encoding import encode_each, load_tokenizer, splits_on_whitespace
from ludolake.llm.tables import read_file
from ludolake.llm.tasks import (
    WorkerSingleton,
    arrow_schema,
    to_flat_bytes,
    from_flat_bytes,
    run_starts,
    iter_text_slices,
    build_record_batch,
)
from ludolake.llm.words import WORD_BOUNDARY_MARKER, PieceEncoder, byte_level_char_map
from ludolake.operators.joins import lookup_join

_ID_BITS = 24
_BLOCK_BYTES = 3 << 20
_BLOCKS_PER_TASK = 1 << 24
_BROADCAST_PAIRS = 2_000_000

_COUNT_COLUMNS = "n_a", "n_b", "n_groups", "n_links"

# Each row is either a document at position `place` in a block, or that block's postings for (a, b).
_INDEX_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups string, a int, b int, n_documents long, planes array<binary>"
)


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()


class _TokenBatch:
    """One tokenizer's token ids and token byte lengths for a batch of strings."""

    def __init__(self, encoded: Iterable[bytes], vocabulary: pa.Array):
        data, offsets = to_flat_bytes(pa.array(encoded, pa.large_binary()))
        self._ids = data.view(np.int32)
        self._counts = np.diff(offsets) // 4
        decoded, ends = to_flat_bytes(vocabulary.take(self._ids))
        self._sizes = np.diff(ends)
        self.spelled = from_flat_bytes(decoded, ends[offsets // 4])

    def by_byte(self, string_mask: np.ndarray) -> np.ndarray:
        """Return `token_id << 1 | is_token_start` for each byte of the selected strings."""
        token_mask = np.repeat(string_mask, self._counts)
        sizes = self._sizes[token_mask]
        codes = np.repeat(self._ids[token_mask] << 1, sizes)
        codes[sizes.cumsum() - sizes] |= 1
        return codes


class TokenAligner:
    """Finds token links in text order. Each side is encoded as in `_TokenBatch.by_byte`."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self._a = load_tokenizer(tokenizer_json)
        self._b = SentencePieceProcessor(model_proto=model)
        self._a.encode_special_tokens = True
        self._last_space = self._b.encode("a ")[len(self._b.encode("a")) :]

        char_map = byte_level_char_map()
        a_ids = range(max(self._a.get_vocab().values()) + 1)
        a_tokens = (self._a.id_to_token(a) or "" for a in a_ids)
        a_bytes = [
            token.translate(char_map).encode("latin-1", "replace") for token in a_tokens
        ]
        b_bytes = [_piece_bytes(self._b, b) for b in range(len(self._b))]
        self._vocabularies = [
            pa.array(tokens, pa.large_binary()) for tokens in (a_bytes, b_bytes)
        ]
        self._ids = max(len(a_bytes), len(b_bytes))
        if self._ids > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have up to {1 << _ID_BITS} ids")
        prefixed_ids = (
            f"{prefix}{i}" for prefix in (",", ";", "|", "") for i in range(self._ids)
        )
        self._marked_ids = pa.array(prefixed_ids, pa.large_string())

        # If neither tokenizer merges a word with the following space, align each word only once.
        by_word = splits_on_whitespace(tokenizer_json) and not any(
            b" " in b.lstrip(b" ") for b in b_bytes
        )
        self._by_piece = PieceEncoder(self._align, blanks=b" " if by_word else b"")

    def _align(self, pieces: list[str]) -> pa.Array:
        """Return each space-prefixed string's links, or one -1 link if it fails to round-trip."""
        b_ids = (
            array("i", self._b.encode(piece[1:]) or self._last_space)
            for piece in pieces
        )
        encoded = encode_each(self._a, pieces), map(array.tobytes, b_ids)
        token_batches = list(map(_TokenBatch, encoded, self._vocabularies))
        expected = pa.array(pieces, pa.large_string()).cast(pa.large_binary())
        is_valid = np.logical_and(
            *(pc.equal(batch.spelled, expected) for batch in token_batches)
        )

        a, b = (batch.by_byte(is_valid) for batch in token_batches)
        starts = np.flatnonzero((a | b) & 1)
        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(expected).to_numpy() * is_valid)
        )
        offsets = np.searchsorted(starts, byte_offsets)
        links = np.insert(
            np.column_stack([a[starts], b[starts]]), offsets[:-1][~is_valid], -1, axis=0
        )
        return from_flat_bytes(
            links.ravel(), 8 * (offsets + np.append(0, np.cumsum(~is_valid)))
        )

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of the A and B sides of all links, and per-text offsets into them."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        prefix = pc.if_else(pc.equal(texts, empty), empty, space)
        aligned = self._by_piece(pc.binary_join_element_wise(prefix, texts, empty))
        a, b = aligned.values.to_numpy().reshape(-1, 2).T
        offsets = aligned.offsets.to_numpy() // 2
        is_valid = np.diff(np.searchsorted(np.flatnonzero(a < 0), offsets)) == 0
        link_mask = np.repeat(is_valid, np.diff(offsets))
        return (
            a[link_mask],
            b[link_mask],
            np.append(0, np.cumsum(np.diff(offsets) * is_valid)),
        )

    def described(self, a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> dict:
        """Return each text's counts, and its groups serialized as `a1,a2|b1;a3|b2,b3`."""
        a_starts = np.flatnonzero(a & 1)
        b_starts = np.flatnonzero(b & 1)
        a_groups = np.flatnonzero(b[a_starts] & 1)
        b_groups = np.flatnonzero(a[b_starts] & 1)
        a_offsets = np.searchsorted(a_starts, offsets)
        b_offsets = np.searchsorted(b_starts, offsets)

        # A token's output position is its own index plus the other side's tokens emitted before it.
        codes = np.empty(len(a_starts) + len(b_starts), np.int32)
        a_group_ends = np.append(a_groups, len(a_starts))[1:]
        for ids, groups, shifts, prefix_index in (
            (a[a_starts] >> 1, a_groups, b_groups, 1),
            (b[b_starts] >> 1, b_groups, a_group_ends, 2),
        ):
            ids[groups] += prefix_index * self._ids
            codes[
                np.arange(len(ids))
                + np.repeat(shifts, np.diff(groups, append=len(ids)))
            ] = ids
        text_offsets = a_offsets + b_offsets
        codes[text_offsets[:-1][np.diff(text_offsets) > 0]] += 2 * self._ids
        data, ends = to_flat_bytes(self._marked_ids.take(codes))
        counts = map(
            np.diff,
            (a_offsets, b_offsets, np.searchsorted(a_groups, a_offsets), offsets),
        )
        return dict(
            zip(_COUNT_COLUMNS, counts),
            groups=from_flat_bytes(data, ends[text_offsets]),
        )


def _make_indexer(aligner: WorkerSingleton):
    schema = arrow_schema(_INDEX_SCHEMA)

    def index_block(
        block_id: int, documents: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        a, b, offsets = aligner.get().links(documents["text"])
        positions = np.arange(len(documents), dtype=np.int16)
        columns = {
            "block": np.full(len(positions), block_id),
            "place": positions,
            "doc_id": documents["doc_id"],
        }
        yield build_record_batch(
            schema, columns | aligner.get().described(a, b, offsets)
        )

        pairs = (a >> 1).astype(np.int64) << _ID_BITS | b >> 1
        pairs, n_documents, n_links, planes = invert(
            pairs, np.repeat(positions, np.diff(offsets))
        )
        a, b = np.divmod(pairs, 1 << _ID_BITS)
        columns = {
            "block": np.full(len(pairs), block_id),
            "a": a,
            "b": b,
            "planes": planes,
        }
        yield build_record_batch(
            schema, columns | {"n_documents": n_documents, "n_links": n_links}
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
        for batch in batches:
            for chunk in map(
                batch.__getitem__, iter_text_slices(batch["text"], _BLOCK_BYTES)
            ):
                for start in range(0, len(chunk), DOCUMENTS_PER_BLOCK):
                    yield from index_block(
                        next(block_ids), chunk.slice(start, DOCUMENTS_PER_BLOCK)
                    )

    return index_partition


def _sum_link_weights(postings: DataFrame, **weights: Column) -> DataFrame:
    """Sum each per-pair weight over every document's links, keyed by document `number`."""
    names = list(weights)
    schema_ddl = ", ".join(f"{name} long" for name in ("number", *names))
    schema = arrow_schema(schema_ddl)

    def sum_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            offsets = [*run_starts(block_ids).tolist(), len(batch)]
            for start, end in zip(offsets, offsets[1:]):
                rows = batch[start:end]
                sums = np.array(
                    [
                        weighted_counts(rows["planes"], rows[name].to_numpy())
                        for name in names
                    ]
                )
                positions = np.flatnonzero(sums.any(axis=0))
                doc_numbers = block_ids[start] << POSITION_BITS | positions
                yield pa.record_batch([doc_numbers, *sums[:, positions]], schema)

    weight_cols = (weight.cast("long").alias(name) for name, weight in weights.items())
    partials = postings.select("block", "planes", *weight_cols).mapInArrow(
        sum_by_block, schema_ddl
    )
    return partials.groupBy("number").agg(*(F.sum(name).alias(name) for name in names))


@dataclass(frozen=True)
class AlignmentIndex:
    """Token alignment index stored in `folder`, on any file system accessible to Spark."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        model_file: str,
        keep: Callable[[Column], Column] = lambda groups: groups,
    ) -> "AlignmentIndex":
        """Align each full `text`, and write the alignments, bitmaps and pair counts.

        `keep` transforms a document's groups before they are stored, as they are several times the
        size of its text. Special token strings are treated as plain text. A text has no tokens if
        it is null or empty, or fails to round-trip through either tokenizer. Each row is a separate
        document, even with a duplicate or null `doc_id`. Other columns are ignored, and empty input
        produces an empty index. Raises an error if the folder already contains an index.
        """
        tokenizer_json, model = (
            read_file(self.spark, path) for path in (tokenizer_file, model_file)
        )
        aligner = WorkerSingleton(
            self.spark, TokenAligner, tokenizer_json.decode(), model
        )
        texts = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        index_df = texts.mapInArrow(_make_indexer(aligner), _INDEX_SCHEMA)
        stored_groups = F.when(F.col("place").isNotNull(), keep(F.col("groups")))
        # One task writes a block's documents and its bitmaps, so that a retry replaces both.
        index_df.withColumn("groups", stored_groups).write.parquet(
            join(self.folder, "blocks")
        )

        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_links"))
        self._postings().groupBy("a", "b").agg(*sums).write.parquet(
            join(self.folder, "pairs")
        )
        return self

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(join(self.folder, table))

    def _postings(self) -> DataFrame:
        return self._read("blocks").filter(F.col("a").isNotNull())

    def _documents(self) -> DataFrame:
        doc_number = (F.shiftleft("block", POSITION_BITS) + F.col("place")).alias(
            "number"
        )
        documents = self._read("blocks").filter(F.col("place").isNotNull())
        return documents.select(doc_number, "doc_id", *_COUNT_COLUMNS, "groups")

    def pairs(self) -> DataFrame:
        """Return (a, b, n_documents, n_links, is_best) for each linked pair of token ids.

        `is_best` flags the pair with the most links for each B id, including ties.
        """
        pairs = self._read("pairs")
        max_links = pairs.groupBy("b").agg(F.max("n_links").alias("most"))
        is_best = (F.col("n_links") == F.col("most")).alias("is_best")
        return lookup_join(pairs, max_links, ["b"]).select(*pairs.columns, is_best)

    def documents_linking(self, a: int, b: int) -> DataFrame:
        """Return (doc_id, n_links) for the documents that link token ids `a` and `b`."""
        postings = self._postings().filter((F.col("a") == a) & (F.col("b") == b))
        counts = _sum_link_weights(postings, n_links=F.lit(1))
        return (
            self._documents()
            .select("number", "doc_id")
            .join(counts, "number")
            .drop("number")
        )

    def scores(self) -> DataFrame:
        """Return (doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) per document.

        `n_best` counts the document's links whose pair is flagged `is_best`. `count_sum` sums each
        link's corpus-wide pair frequency. The pairs table is broadcast if it is small enough;
        otherwise the bitmaps are shuffled for the join and then repartitioned by block.
        """
        postings = self._postings().select("block", "a", "b", "planes")
        pairs = self.pairs().drop("n_documents")
        if self._read("pairs").count() <= _BROADCAST_PAIRS:
            postings = postings.join(F.broadcast(pairs), ["a", "b"])
        else:
            postings = lookup_join(postings, pairs, ["a", "b"])
            postings = postings.repartition("block").sortWithinPartitions("block")
        sums = _sum_link_weights(
            postings, n_best=F.col("is_best"), count_sum=F.col("n_links")
        )
        scored = self._documents().join(sums, "number", "left").drop("number")
        return scored.fillna(0, ["n_best", "count_sum"])
