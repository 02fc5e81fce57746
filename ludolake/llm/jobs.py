"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.alignment import AlignmentIndex
from ludolake.llm.bpe import encode_and_decode
from ludolake.llm.decontamination import find_contamination
from ludolake.llm.expressions import text_or_empty
from ludolake.llm.jaccard import JaccardJoin
from ludolake.llm.language import identify_languages, build_language_references
from ludolake.llm.licenses import train_classifier
from ludolake.llm.packing import SequencePacker
from ludolake.llm.privacy import ENTITY_TYPES, Sanitizer
from ludolake.llm.quality import apply_rules, learn_rules
from ludolake.llm.sharding import assign_shards, document_size
from ludolake.llm.tables import read_corpus_table, tokenizer_path
from ludolake.llm.token_counts import count_tokens
from ludolake.llm.token_store import TokenStore
from ludolake.sources.storage import resolve_output_path

STORE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
SHARDS = 8


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256_of_joined(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    id_arrays = ids.to_numpy(zero_copy_only=False)
    return pa.array(
        [zlib.crc32(row.astype("<u4").tobytes()) for row in id_arrays], pa.int64()
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return offsets and checksums."""
    store = TokenStore(spark, resolve_output_path(spark, output_dir, "token_store"))
    stored = store.write(
        _read_texts(spark, data_dir), tokenizer_path(STORE_TOKENIZER)
    ).read()
    checksum = F.arrow_udf(_crc32_of_ids, "long")("ids").alias("ids_crc32")
    return stored.select("doc_id", "start", "n_tokens", checksum, "frame_bytes")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license, confirmed families and unconfirmed notice count."""
    texts = _read_texts(spark, data_dir)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return (
        train_classifier(texts)
        .scan(texts)
        .select(
            "doc_id",
            "license",
            "probability",
            F.array_join("licenses", ",").alias("licenses"),
            F.array_join(confirmed["paragraph"].cast("array<string>"), ",").alias(
                "paragraphs"
            ),
            (F.size("findings") - F.size(confirmed))
            .cast("long")
            .alias("n_unconfirmed"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the rules learned from `labels`."""
    texts = _read_texts(spark, data_dir)
    rules = learn_rules(texts, read_corpus_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_rules(texts, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and length."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumns(
        {"size": document_size(), "text_crc32": F.crc32(text_or_empty())}
    )
    dimensions = {
        "lang": F.col("lang"),
        "source": F.col("source"),
        "length": F.log("size"),
    }
    return assign_shards(documents, dimensions, shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    decoded = encode_and_decode(
        _read_texts(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_joined(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard threshold."""
    jaccard_join = JaccardJoin(shingle_words=4, min_percent=85)
    return jaccard_join.classes(_read_texts(spark, data_dir)).drop("n_rows")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using references built from an 80% training split.

    The remaining documents, and any with a null ID, are flagged as `held_out`.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    references = build_language_references(documents.filter(~held_out))
    predictions = identify_languages(documents.select("doc_id", "text"), references)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path(PIECE_MODEL))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, and the spans of PII and text that reveals it."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    type_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return (
        Sanitizer()
        .find(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            *(
                F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
                for name in type_names
            ),
            F.sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with benchmark 10-grams and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_joined(F.col("item_ids"), ",").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the two tokenizations of each document and score how common its alignment links are."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    index = AlignmentIndex(
        spark, resolve_output_path(spark, output_dir, "alignment_index")
    )
    tokenizer_files = map(tokenizer_path, (STORE_TOKENIZER, PIECE_MODEL))
    scores = index.write(
        _read_texts(spark, data_dir), *tokenizer_files, keep=hash_groups
    ).scores()
    return scores.withColumn("groups_sha256", F.col("groups")).drop("groups")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    packer = SequencePacker(tokenizer_path(STORE_TOKENIZER), capacity=SEQUENCE_TOKENS)
    return packer.pieces(_read_texts(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
