"""Pipeline that converts raw documents into training-ready token IDs.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the `documents` schema. Each stage's output is materialized as Parquet in shared
storage before the next starts, so losing an executor only reruns its in-flight tasks.

Unless documented otherwise, every stage processes full texts, returns empty output for empty
input, and treats duplicate rows identically. Extra columns, regardless of name, pass through all
but the last stage. A null `lang` only excludes the row from the language references; a null
`source` or `n_chars` has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.bpe import encode_documents
from ludolake.llm.decontamination import drop_contaminated
from ludolake.llm.jaccard import JaccardJoin
from ludolake.llm.jobs import WORD_TOKENIZER
from ludolake.llm.language import (
    filter_by_language_confidence,
    build_language_references,
)
from ludolake.llm.privacy import ENTITY_TYPES, SECRET_ENTITY_TYPE, Sanitizer
from ludolake.llm.tables import read_corpus_table, tokenizer_path
from ludolake.sources.storage import materialize, release_materialized, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labelled language."""
    return filter_by_language_confidence(docs, build_language_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest doc_id per near-duplicate cluster.

    Clusters are linked by at least 80% Jaccard similarity of five-word shingles. Texts with no
    words and rows with a null ID are never treated as duplicates.
    """
    return JaccardJoin(shingle_words=5, min_percent=80).keep_one_of_each(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, PII and text that would reveal it, without dropping any rows.

    `n_chars` is recomputed. A null text stays null and gets a null `n_chars`.
    """
    masked = Sanitizer(kinds=(*ENTITY_TYPES, SECRET_ENTITY_TYPE)).sanitize(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, lang, source, n_tokens, ids).

    A null or empty text produces no token IDs.
    """
    encoded = encode_documents(docs, tokenizer_path(WORD_TOKENIZER))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`.

    Empty input produces empty output. Intermediate results are cleaned up, so only the final
    output remains in shared storage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables() as retain:
            previous_docs, docs = docs, retain(
                materialize(stage(spark, docs, sf_dir), name)
            )
        release_materialized(previous_docs)
    return docs
