"""Read the input tables and tokenizer files used by the corpus jobs."""

import os
from pathlib import Path
from posixpath import join
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from ludolake.sources.storage import get_file_sizes

# A file in this size range usually has a single row group, so only one task would process it.
_REPARTITION_FILE_SIZE_RANGE = range(4 << 20, 64 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark` (items to exclude) or `labels` (for a subset of documents).

    A table stored as a single 4-64 MiB file is repartitioned to use all cores.
    """
    path = join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    file_sizes = get_file_sizes(spark, path)
    if len(file_sizes) == 1 and file_sizes[0] in _REPARTITION_FILE_SIZE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file from a local path on the driver or from any URI that Spark supports."""
    if not urlparse(path).scheme:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first().content)
