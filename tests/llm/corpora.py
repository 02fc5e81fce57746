"""Small synthetic corpora and helpers for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \t and\r\nbreaks \n",
    "It's they'LL I'd 12345 3.14 -- ?!",
    "a <|endoftext|> b  <|endoftext|>c<|startoftext|> <s> </s> <unk> <0x0A>",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é ́x ǅ ﬁ",
    "no break  　 wide  \u0085 x  y \x1c z",
    "▁mark ▁ ▁▁ x▁ y",
    "日本語のテキストです。😀👍🏽 \U0010ffff \x00 nul",
    " " * 70 + "deep" + " " * 37,
    "a" * 1000 + " " + "ab" * 700 + " " + "=" * 300,
]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}


def make_random_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate a random word sequence that is unlikely to collide with that of another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with sequential IDs from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [row[column] for _, row in sorted(collect_by_doc_id(df).items())]


def read_texts(data_dir: str, table_name: str = "documents") -> list[str]:
    """Read a table's texts ordered by ID. IDs are sequential from 0."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])["text"].to_pylist()


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
