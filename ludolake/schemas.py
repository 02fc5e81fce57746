"""Schemas for the API fields and the stored tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXT_ARRAY = ArrayType(StringType())
TIMESTAMP = TimestampType()


def struct(fields: Mapping[str, DataType]) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields present in every detail record. Prices and discounts stay strings because the API also sends
# non-numeric values. Tags stay a JSON string because they can be an object or an empty array.
API_FIELDS = {
    "appid": LONG,
    "title": TEXT,
    "developer": TEXT,
    "publisher": TEXT,
    "genre": TEXT,
    "owners": TEXT,
    "positive": LONG,
    "negative": LONG,
    "playtime": LONG,
    "ccu": LONG,
    "list_price": TEXT,
    "price": TEXT,
    "discount": TEXT,
    "languages": TEXT,
    "tags": TEXT,
}

# Fields that only some detail records have.
OPTIONAL_FIELDS = {
    "mature": BOOLEAN,
    "rating": DOUBLE,
    "platforms": TEXT_ARRAY,
    "support": TEXT,
}

CURATED_FIELDS = {
    **{
        name: data_type
        for name, data_type in API_FIELDS.items()
        if name not in ("languages", "tags")
    },
    "languagesAbbs": TEXT,
}

WAREHOUSE_FIELDS = {**CURATED_FIELDS, "mature": BOOLEAN, "rating": DOUBLE}

TABLE_SCHEMAS = {
    "game_records": struct(
        {
            "record_id": LONG,
            "run_date": DATE,
            "fetched_at": TIMESTAMP,
            "arrived_at": TIMESTAMP,
            **API_FIELDS,
        }
    ),
    "api_responses": struct(
        {
            "response_id": LONG,
            "run_date": DATE,
            "url": TEXT,
            "fetched_at": TIMESTAMP,
            "elapsed_ms": LONG,
            "status": INT,
            "body": TEXT,
            "error": TEXT,
        }
    ),
    "landing_lines": struct(
        {"line_id": LONG, "run_date": DATE, "file_kind": TEXT, "value": TEXT}
    ),
    "id_lists": struct({"list_id": LONG, "run_date": DATE, "id_text": TEXT}),
    "game_reviews": struct(
        {
            "review_id": LONG,
            "appid": LONG,
            "created_at": TIMESTAMP,
            "updated_at": TIMESTAMP,
            "arrived_at": TIMESTAMP,
            "language": TEXT,
            "voted_up": BOOLEAN,
            "minutes_played": LONG,
            "review_text": TEXT,
        }
    ),
    "review_aspects": struct(
        {"label_id": LONG, "review_id": LONG, "aspect": TEXT, "tone": TEXT}
    ),
    "language_codes": struct({"language_name": TEXT, "code": TEXT}),
    "owner_buckets": struct({"label": TEXT, "bucket_rank": INT}),
    "quality_rules": struct(
        {
            "rule_id": LONG,
            "suite": TEXT,
            "rule_kind": TEXT,
            "column_name": TEXT,
            "lo": DOUBLE,
            "hi": DOUBLE,
            "allowed": TEXT_ARRAY,
            "mostly": DOUBLE,
            "note": TEXT,
        }
    ),
}


def get_api_field_types(*names: str) -> dict[str, DataType]:
    """Return the declared types of the given API fields."""
    field_types = API_FIELDS | OPTIONAL_FIELDS
    return {name: field_types[name] for name in names}


def build_record_schema(*names: str) -> StructType:
    """Build a schema that parses only the given API fields from a record."""
    return struct(get_api_field_types(*names))
