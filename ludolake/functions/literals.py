"""Parsing of records landed as Python dict literals, one per line.

Most lines differ from JSON only in quoting and in None, True and False, and are converted in the
JVM. The rest fall back to `ast.literal_eval`, which never executes code.
"""

import ast
import json
import math
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.json_text import is_json_object, normalize_json_quotes

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PYTHON_TO_JSON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}

# Match only strings whose escape sequences mean the same in Python and JSON.
_ESCAPE_PATTERN = r"""\\[\\'"nrtu]"""
_STRING_PATTERN = (
    rf"""'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\]++|{_ESCAPE_PATTERN})*+\""""
)
_SIMPLE_LITERAL_PATTERN = (
    rf"\A(?:{_STRING_PATTERN}|[-0-9.,: \[\]{{}}]++|None|True|False)*+\z"
)


def is_record_start(line: Column) -> Column:
    """Check whether the line could be a record. Indented lines are never records."""
    return line.startswith("{")


def strip_trailing_comma(line: Column) -> Column:
    """Remove a single trailing comma (the record separator), if present."""
    return F.when(line.endswith(","), F.left(line, F.length(line) - 1)).otherwise(line)


def _replace_constants(text: Column) -> Column:
    for keyword, json_keyword in _PYTHON_TO_JSON_CONSTANTS.items():
        unquoted_pattern = (
            rf"""\G((?:{_STRING_PATTERN}|[^'"{keyword[0]}]++)*+){keyword}"""
        )
        text = F.regexp_replace(text, unquoted_pattern, f"$1{json_keyword}")
    return text


def simple_literal_to_json(text: Column) -> Column:
    """Convert a JSON object or simple dict literal to standard JSON; null for anything else."""
    has_constant = (
        text.contains("None") | text.contains("True") | text.contains("False")
    )
    json_like = F.when(has_constant, _replace_constants(text)).otherwise(text)
    return F.when(~text.startswith("{'") & is_json_object(text), text).when(
        text.rlike(_SIMPLE_LITERAL_PATTERN), normalize_json_quotes(json_like)
    )


def _to_json_serializable(value: object) -> object:
    if isinstance(value, dict):
        return {str(key): _to_json_serializable(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_serializable(item) for item in value]
    if isinstance(value, set):
        return [_to_json_serializable(item) for item in sorted(value, key=repr)]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def _literal_to_json(text: str) -> str | None:
    try:
        value = ast.literal_eval(text)
        return (
            json.dumps(_to_json_serializable(value), default=repr)
            if isinstance(value, dict)
            else None
        )
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None


def _literals_to_json(texts: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore"):
        records = [
            _literal_to_json(text) if text else None for text in texts.to_pylist()
        ]
    return pa.array(records, pa.string())


def python_literal_to_json(text: Column) -> Column:
    """Convert any dict literal to standard JSON using a Python UDF; null for anything else."""
    return F.arrow_udf(_literals_to_json, "string")(text)
