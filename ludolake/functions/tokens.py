"""Parsing and normalization of comma-separated string columns: languages and genres."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.expressions import map_lookup
from ludolake.presets import LANGUAGE_CODES

# Space and the control characters below it (0x00-0x20). Excludes the non-breaking space.
_TRIM_CHARS = "".join(chr(code) for code in range(0x20, -1, -1))


def split_tokens(text: Column) -> Column:
    """Split on commas, dropping trailing empty tokens but keeping leading and inner ones."""
    stripped = F.when(
        text.endswith(","), F.regexp_replace(text, r"(?<!,),++\z", "")
    ).otherwise(text)
    return F.split(stripped, ",")


def trim_tokens(tokens: Column) -> Column:
    """Strip spaces and control characters from both ends of each token."""
    return F.transform(tokens, lambda token: F.btrim(token, F.lit(_TRIM_CHARS)))


def map_token(token: Column, mapping: Mapping[str, str]) -> Column:
    """Map a token by exact key match, leaving unmatched tokens unchanged."""
    return F.coalesce(map_lookup(token, mapping), token)


def map_tokens(tokens: Column, mapping: Mapping[str, str]) -> Column:
    """Apply `map_token` to each token."""
    return F.transform(tokens, lambda token: map_token(token, mapping))


def join_tokens(tokens: Column) -> Column:
    """Join tokens with commas and no spaces. A null array stays null."""
    return F.array_join(tokens, ",")


def abbreviate_languages(
    languages: Column, codes: Mapping[str, str] = LANGUAGE_CODES
) -> Column:
    """Shorten 'English, French' to 'EN,FR' so that the list fits a warehouse column.

    Order, repeats and unknown names are kept, and null stays null.
    """
    return join_tokens(map_tokens(trim_tokens(split_tokens(languages)), codes))


def parse_language_names(languages: Column) -> Column:
    """Split a language list into trimmed, non-empty names, preserving order."""
    return F.array_remove(trim_tokens(split_tokens(languages)), "")


def normalize_languages(languages: Column, codes: Mapping[str, str]) -> Column:
    """Return the distinct languages in a list as codes, falling back to the name if unmapped."""
    return F.array_distinct(map_tokens(parse_language_names(languages), codes))


def genre_set(genre: Column) -> Column:
    """Return the distinct, trimmed, non-empty genres in a list."""
    return F.array_distinct(F.array_remove(F.split(F.trim(genre), " *, *"), ""))


def main_genre(genre: Column) -> Column:
    """Return the first genre in a list, or null if that entry is empty."""
    return F.nullif(F.trim(F.substring_index(genre, ",", 1)), F.lit(""))


def normalize_studio_name(name: Column) -> Column:
    """Trim and lowercase a studio name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
