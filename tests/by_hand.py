"""Pure-Python reference implementations for parsing individual lines and language lists."""

import ast
import json
import re
import warnings

from ludolake.presets import LANGUAGE_CODES

_STRING_LITERAL_PATTERN = re.compile(r"""'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)\"""")


def _reject_constant(word: str):
    raise ValueError(word)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def abbreviate(languages: str | None) -> str | None:
    if languages is None:
        return None
    parts = languages.split(",")
    while parts and not parts[-1]:
        parts.pop()
    names = [part.strip("".join(map(chr, range(0x21)))) for part in parts]
    return ",".join(LANGUAGE_CODES.get(name, name) for name in names)


def read_without_loss(line: str) -> dict | None:
    """Parse the entire line as a JSON object or Python dict, ignoring one trailing comma."""
    if not line.startswith("{"):
        return None
    for parse in (_DECODER.decode, ast.literal_eval):
        try:
            with warnings.catch_warnings(action="ignore"):
                value = parse(line.removesuffix(","))
        except (ValueError, SyntaxError, TypeError):
            continue
        return value if isinstance(value, dict) else None
    return None


def read_as_json(line: str) -> dict | None:
    """Parse the JSON object at the start of the line, allowing single-quoted strings."""

    def to_double_quoted(literal: re.Match) -> str:
        content = literal[2] if literal[1] is None else literal[1]
        escapes = {"\\'": "'", '"': '\\"'}
        return (
            '"'
            + re.sub(r'\\.|"', lambda match: escapes.get(match[0], match[0]), content)
            + '"'
        )

    try:
        value, _ = _DECODER.raw_decode(
            _STRING_LITERAL_PATTERN.sub(to_double_quoted, line.lstrip())
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_integer(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
