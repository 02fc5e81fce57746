"""Batch text encoding with the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ludolake.llm.tasks import to_python_list, iter_text_slices
from ludolake.llm.words import PieceEncoder

_PIECES_PER_BATCH = 1_000
_PUNCTUATION = b".,!?:;"


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation, padding or parallelism (each task has only one core)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    """Yield each text's token IDs as native 32-bit integers, without adding special tokens."""
    for start in range(0, len(texts), _PIECES_PER_BATCH):
        batch = texts[start : start + _PIECES_PER_BATCH]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield array("i", encoding.ids).tobytes()


def splits_on_whitespace(definition: str) -> bool:
    """Return whether this is a standard byte-level tokenizer that can encode pieces separately."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_supported = not any(
        token["lstrip"] or token["rstrip"] or len(token["content"].split()) > 1
        for token in config["added_tokens"]
    )
    byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_text = (
        not pre_tokenizer.get("add_prefix_space") and not config["normalizer"]
    )
    return byte_level and preserves_text and added_tokens_supported


class TokenIdSerializer:
    """Serializes each text's token IDs, followed by `end_id`, as little-endian unsigned integers.

    Each ID takes `id_bytes` bytes, which defaults to 2 if all IDs fit and to 4 otherwise.
    """

    def __init__(self, definition: str, end_id: int, id_bytes: int | None = None):
        tokenizer = load_tokenizer(definition)
        fits_uint16 = max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        self.id_bytes = id_bytes or (2 if fits_uint16 else 4)
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._encode = partial(encode_each, tokenizer)
        self._pieces = None
        if splits_on_whitespace(definition):
            # Words also end at punctuation, so 'word,' and 'word.' can reuse the IDs of 'word'.
            added_text = "".join(
                token["content"] for token in json.loads(definition)["added_tokens"]
            )
            self._pieces = PieceEncoder(
                self._encode, marks=_PUNCTUATION.translate(None, added_text.encode())
            )

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for row_slice in iter_text_slices(texts):
            batch = texts[row_slice].fill_null("")
            if self._pieces:
                id_arrays = self._pieces(batch).to_numpy(zero_copy_only=False)
            else:
                id_arrays = (
                    np.frombuffer(ids, np.int32)
                    for ids in self._encode(to_python_list(batch))
                )
            yield from (
                ids.astype(f"<u{self.id_bytes}").tobytes() + self._end
                for ids in id_arrays
            )
