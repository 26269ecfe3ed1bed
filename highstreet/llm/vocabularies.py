"""Locate tokenizer files and load their vocabularies."""

import json
import os
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` file as text. Defaults to the byte-level one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def read_word_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces of a WordPiece or byte-level vocabulary, excluding special tokens.

    Word-initial pieces start with a space; continuation pieces do not.
    """
    definition = json.loads(read_tokenizer_definition(path))
    model = definition["model"]
    special = {token["content"] for token in definition["added_tokens"]} | {
        model.get("unk_token")
    }
    tokens = [token for token in model["vocab"] if token not in special]
    if model["type"] == "WordPiece":
        prefix = model["continuing_subword_prefix"]
        pieces = (
            token[len(prefix) :] if token.startswith(prefix) else f" {token}"
            for token in tokens
        )
        return [piece.encode() for piece in pieces]
    if (definition["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "the vocabulary must be of the WordPiece or the byte-level kind"
        )
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    return [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens]
