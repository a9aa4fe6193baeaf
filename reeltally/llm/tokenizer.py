"""Load a pretrained byte-level BPE tokenizer from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, when
from tokenizers import Tokenizer

from reeltally.llm.batches import apply_batch_udf
from reeltally.llm.splitting import PreTokenizer, character_kinds

# Vocabularies encode bytes as visible characters: printable bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CODE_POINT = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class ByteBpe:
    """Byte-level BPE tokenizer loaded from ``path``. A bare file name is resolved against ``$TOKENIZER_DIR``.

    The file's truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str = "byte_bpe_50k.json"):
        file_path = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        self.definition = file_path.read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or model["type"] != "BPE"
            or model.get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer")
        self._vocabulary: dict[str, int] = model["vocab"]
        self._added: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }

    def splitter(self) -> PreTokenizer:
        return PreTokenizer(
            character_kinds(), tuple(token.encode() for token in self._added)
        )

    def words_of(self, text: Column) -> Column:
        """Pre-tokenize a text into words that are encoded independently. Concatenating them restores the text."""
        words = apply_batch_udf(
            self.splitter().split,
            "array<string>",
            make_valid_utf8(coalesce(text, lit(""))),
        )
        return when(text.isNotNull(), words)

    def pieces(self) -> pa.Table:
        """Return a table that maps each token ``id`` to its raw bytes in ``piece``."""
        code_point_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
        }
        base_tokens = (
            (piece, token_id)
            for piece, token_id in self._vocabulary.items()
            if piece not in self._added
        )
        pieces = {
            token_id: piece.translate(code_point_to_byte).encode("latin-1")
            for piece, token_id in base_tokens
        }
        pieces |= {token_id: token.encode() for token, token_id in self._added.items()}
        return pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )


def make_word_encoder(definition: str) -> Callable[[bytes], list[int]]:
    """Return a function that encodes one word from ``ByteBpe.words_of`` as token ids by applying the BPE merges."""
    tokenizer = Tokenizer.from_str(definition)
    added_token_ids = {
        token.content.encode(): [token_id]
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    tokenize = tokenizer.model.tokenize
    return lambda word: added_token_ids.get(word) or [
        token.id
        for token in tokenize(word.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
    ]
