"""Text tokenization with a pretrained byte-level BPE vocabulary."""

import json
import os
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadwise.errors import InputError, MissingInput

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level BPE splits text into words with this pattern before applying merges.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_RUN_CHARS = 2000


def default_tokenizer_path() -> str:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if tokenizer_dir is None:
        raise MissingInput("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE)


def _unicode_to_bytes() -> dict[int, int]:
    """Map the placeholder code points in tokenizer files back to bytes.

    Printable bytes are stored as themselves, and the rest as code points starting at U+0100.
    """
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + index: byte for index, byte in enumerate(non_printable)}


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    preserves_text = not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not preserves_text
    ):
        raise InputError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
    vocab = model["vocab"]
    merge_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merge_ids != sorted(merge_ids):
        raise InputError("the tokenizer's ids must follow the order of its merges")
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _unicode_to_bytes()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _has_long_run(text: str) -> bool:
    chunk_ends = range(LONG_RUN_CHARS, len(text), LONG_RUN_CHARS)
    chunks = (text[end - LONG_RUN_CHARS : end] for end in chunk_ends)
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)


class Vocabulary:
    """A tokenizer loaded from a `tokenizers` file on the driver and broadcast to the executors.

    Token IDs match `Tokenizer.encode(text, add_special_tokens=False)`. Encoding uses tiktoken,
    which is four times as fast. It falls back to `tokenizers` for texts with a word or whitespace
    run thousands of characters long, where tiktoken is slow or overflows the stack.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            config_json = file.read()
        self._definition = spark.sparkContext.broadcast(config_json)
        self._merges = spark.sparkContext.broadcast(
            encoding := _build_tiktoken_encoding(json.loads(config_json))
        )
        tokens = encoding.decode_tokens_bytes(range(encoding.n_vocab))
        self._token_bytes = np.fromiter(map(len, tokens), np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition.value)

    def encode(self, text: str) -> np.ndarray:
        if _has_long_run(text):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._merges.value.encode_to_numpy(text, allowed_special="all")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points, widened to whole characters."""
        byte_lengths = self._token_bytes[self.encode(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_ends - byte_lengths] - 1, char_counts[byte_ends - 1]
