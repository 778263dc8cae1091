"""Loads a byte-level BPE tokenizer in the ``tokenizers`` JSON format and applies its normalizer and pre-tokenizer."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forkprint import filesystem
from forkprint.llm.bpe_trie import WORD_END
from forkprint.runtime import broadcast_arrays

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_FILE_CHARS = 64 << 20
# Prefix that distinguishes special tokens from words. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# A common config that lowercases and drops whitespace, so whitespace-delimited chunks can be split independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizer from a local path or URL (default: ``$TOKENIZER_DIR/word_bpe_49k.json``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    text = (
        filesystem.read_text(spark, path)
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    if len(text) > MAX_FILE_CHARS:
        raise ValueError(f"{path} is too large for a tokenizer.")
    return broadcast_arrays(spark, parse_tokenizer(text))


def parse_tokenizer(text: str) -> dict:
    """Parse tokenizer JSON into a plain dict for encoding and decoding. Truncation and padding are ignored."""
    config = json.loads(text)
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    decoder_type = (config.get("decoder") or {}).get("type")
    if (
        model["type"] != "BPE"
        or decoder_type not in (None, "ByteLevel")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    symbols = {byte: chr(codepoint) for codepoint, byte in _CODEPOINT_TO_BYTE.items()}
    symbols |= {
        byte + WORD_END: char + suffix for byte, char in symbols.items() if suffix
    }
    if not all(token in vocab for token in symbols.values()):
        raise ValueError("The vocabulary must have a token for every byte.")
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return {
        "symbol_tokens": {symbol: vocab[token] for symbol, token in symbols.items()},
        "merges": [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ],
        "specials": special_tokens,
        "spellings": {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        },
        "decodes_bytes": decoder_type == "ByteLevel",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": config.get("pre_tokenizer"),
    }


def bytes_of(spelling: str) -> bytes:
    """Convert a token string to bytes, falling back to UTF-8 if any character is outside the byte-level alphabet."""
    in_alphabet = all(ord(char) in _CODEPOINT_TO_BYTE for char in spelling)
    return (
        spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if in_alphabet
        else spelling.encode()
    )


class WordSplitter:
    """Normalizes text and pre-tokenizes it into words that BPE encodes independently."""

    def __init__(self, tokenizer: dict):
        steps = {step: tokenizer[step] for step in ("normalizer", "pre_tokenizer")}
        hf_tokenizer = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(tokenizer["specials"], key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._specials = special_tokens
        self._is_wordwise = (steps["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and (
            steps["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(regex.search(r"\s", token) for token in special_tokens)
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks at word boundaries. Short chunks repeat and only need pre-tokenizing once."""
        if self._is_wordwise:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(range(len(texts) + 1), texts)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Return the words of each chunk as bytes, with special tokens prefixed by ``SPECIAL_TOKEN_MARKER``.

        Printable Latin text is already in NFC and has the same case mappings in every Unicode version, so it can
        bypass the ``tokenizers`` library.
        """
        fast_path_mask = pc.and_(
            pc.match_substring_regex(chunks, "^[!-~¡-ɏ]*$"), self._is_wordwise
        )
        for token in self._specials:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, token)
            )
        find_words = regex.compile(_WORD_PATTERN).findall
        words = (
            find_words(chunk.lower()) if use_fast_path else self._library_words(chunk)
            for chunk, use_fast_path in zip(
                chunks.to_numpy(zero_copy_only=False),
                fast_path_mask.to_numpy(zero_copy_only=False),
            )
        )
        return pa.array(words, pa.list_(pa.binary()), size=len(chunks))

    def _library_words(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                words += [
                    bytes_of(word)
                    for word, _ in self._split(self._normalize(part))
                    if word
                ]
        return words
