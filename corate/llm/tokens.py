"""Token counts and token ids for byte-level BPE vocabularies in the ``tokenizers`` JSON format.

Texts are cut into chunks at places that always end a pre-token. Each distinct chunk of a block
is normalized and split once, and all the pre-tokens are merged together (see ``merging``).
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from corate.llm.arrays import lengths_to_offsets
from corate.llm.blocks import TextBlock, map_texts, expand_struct
from corate.llm.merging import MergeTable

# The larger a block, the more often its words repeat.
TOKEN_BLOCK_BYTES = 8 << 20

# The byte-level alphabet: printable bytes stand for themselves, the others for U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {b: b for b in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
# A word of basic Latin, Greek or Cyrillic letters is one pre-token and is already in form NFC.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-Ωα-ωЀ-џ"
# A chunk ends before one of these if an ASCII letter precedes it.
_CLOSING_PUNCTUATION = ".,;:!?\n"
# The text preparations for which the two shortcuts above are known to change nothing.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def _has_steps(config: dict, expected: list[dict]) -> bool:
    """Whether a tokenizer normalizes and splits texts by just these steps."""
    steps = []
    for stage, plural in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(plural, [config[stage]])
    return len(steps) == len(expected) and all(
        step.get(name) == value
        for step, wanted in zip(steps, expected)
        for name, value in wanted.items()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or any(model.get(option) for option in options):
        raise ValueError("only plain BPE models are supported")
    if not (
        _has_steps(config, _BYTE_LEVEL_STEPS) or _has_steps(config, _WORD_LEVEL_STEPS)
    ):
        raise ValueError(
            "only byte-level and lower-case word pre-tokenizers are supported"
        )
    for token in config["added_tokens"]:
        if any(token[flag] for flag in flags) or not re.fullmatch(
            r"<[\w|/]+>", token["content"]
        ):
            raise ValueError(f"the added token {token['content']!r} is not supported")


def _find_pretoken_boundaries(block: TextBlock) -> np.ndarray:
    """Places where a pre-token ends whatever surrounds them, the ends of the texts included."""
    data = block.data
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Bytes that end a visible ASCII character, or a Latin, Greek or Cyrillic one of two bytes.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xD3)
    closes = np.zeros(256, bool)
    closes[list(_CLOSING_PUNCTUATION.encode())] = True
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = (
        ends_visible[:-1] & (data[1:] == 0x20) | is_letter[:-1] & closes[data[1:]]
    )
    is_bound[block.offsets] = True
    return np.flatnonzero(is_bound)


class ArrayTokenizer:
    """Gives the ids of ``tokenizers`` for ``add_special_tokens=False``, a block at a time.

    As there, the string of a special token inside a text is that token. The file is read where
    the object is made, and its tables travel with the tasks.
    """

    def __init__(self, path: str | os.PathLike) -> None:
        source = Tokenizer.from_file(str(path))
        config = json.loads(source.to_str())
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        word_end = config["model"]["end_of_word_suffix"] or ""
        pairs = config["model"]["merges"]
        merges = [
            [vocabulary[part] for part in (*pair, "".join(pair))] for pair in pairs
        ]
        letters = [
            chr(letter)
            for letter in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]

        self._merges = MergeTable(np.array(merges, np.int64))
        self._inner_ids = np.array([vocabulary[letter] for letter in letters], np.int32)
        self._final_ids = np.array(
            [vocabulary[letter + word_end] for letter in letters], np.int32
        )
        self._normalizer = source.normalizer
        self._splitter = source.pre_tokenizer
        self._folds_words = _has_steps(config, _WORD_LEVEL_STEPS)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> ArrayTokenizer:
        """Load a file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    def _split(self, chunk: bytes) -> list[tuple[bytes, int]]:
        """A chunk's pre-tokens with -1, and its special tokens as a stand-in byte with their id."""
        found = []
        for part in filter(None, self._specials.split(chunk.decode(errors="replace"))):
            if part in self._special_ids:
                found.append((b"\0", self._special_ids[part]))
                continue
            normal = self._normalizer.normalize_str(part) if self._normalizer else part
            for letters, _ in self._splitter.pre_tokenize_str(normal):
                found.append(
                    (letters.translate(_CODEPOINT_TO_BYTE).encode("latin-1"), -1)
                )
        return found

    def _symbols(self, pre_tokens: TextBlock) -> np.ndarray:
        symbols = self._inner_ids[pre_tokens.data]
        lasts = pre_tokens.offsets[1:] - 1
        symbols[lasts] = self._final_ids[pre_tokens.data[lasts]]
        return symbols

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._folds_words:
            words = pc.utf8_lower(pc.ascii_ltrim(words.view(pa.large_string()), " "))
        pre_tokens = TextBlock.of(words)
        return self._merges.apply(self._symbols(pre_tokens), pre_tokens.lengths)

    def _encode_others(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        splits = [self._split(chunk) for chunk in chunks.to_pylist()]
        found = [entry for split in splits for entry in split]
        pre_tokens = TextBlock.of(
            pa.array([content for content, _ in found], pa.large_binary())
        )
        special = np.array([special_id for _, special_id in found], np.int32)
        symbols = self._symbols(pre_tokens)
        symbols[pre_tokens.offsets[:-1][special >= 0]] = special[special >= 0]
        ids, counts = self._merges.apply(symbols, pre_tokens.lengths)
        firsts = lengths_to_offsets(
            np.array([len(split) for split in splits], np.int64)
        )
        return ids, np.diff(lengths_to_offsets(counts)[firsts])

    def _encode_chunks(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        """Encode each distinct chunk once.

        Returns their ids, how many each has, which of them each chunk of the block is, and the
        first chunk of each text.
        """
        bounds = _find_pretoken_boundaries(block)
        chunks = TextBlock(block.data, bounds).to_arrow().dictionary_encode()
        distinct = chunks.dictionary
        is_word = pc.match_substring_regex(
            distinct.view(pa.large_string()), f"^ ?[{PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        words = self._encode_words(distinct.filter(is_word))
        others = self._encode_others(distinct.filter(~is_word))
        ids, counts = (np.concatenate(pair) for pair in zip(words, others))
        place = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return (
            ids,
            counts,
            place[chunks.indices.to_numpy()],
            np.searchsorted(bounds, block.offsets),
        )

    def count(self, block: TextBlock) -> np.ndarray:
        """The number of tokens of each text."""
        _, counts, chunks, firsts = self._encode_chunks(block)
        return np.diff(lengths_to_offsets(counts[chunks])[firsts])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and their number in each."""
        ids, counts, chunks, firsts = self._encode_chunks(block)
        by_chunk = TextBlock(
            ids.view(np.uint8), ids.itemsize * lengths_to_offsets(counts)
        ).to_arrow()
        in_order = TextBlock.of(by_chunk.take(chunks))
        return (
            in_order.data.view(ids.dtype),
            np.diff(in_order.offsets[firsts]) // ids.itemsize,
        )


def count_tokens(
    docs: DataFrame, tokenizer: ArrayTokenizer, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without a shuffle.

    Nothing is added, cut off or padded. A null text is empty, repeated rows stay, and columns
    that have the new names are replaced. A task's memory grows only with its longest text.
    """

    def measure(block: TextBlock) -> pa.Array:
        sizes = [block.lengths, tokenizer.count(block)]
        return pa.StructArray.from_arrays(sizes, ["n_bytes", "n_tokens"])

    result_type = "n_bytes bigint, n_tokens bigint"
    return expand_struct(
        docs, map_texts(col(text), measure, result_type, TOKEN_BLOCK_BYTES)
    )
