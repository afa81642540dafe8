"""Tokenization inside a task, using a ``tokenizers`` JSON file."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The pattern a byte-level pre-tokenizer uses to split text before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Very long runs are slow in tiktoken, and the two libraries may classify new or unassigned code points differently.
_UNUSUAL_TEXT_PATTERN = (
    r"\S{1000}|\s{1000}|[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}]"
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE never merges across the whitespace after a word. Texts are therefore split there, and each
    distinct word in a batch is encoded once with tiktoken, which produces the same ids much faster. Words containing an
    added token or matching ``_UNUSUAL_TEXT_PATTERN``, and all other tokenizer types, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._fast = _as_tiktoken(json.loads(tokenizer_json), self._added)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        texts = texts.fill_null("")
        if self._fast is None:
            return [
                np.array(self._encode_plainly(text), np.uint32)
                for text in texts.to_pylist()
            ]
        words, first_word_indices = _split_after_words(texts)
        words = words.dictionary_encode()
        fallback_mask = pc.match_substring_regex(
            words.dictionary,
            "|".join([_UNUSUAL_TEXT_PATTERN, *map(re.escape, self._added)]),
        )
        encoders = self._fast.encode_ordinary, self._encode_plainly
        flat_ids, offsets = [], [0]
        for word, needs_fallback in zip(
            words.dictionary.to_numpy(False), fallback_mask.to_numpy(False).tolist()
        ):
            flat_ids += encoders[needs_fallback](word)
            offsets.append(len(flat_ids))
        ids = pa.LargeListArray.from_arrays(
            offsets, pa.array(flat_ids, pa.uint32())
        ).take(words.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]
        )[1:]

    def _encode_plainly(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or line feed that follows a word. Return the segments and each text's starting index."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.pad(np.frombuffer(data_buffer, np.uint8, text_offsets[-1]), (3, 1))
    # In UTF-8, non-ASCII whitespace starts with the lead byte C2, E1, E2 or E3.
    after_word = (
        (data[2:-1] > ord(" "))
        & (data[1:-2] != 0xC2)
        & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
    )
    is_boundary = after_word & ((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return segments, np.searchsorted(boundaries, text_offsets[:-1])


def _as_tiktoken(config: dict, added_tokens: list[str]) -> tiktoken.Encoding | None:
    """Convert a tokenizer to tiktoken. Return None unless it is plain byte-level BPE with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in config.get("added_tokens", ()):
        options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"\s", token["content"]),
        ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        return None
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    merge_ranks = [
        vocabulary.get("".join(merge).replace(" ", ""), -1) for merge in model["merges"]
    ]
    if merge_ranks != list(range(256, len(vocabulary))):
        return None
    # Printable Latin-1 bytes map to themselves, and the rest map to consecutive code points from U+0100.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
