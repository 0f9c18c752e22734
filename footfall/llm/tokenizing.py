"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import re
import string
import unicodedata
from array import array
from functools import cached_property
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from footfall.llm.batches import split_by_size, sizes_to_offsets, concat_ranges
from footfall.llm.words import WHITE_SPACE_TRANSLATION, TokenizedTexts

# Tokenizer steps that never use context across whitespace: normalizers, and pre-tokenizers that
# drop whitespace and also split letters from punctuation.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_LATER_SPLITS = ("ByteLevel", "Digits", "Punctuation")
# Lowercase letters that none of the steps above modifies, composes or splits apart.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f"(?<![^ ])[{_PLAIN_LETTERS}]++ ")
_ID = attrgetter("id")
_MARKS = ".,;:!?"
_LETTER, _MARK = 1, 2
_BYTE_KINDS = bytes(
    _LETTER * bytes([code]).isalpha() + _MARK * (chr(code) in _MARKS)
    for code in range(256)
)
# UTF-8 lead bytes of U+0300 to U+037F, which covers all accents that compose with A-Z.
_ACCENT_BYTES = b"\xcc\xcd"

_MEMO_BYTES = 96 << 20
_MEMO_ENTRY_BYTES = 140
_CALL_BYTES = 2 << 10


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORD_SPLITS
        and all(step["type"] in _LOCAL_LATER_SPLITS for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and not any(char.isspace() or char in _MARKS for char in added_token_chars)
    )


def _passes_plain_words(config: dict) -> bool:
    """Return whether words made of ``_PLAIN_LETTERS`` reach the model unprefixed and unsplit."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return not any(step.get("add_prefix_space") for step in pre_tokenizers) and not any(
        token["content"].isalpha() for token in config["added_tokens"]
    )


def _lowercase_if_safe(text: bytes, special_tokens: list[bytes]) -> bytes:
    """Lowercase A-Z ahead of an uncased tokenizer, so "Word" and "word" share a cache entry.

    Return the text unchanged if this could create or break a special token or composed character.
    """
    lowered = text.lower()
    if any(map(lowered.__contains__, special_tokens)) or any(
        map(text.__contains__, _ACCENT_BYTES)
    ):
        return text
    return lowered


def _separate_punctuation(texts: list[bytes]) -> list[bytes]:
    """Insert a space between a letter and trailing punctuation, so "word," is cached as "word"."""
    joined = b"".join(texts)
    byte_kinds = np.frombuffer(joined.translate(_BYTE_KINDS), np.uint8)
    insert_positions = (
        np.flatnonzero((byte_kinds[:-1] == _LETTER) & (byte_kinds[1:] == _MARK)) + 1
    )
    spaced = np.insert(
        np.frombuffer(joined, np.uint8), insert_positions, ord(" ")
    ).tobytes()
    offsets = sizes_to_offsets(list(map(len, texts)))
    offsets += np.searchsorted(insert_positions, offsets)
    return [spaced[start:end] for start, end in pairwise(offsets.tolist())]


class TextEncoder:
    """Encodes texts without truncation or padding and appends ``end_id`` to each.

    The tokenizer file is read at construction and serialized with the encoder. If the tokenizer
    encodes words independently, the ids of each distinct word are stored in a size-bounded cache;
    the output is identical. With ``plain_specials``, special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(
        self, tokenizer_file: str, end_id: int, plain_specials: bool = False
    ) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = encodes_words_independently(config)
        self._passes_plain_words = _passes_plain_words(config)
        self._lower_cases = {"type": "Lowercase"} in _get_stage_steps(
            config["normalizer"], "normalizers"
        )
        self._specials = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._end_id = end_id
        self._plain_specials = plain_specials
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def __getstate__(self) -> dict:
        state = {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }
        return state | {"_memo": {}, "_memo_bytes": 0}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each plain letter to its pre-tokenized form."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return a flat array of token ids and the token count per text."""
        ids, ends = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, ends, self._end_id), np.diff(ends, prepend=0) + 1

    def _encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        ends = sizes_to_offsets([len(ids) for ids in encoded])[1:]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), ends

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._lower_cases:
            texts = [_lowercase_if_safe(text, self._specials) for text in texts]
        words = TokenizedTexts(_separate_punctuation(texts), WHITE_SPACE_TRANSLATION)
        codes, vocabulary = words.coded()
        if self._memo_bytes > _MEMO_BYTES:
            self._forget_newest()
        ids_per_word = list(map(self._memo.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(ids_per_word) if ids is None]
        new_ids = self._learn([vocabulary[index] for index in cache_misses])
        for index, ids in zip(cache_misses, new_ids, strict=True):
            ids_per_word[index] = ids
        flat_ids = np.frombuffer(b"".join(ids_per_word), np.uint32)
        sizes = (
            np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))
            // flat_ids.itemsize
        )
        starts = sizes_to_offsets(sizes)[codes]
        sizes = sizes[codes]
        return (
            flat_ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds[1:]],
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode and cache space-terminated words, and return the token ids of each."""
        encoded = self._encode_plain(words) if self._passes_plain_words else {}
        pending = [word for word in words if word not in encoded]
        for start, stop in split_by_size(
            np.fromiter(map(len, pending), np.int64, len(pending)), _CALL_BYTES
        ):
            batch = pending[start:stop]
            ids, word_indices = self._encode_together(
                b"".join(batch).decode(errors="replace")
            )
            offsets = (
                np.searchsorted(word_indices, np.arange(stop - start + 1))
                * ids.itemsize
            ).tolist()
            encoded.update(
                zip(
                    batch,
                    map(ids.tobytes().__getitem__, map(slice, offsets, offsets[1:])),
                )
            )
        self._memo.update(encoded)
        self._memo_bytes += sum(map(len, chain(encoded, encoded.values())))
        self._memo_bytes += _MEMO_ENTRY_BYTES * len(encoded)
        return list(map(encoded.__getitem__, words))

    def _encode_plain(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode only the plain-letter words, which need no normalization or splitting."""
        plain_words = _PLAIN_WORD.findall(b"".join(words).decode(errors="replace"))
        pre_tokenized = "".join(plain_words).translate(self._spelling).split()
        tokens_per_word = map(self._tokenizer.model.tokenize, pre_tokenized)
        ids = (array("I", map(_ID, tokens)).tobytes() for tokens in tokens_per_word)
        return dict(zip(map(str.encode, plain_words), ids, strict=True))

    def _encode_together(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one tokenizer call; return the token ids and each token's word index."""
        if unicodedata.is_normalized("NFC", words):
            encoding = self._tokenizer.encode(words, add_special_tokens=False)
            spaces = np.flatnonzero(
                np.frombuffer(words.encode("utf-32-le"), "<u4") == ord(" ")
            )
            word_indices = np.searchsorted(
                spaces, [start for start, _ in encoding.offsets]
            )
        else:
            # NFC composition makes offsets unreliable, so use the slower pre-tokenized path.
            word_list = words.split(" ")
            encoding = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
            word_indices = np.array(encoding.word_ids)
        return np.array(encoding.ids, np.uint32), word_indices

    def _forget_newest(self) -> None:
        """Evict the newest cache entries. Frequent words appear early, so the newest are rare."""
        while self._memo_bytes > _MEMO_BYTES * 3 // 4:
            word, ids = self._memo.popitem()
            self._memo_bytes -= len(word) + len(ids) + _MEMO_ENTRY_BYTES
