"""Tokenization using a `tokenizers` definition file, with token ids cached per distinct word."""

import json
import os
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stampwatch.llm.characters import Sequences, lengths_to_offsets

ID = np.dtype("<u4")

# Each task caches ids for up to this many words (about 50 MB); other words are re-encoded.
MAX_REMEMBERED_WORDS = 300_000
MAX_REMEMBERED_BYTES = 32

WORDS_PER_CALL = 256

# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_GRAPHIC = np.isin(np.arange(256), range(ord("!"), ord("~") + 1))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    A plain byte-level BPE never merges across word boundaries, so texts are split into words and
    each distinct word is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_bpe(json.loads(tokenizer_json))
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = ~np.isin(np.arange(256), WHITE_SPACE_LEADS)
        self._outside_added = np.ones(256, bool)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._begins_word[added_token.content.encode()[0]] = False
            self._outside_added[list(added_token.content.encode())] = False
        self._spaced_starts = {
            b" %c" % code for code in np.flatnonzero(self._begins_word)
        }

    def encode(self, texts: list[str]) -> Sequences:
        if not self._by_words:
            ids = [self._ids(text) for text in texts]
            return Sequences(
                np.fromiter(chain(*ids), ID), lengths_to_offsets(list(map(len, ids)))
            )
        text_bytes = [text.encode() for text in texts]
        data = b"".join(text_bytes)
        text_offsets = lengths_to_offsets(list(map(len, text_bytes)))
        word_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_by_word = pa.array(
            self._packed_ids(words.dictionary.to_pylist()), pa.large_binary()
        )
        _, offsets, values = ids_by_word.take(words.indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // ID.itemsize
        )
        return Sequences(np.frombuffer(values or b"", ID, bounds[-1]), bounds)

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets at which the pre-tokenizer is guaranteed to split as well."""
        codes = np.frombuffer(data + b" ", np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(codes[:-1] <= ord("."))
        previous = codes[positions - 1]
        current = codes[positions]
        word_follows = self._begins_word[codes[positions + 1]]
        single_newline = (current == ord("\n")) & _IS_GRAPHIC[previous] & word_follows
        ends_word = _IS_LETTER[previous] & self._outside_added[current]
        is_boundary[
            positions[single_newline | ends_word | (current == ord(" ")) & word_follows]
        ] = True
        is_boundary[positions[single_newline] + 1] = is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Return each distinct word's token ids packed as bytes, using and updating the cache."""
        packed = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        # Words with a leading space can be concatenated and encoded together, which is much faster.
        space_prefixes = self._spaced_starts
        for has_space in (True, False):
            group = [
                index
                for index in cache_misses
                if (words[index][:2] in space_prefixes) == has_space
            ]
            for batch in batched(group, WORDS_PER_CALL):
                encoded = self._encode_row([words[index] for index in batch], has_space)
                for index, ids in zip(batch, encoded, strict=True):
                    packed[index] = ids
        to_cache = cache_misses[: max(MAX_REMEMBERED_WORDS - len(self._remembered), 0)]
        self._remembered.update(
            (words[i], packed[i])
            for i in to_cache
            if len(words[i]) <= MAX_REMEMBERED_BYTES
        )
        return packed

    def _encode_row(self, words: list[bytes], concatenate: bool) -> list[bytes]:
        """Encode a batch of words in one call, then split the ids per word by token byte length."""
        parts = [b"".join(words)] if concatenate else words
        ids = np.array(self._ids(*map(bytes.decode, parts)), ID)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((offsets * ID.itemsize).tolist())
        ]

    def _ids(self, *texts: str) -> list[int]:
        """Encode each text independently and return the concatenated token ids."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([texts], **options)[0].ids


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that tokens cover a text's bytes exactly and never cross the start of a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
