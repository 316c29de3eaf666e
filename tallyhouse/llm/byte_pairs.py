"""A byte-level BPE tokenizer that separates pre-tokenization from encoding, so BPE runs once per distinct word.

The text is first split into *pre-tokens*: special tokens, English contractions, whitespace runs,
and runs of letters, digits or other characters with their leading space. Each pre-token is then
encoded independently. Pre-tokenization is vectorized here over a batch of texts. Character classes
and BPE encoding come from the `tokenizers` library, so the token ids match its output.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from functools import cache, lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import pack_bytes, unpack_bytes

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
PRE_TOKEN_CACHE_SIZE = 1 << 17
UNSEEN, LETTER, DIGIT, OTHER, SPACE = range(5)

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_REMAPPED_CODE_POINTS = dict(
    zip(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
        count(256),
    )
)
_BYTE_TO_UNICODE = "".join(
    chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


class BytePairEncoder:
    """A tokenizer loaded from a `tokenizers` JSON file. Special tokens are recognized in the text but never added."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(self._splitter, ByteLevel) and self._splitter.use_regex
        )
        if (
            not is_byte_level
            or self._splitter.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that takes texts as they are"
            )
        if any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        ):
            raise ValueError(
                f"{path} has special tokens that depend on their surroundings"
            )
        self.id_type = np.dtype(
            np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        )
        self._tokenize = tokenizer.model.tokenize
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        special_tokens = sorted(
            (token.content for token in added_tokens.values()), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._classes = np.full(0x110000, UNSEEN, np.uint8)
        self._packed_ids = lru_cache(PRE_TOKEN_CACHE_SIZE)(
            lambda word: array(self.id_type.char, self.ids(word)).tobytes()
        )

    def ids(self, pre_token: bytes) -> list[int]:
        """Return the token ids for one pre-token."""
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [
            token.id
            for token in self._tokenize(
                charmap_decode(pre_token, "strict", _BYTE_TO_UNICODE)[0]
            )
        ]

    def count_pieces(self, pre_token: bytes) -> int:
        """Return the number of tokens in one pre-token."""
        if pre_token in self._special_ids:
            return 1
        return len(
            self._tokenize(charmap_decode(pre_token, "strict", _BYTE_TO_UNICODE)[0])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pre_tokens, text_offsets = self.pre_tokenize(texts)
        encoded_dictionary = pa.array(
            map(self._packed_ids, pre_tokens.dictionary.to_numpy(False)), pa.binary()
        )
        data, offsets = unpack_bytes(encoded_dictionary.take(pre_tokens.indices))
        return data.view(self.id_type), offsets[text_offsets] // self.id_type.itemsize

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and each text's offset into them."""
        data, offsets = unpack_bytes(texts)
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        character_offsets = offsets - np.searchsorted(
            np.flatnonzero(~is_lead_byte), offsets
        )
        is_split = np.zeros(len(is_lead_byte), bool)
        is_split[is_lead_byte] = self._cuts(str(data, "utf-8"), character_offsets)
        split_offsets = np.flatnonzero(is_split)
        return pack_bytes(data, split_offsets).dictionary_encode(), np.searchsorted(
            split_offsets, offsets
        )

    def _cuts(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one entry per character plus one for the end of the text."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        special_spans = [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._specials.finditer(joined_text, *bounds)
        ]
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, int)] = (
            True
        )

        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is a space.
        before_word = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1]
        )
        is_split[:-2] |= before_word
        is_split[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return is_split

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's class. Probe the library for uncached ones, since it has its own Unicode version."""
        classes = self._classes[code_points]
        unseen = np.flatnonzero(classes == UNSEEN)
        for code_point in np.unique(code_points[unseen]).tolist():
            self._classes[code_point] = SPACE
            for probe, char_class in (("a", LETTER), ("1", DIGIT), ("!", OTHER)):
                if len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1:
                    self._classes[code_point] = char_class
        classes[unseen] = self._classes[code_points[unseen]]
        return classes


@cache
def load_encoder(path: str) -> BytePairEncoder:
    """Load the encoder for a tokenizer file, cached per process."""
    return BytePairEncoder(path)
