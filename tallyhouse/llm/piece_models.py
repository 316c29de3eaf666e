"""SentencePiece models, preprocessed for lattice-based encoding.

A unigram model selects the path whose pieces have the highest total score.

BPE has no additive path score: it repeatedly merges the best adjacent pair. Its output is still a
path through the lattice of all pieces, the only one on which all adjacent pieces are *compatible*,
meaning that running BPE on their concatenated text yields the same two pieces. The model determines
compatibility from the merge sequence that produces each piece.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.suffix_arrays import Patterns

SPACE_MARK = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max
# Number of slots in the pair compatibility cache (a prime).
PAIR_CACHE_SIZE = 2_097_143

_Piece = ModelProto.SentencePiece


class LatticeEdges(NamedTuple):
    """Occurrences of pieces in a text."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class LatticePaths(NamedTuple):
    """The last piece and the score of the path ending at each position of a text."""

    last_piece: np.ndarray
    score: np.ndarray


class SentencePieceModel(ABC):
    """Base class holding a model's vocabulary and normalisation rules.

    Attributes:
        surfaces: the bytes that each id decodes to.
        lengths: the number of text bytes each id covers in the lattice.
        byte_ids: the id for each byte of an out-of-vocabulary character; `unknown_id` without byte fallback.
        patterns, pattern_ids: the pieces the encoder can emit, sorted by their bytes.
        joinable: for each byte pair, whether it occurs within a piece or belongs to a single character.
    """

    def __init__(self, model: ModelProto) -> None:
        spec = model.normalizer_spec
        self.prefix = " " * spec.add_dummy_prefix
        needs_normalizer = spec.precompiled_charsmap or spec.remove_extra_whitespaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=model.SerializeToString())
            if needs_normalizer
            else None
        )
        surfaces = [
            _get_surface_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array(list(map(len, surfaces)))
        self.opens_word = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
        )
        ids_by_type = {piece_type: [] for piece_type in _Piece.Type.values()}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_type[piece.type].append(piece_id)
        (self.unknown_id,) = ids_by_type[_Piece.UNKNOWN]
        self.lengths[self.unknown_id] = 1
        self.byte_ids = np.array(
            sorted(ids_by_type[_Piece.BYTE], key=surfaces.__getitem__)
            or [self.unknown_id] * 256
        )

        vocab = {
            model.pieces[piece_id].piece: piece_id
            for piece_id in ids_by_type[_Piece.NORMAL]
        }
        if any(character not in vocab for text in vocab for character in text):
            raise ValueError("a piece holds a character that is no piece itself")
        reachable_ids = self._prepare(model, vocab)
        self.pattern_ids = np.array(sorted(reachable_ids, key=surfaces.__getitem__))
        self.patterns = Patterns([surfaces[piece_id] for piece_id in self.pattern_ids])
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for byte_pair in {
            pair for piece_id in reachable_ids for pair in pairwise(surfaces[piece_id])
        }:
            self.joinable[byte_pair] = True

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for encoding, delegating model-specific rules to the sentencepiece library."""
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        else:
            texts = pc.if_else(
                pc.equal(texts, ""),
                "",
                pc.binary_replace_slice(texts, 0, 0, self.prefix),
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    @abstractmethod
    def relax(self, edges: LatticeEdges, paths: LatticePaths) -> None:
        """Update `paths` at the edges' end positions, given all incoming edges and the final paths to their starts."""

    @abstractmethod
    def _prepare(self, model: ModelProto, vocab: dict[str, int]) -> list[int]:
        """Precompute the state `relax` needs, and return the ids of the normal pieces the encoder can emit."""


class UnigramModel(SentencePieceModel):
    """A unigram model. It maximises the total score and breaks ties in favour of the longer last piece."""

    def relax(self, edges: LatticeEdges, paths: LatticePaths) -> None:
        scores = paths.score[edges.starts] + self._scores[edges.pieces]
        order = np.lexsort((edges.starts, -scores, edges.ends))
        best = order[run_start_mask(edges.ends[order])]
        paths.last_piece[edges.ends[best]], paths.score[edges.ends[best]] = (
            edges.pieces[best],
            scores[best],
        )

    def _prepare(self, model: ModelProto, vocab: dict[str, int]) -> list[int]:
        self._scores = np.array([piece.score for piece in model.pieces])
        return list(vocab.values())


class BpeModel(SentencePieceModel):
    """A BPE model. An edge extends the path ending at its start if it is compatible with that path's last piece."""

    def relax(self, edges: LatticeEdges, paths: LatticePaths) -> None:
        compatible_idx = np.flatnonzero(
            self.compatible(paths.last_piece[edges.starts], edges.pieces)
        )
        paths.last_piece[edges.ends[compatible_idx]] = edges.pieces[compatible_idx]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of ids, whether BPE encodes their concatenated text as the same two pieces."""
        pair_keys = left * len(self.lengths) + right
        cached = self._remembered[pair_keys % PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(cached >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, len(self.lengths))
            )
            self._remembered[new_keys % PAIR_CACHE_SIZE], cached[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return cached & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order, and return True where no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        pending_pairs = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending_pairs):
            boundary_keys = (
                self._last_symbol[left] * len(self.lengths) + self._first_symbol[right]
            )
            idx = np.searchsorted(self._merge_pairs, boundary_keys)
            boundary_rank = np.where(
                self._merge_pairs[idx] == boundary_keys,
                self._merge_ranks[idx],
                NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            # Break rank ties in favour of the leftmost merge.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            left_first = left_rank <= right_rank
            is_compatible[pending_pairs[is_merged]] = False
            active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            pending_pairs = pending_pairs[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_compatible

    def _prepare(self, model: ModelProto, vocab: dict[str, int]) -> list[int]:
        """Record each piece's merges and its outermost symbols before each; return the ids that merge to one symbol."""
        vocab_size, self._remembered = len(model.pieces), np.full(PAIR_CACHE_SIZE, -1)
        ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )[1].tolist()
        merges = {
            (vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        merge_table = sorted(
            (left * vocab_size + right, ranks[piece_id])
            for (left, right), piece_id in merges.items()
        )
        self._merge_pairs, self._merge_ranks = np.array(
            [*merge_table, (vocab_size * vocab_size, NO_MERGE_RANK)]
        ).T.copy()

        steps, first_steps, reachable_ids = [], [], []
        for piece_id, piece in enumerate(model.pieces):
            first_steps.append(len(steps))
            symbols = (
                [vocab[character] for character in piece.piece]
                if piece.type == _Piece.NORMAL
                else [piece_id]
            )
            while candidates := [
                (ranks[merges[pair]], idx)
                for idx, pair in enumerate(pairwise(symbols))
                if pair in merges
            ]:
                rank, idx = min(candidates)
                steps.append((rank, symbols[0], symbols[-1]))
                symbols[idx : idx + 2] = [merges[symbols[idx], symbols[idx + 1]]]
            steps.append((NO_MERGE_RANK, symbols[0], symbols[-1]))
            if piece.type == _Piece.NORMAL and len(symbols) == 1:
                reachable_ids.append(piece_id)
        self._first_step = np.array(first_steps)
        self._next_rank, self._first_symbol, self._last_symbol = np.array(
            steps
        ).T.copy()
        return reachable_ids


@cache
def load_piece_model(path: str) -> SentencePieceModel:
    """Load and preprocess a `.model` file. The result is cached per process."""
    model = ModelProto.FromString(Path(path).read_bytes())
    _require_supported(model, path)
    return (
        BpeModel(model)
        if model.trainer_spec.model_type == TrainerSpec.BPE
        else UnigramModel(model)
    )


def _require_supported(model: ModelProto, path: str) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError(f"{path} is neither a BPE nor a unigram model")
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(f"{path} does not mark the blanks before words")
    if model.denormalizer_spec.precompiled_charsmap:
        raise ValueError(f"{path} rewrites texts after decoding")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError(f"{path} has user-defined or unused pieces")


def _get_surface_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:-1])
    return (
        {
            _Piece.NORMAL: piece.piece.replace(SPACE_MARK, " "),
            _Piece.UNKNOWN: unk_surface,
        }
        .get(piece.type, "")
        .encode()
    )
