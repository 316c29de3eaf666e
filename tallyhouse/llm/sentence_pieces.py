"""SentencePiece encoding and decoding for BPE and unigram models, matching the `sentencepiece` library's token ids.

Each task splits a block of texts at boundaries that no piece can span, then concatenates the distinct
*fragments* (roughly words). It builds a suffix array over the result and binary-searches it for the
occurrences of each piece. These occurrences form the edges of a lattice. Edges are sorted by position
and relaxed left to right across all fragments at once, and the paths are recovered by backtracking.
No shuffle is required. The model file must be available at the same path on every node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    iter_block_slices,
    byte_lengths,
    run_start_mask,
    pack_bytes,
    pack_lists,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)
from tallyhouse.llm.piece_models import (
    LatticeEdges,
    LatticePaths,
    SentencePieceModel,
    load_piece_model,
)
from tallyhouse.llm.runtime import VALID_UTF8_TEXT, Columns, map_batches, map_blocks
from tallyhouse.llm.suffix_arrays import SEPARATOR

BLOCK_BYTES = 8 << 20
INDEX_BYTES = 256 << 10
BLOCK_IDS = 1 << 20


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row of `docs` (`doc_id`, `text`), returning `doc_id`, token `ids` and a `round_trip` flag.

    No BOS or EOS token is added, and null or empty text produces no ids. Duplicate rows and rows with
    a null `doc_id` are encoded normally. `round_trip` is true if decoding reproduces the text. As in
    the library, U+2581 is treated as a space, so decoding does not restore it. Characters removed by
    normalization are also lost, as are out-of-vocabulary characters if the model has no byte fallback.

    Unigram scores are summed per fragment in double precision. The library sums them over the whole
    text in single precision, so results can differ when two paths are within its rounding error.
    """

    def encode_block(block: pa.RecordBatch) -> Columns:
        model = load_piece_model(model_path)
        ids = encode(block["text"], model)
        return (
            block["doc_id"],
            ids,
            pc.equal(decode(ids, model), block["text"].cast(pa.binary())),
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_UTF8_TEXT} AS text")
    return map_blocks(
        texts,
        encode_block,
        "doc_id long, ids array<int>, round_trip boolean",
        BLOCK_BYTES,
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of `encoded` (`doc_id`, `ids`), returning `doc_id` and `text`.

    Null arrays, null token ids and control tokens produce no text. Invalid UTF-8 bytes become
    replacement characters. An id outside the model's vocabulary fails the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (batch["doc_id"], decode(batch["ids"], load_piece_model(model_path)))
            for batch in batches
        )

    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "ifnull(array_compact(CAST(ids AS array<int>)), array()) ids",
    )
    texts = map_batches(ids, decode_batches, "doc_id long, text binary")
    return texts.selectExpr("doc_id", "make_valid_utf8(string(text)) AS text")


def encode(texts: pa.Array, model: SentencePieceModel) -> pa.ListArray:
    """Encode a block of texts into one list of token ids per text."""
    data, offsets = unpack_bytes(model.normalise(texts))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pack_bytes(data, boundaries).dictionary_encode()
    distinct = fragments.dictionary
    chunks = [
        _encode_fragments(distinct[block], model)
        for block in iter_block_slices(byte_lengths(distinct), INDEX_BYTES)
    ]
    ids = (
        pa.chunked_array(chunks, pa.list_(pa.int32()))
        .combine_chunks()
        .take(fragments.indices)
    )
    return _collapse_unknown_runs(
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        model,
    )


def decode(ids: pa.ListArray, model: SentencePieceModel) -> pa.Array:
    """Decode each list of token ids into bytes."""
    chunks = [
        _decode_block(ids[block], model)
        for block in iter_block_slices(ids.value_lengths().to_numpy(), BLOCK_IDS)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _decode_block(id_lists: pa.ListArray, model: SentencePieceModel) -> pa.Array:
    ids, list_offsets = unpack_lists(id_lists)
    data, offsets = unpack_bytes(model.surfaces.take(ids))
    starts = offsets[list_offsets]
    # Strip the dummy prefix space added during encoding. It belongs to the first non-empty piece.
    nonempty_starts = starts[:-1][np.diff(starts) > 0]
    prefixes = nonempty_starts[
        model.opens_word[ids[np.searchsorted(offsets, nonempty_starts, "right") - 1]]
        & bool(model.prefix)
    ]
    return pack_bytes(
        np.delete(data, prefixes), starts - np.searchsorted(prefixes, starts)
    )


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, model: SentencePieceModel
) -> pa.ListArray:
    """Pack ids into one list per text, collapsing consecutive unknown ids into one."""
    unknown_positions = np.flatnonzero(ids == model.unknown_id)
    repeats = np.setdiff1d(
        unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
    )
    return pack_lists(
        np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
    )


def _encode_fragments(fragments: pa.Array, model: SentencePieceModel) -> pa.ListArray:
    data, offsets = unpack_bytes(fragments)
    text = np.insert(data, offsets[1:], SEPARATOR)
    starts = offsets + np.arange(len(offsets))
    depth = concat_ranges(0, np.diff(starts))
    last_piece = _relax_edges(text, depth, model)

    is_end = np.zeros(len(text), bool)
    ends = starts[1:] - 1
    while len(ends):
        is_end[ends] = True
        ends = ends - model.lengths[last_piece[ends]]
        ends = ends[depth[ends] > 0]
    ends = np.flatnonzero(is_end)
    return pack_lists(last_piece[ends].astype(np.int32), np.searchsorted(ends, starts))


def _relax_edges(
    text: np.ndarray, depth: np.ndarray, model: SentencePieceModel
) -> np.ndarray:
    """Return, for each position, the last piece in the encoding of the fragment prefix ending there.

    `depth` is each position's offset within its fragment. Positions with no incoming edge keep their
    byte piece. Every path passes through such a position, so scoring restarts from there.
    """
    starts, pattern_indices = model.patterns.find_in(text)
    pieces = model.pattern_ids[pattern_indices]
    ends = starts + model.lengths[pieces]
    end_depths = depth.astype(np.min_scalar_type(depth.max()))[ends]
    order = np.argsort(end_depths, kind="stable")
    starts = starts[order]
    ends = ends[order]
    pieces = pieces[order]
    paths = LatticePaths(model.byte_ids[np.roll(text, 1)], np.zeros(len(text)))
    for lo, hi in pairwise(
        [*np.flatnonzero(run_start_mask(end_depths[order])).tolist(), len(order)]
    ):
        model.relax(LatticeEdges(starts[lo:hi], ends[lo:hi], pieces[lo:hi]), paths)
    return paths.last_piece
