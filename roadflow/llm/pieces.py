"""SentencePiece encoding and decoding, with long documents distributed across tasks using a max-plus scan.

A long text is split into chunks at fixed offsets. The *state* of a boundary is the piece that covers the first
character after it. A chunk's *transfer matrix* holds, for each entry and exit state, the score of the model's
segmentation between them, provided it begins and ends with exactly those pieces. Max-plus products are associative,
so a tree reduction gives the best state at every boundary, and each chunk is then encoded independently.

The token ids match those from encoding the full text in one call. For a unigram model the best path is the Viterbi
path. For a BPE model only one path is valid, because a sequence of pieces is the encoding of its text if and only
if every adjacent pair is the encoding of that pair's text.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadflow.llm.arrays import to_list_array, counts_to_offsets
from roadflow.llm.documents import Columns, map_texts
from roadflow.llm.staging import configure_session

MAX_MODEL_BYTES = 64 << 20
CHUNK_CHARS = 1 << 15

_SPACE_MARKER = "▁"
# Appending these protobuf bytes to a model disables its normaliser's add_dummy_prefix and remove_extra_whitespaces.
_KEEP_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"
# Finite, so the scan still finds a split point if rounding leaves a unigram model with no consistent path.
_UNREACHABLE_SCORE = -1e12
_DOCUMENT_KEY = ["doc_id", "text_key"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "index"]

State = tuple[int, int]


class PieceModel:
    """A broadcast SentencePiece model whose processors are loaded lazily on first use."""

    def __init__(self, proto: Broadcast):
        self._proto = proto

    def __getstate__(self) -> dict:
        return {"_proto": self._proto}

    @cached_property
    def whole(self) -> SentencePieceProcessor:
        """The processor for full texts."""
        return SentencePieceProcessor(model_proto=self._proto.value)

    @cached_property
    def inner(self) -> SentencePieceProcessor:
        """The processor for substrings of an already normalised text."""
        return SentencePieceProcessor(
            model_proto=self._proto.value + _KEEP_WHITESPACE_PROTO
        )

    @cached_property
    def spellings(self) -> dict[int, str]:
        """A mapping from id to piece string, excluding byte, control and unknown pieces."""
        ids = list(range(self.whole.get_piece_size()))
        special_flags = zip(
            self.whole.is_byte(ids),
            self.whole.is_control(ids),
            self.whole.is_unknown(ids),
        )
        return {
            i: piece
            for i, piece, flags in zip(ids, self.whole.id_to_piece(ids), special_flags)
            if not any(flags)
        }

    @cached_property
    def vocabulary(self) -> frozenset[str]:
        """The set of piece strings, excluding byte, control and unknown pieces."""
        return frozenset(self.spellings.values())

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self.vocabulary))

    @cached_property
    def surfaces(self) -> pa.Array:
        """The decoded bytes of each piece, indexed by id."""

        def decode_piece(i: int) -> bytes:
            if i in self.spellings:
                return self.spellings[i].replace(_SPACE_MARKER, " ").encode()
            is_byte = self.whole.is_byte(i)
            return (
                bytes([int(self.whole.id_to_piece(i)[1:-1], 16)])
                if is_byte
                else self.whole.decode([i]).encode()
            )

        return pa.array(
            map(decode_piece, range(self.whole.get_piece_size())), pa.large_binary()
        )

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the spans of pieces that could cover ``text[boundary]``, or one empty span at the end of the text."""
        if boundary == len(text):
            return [(boundary, boundary)]
        starts = range(max(boundary - self.longest + 1, 0), boundary + 1)
        spans = [
            (s, e)
            for s in starts
            for e in range(boundary + 1, min(s + self.longest, len(text)) + 1)
        ]
        return [(s, e) for s, e in spans if e - s == 1 or text[s:e] in self.vocabulary]

    def _outer_cuts(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """Return the first and last offsets in ``(start, end]`` that no piece spans, if found near both ends."""

        def is_split_point(offset: int) -> bool:
            return all(s == offset for s, _ in self.states(text, offset))

        search_window = 4 * self.longest
        first = next(
            filter(
                is_split_point, range(start + 1, min(start + search_window, end) + 1)
            ),
            None,
        )
        last = next(
            filter(is_split_point, range(end, max(end - search_window, start), -1)),
            None,
        )
        return None if first is None or last is None else (first, last)

    def transfer(
        self, text: str, start: int, end: int
    ) -> tuple[list[State], np.ndarray]:
        """Return the entry states and transfer matrix of the chunk ``text[start:end]``.

        All paths are identical between two offsets that no piece spans, so that range is excluded from the scores.
        """
        entry_states = self.states(text, start)
        exit_states = self.states(text, end)
        splits = self._outer_cuts(text, start, end)
        matrix = np.full((len(entry_states), len(exit_states)), _UNREACHABLE_SCORE)
        for first in {s for s, _ in entry_states}:
            for last in {e for _, e in exit_states}:
                segments = (
                    [text[first : splits[0]], text[splits[1] : last]]
                    if splits
                    else [text[first:last]]
                )
                ids = [i for segment in segments for i in self.inner.encode(segment)]
                entry_state = (first, first + self._width(ids[0]))
                exit_state = (
                    (last, last)
                    if end == len(text)
                    else (last - self._width(ids.pop()), last)
                )
                if entry_state in entry_states and exit_state in exit_states:
                    matrix[
                        entry_states.index(entry_state), exit_states.index(exit_state)
                    ] = sum(self.inner.get_score(ids))
        return entry_states, matrix

    def _width(self, piece_id: int) -> int:
        return len(self.spellings.get(piece_id, "?"))


def broadcast_model(spark: SparkSession, proto: bytes) -> PieceModel:
    """Broadcast a serialised model of at most ``MAX_MODEL_BYTES`` to the executors."""
    if len(proto) > MAX_MODEL_BYTES:
        raise ValueError(f"a model may have at most {MAX_MODEL_BYTES} bytes")
    return PieceModel(configure_session(spark).sparkContext.broadcast(proto))


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent ranges."""
    return (left[:, :, None] + right[None]).max(1)


def find_best_path(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary, including both ends, on the best path through the transfer ``matrices``.

    The up-sweep multiplies adjacent matrices level by level to build a tree. In the down-sweep, each node uses
    its known entry and exit states to select the state between its children.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = [
            max_plus_product(left, right)
            for left, right in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])
    root = levels.pop()[0]
    states = [int(state) for state in np.unravel_index(root.argmax(), root.shape)]
    for level in reversed(levels):
        child_states = []
        for node, (entry_state, exit_state) in enumerate(pairwise(states)):
            child_states.append(entry_state)
            if 2 * node + 1 < len(level):
                child_states.append(
                    int(
                        (
                            level[2 * node][entry_state]
                            + level[2 * node + 1][:, exit_state]
                        ).argmax()
                    )
                )
        states = [*child_states, states[-1]]
    return states


def _encode_batch(processor: SentencePieceProcessor, texts: list[str]) -> pa.Array:
    ids = processor.encode(texts, num_threads=1)
    return pa.array(ids, pa.list_(pa.int32()))


def _split_into_chunks(
    long_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Split normalised texts into chunks. Each chunk is ``data[start:end]``, with a context margin on either side."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        chunk_size = max(chunk_chars, 2 * model.longest)
        margin = model.longest
        rows = []
        for doc_index, text in enumerate(
            map(model.whole.normalize, batch["data"].to_pylist())
        ):
            for chunk_index, start in enumerate(
                range(0, max(len(text), 1), chunk_size)
            ):
                offset = max(start - margin, 0)
                end = min(start + chunk_size, len(text))
                rows.append(
                    (
                        doc_index,
                        chunk_index,
                        start - offset,
                        end - offset,
                        text[offset : end + margin],
                    )
                )
        return dict(
            zip(("of", "index", "start", "end", "chunk"), map(pa.array, zip(*rows)))
        )

    chunks = map_texts(
        long_docs,
        split_batch,
        "index long, start long, end long, chunk string",
        _DOCUMENT_KEY,
    )
    return chunks.groupBy(
        *_CHUNK_KEY, "start", "end", F.col("chunk").alias("data")
    ).agg(F.count("*").alias("copies"))


def _find_token_boundaries(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Return the distance from each chunk's start (``back``) and end (``short``) back to the nearest token boundary."""

    def compute_matrices(batch: pa.RecordBatch) -> Columns:
        lookbacks, matrices = [], []
        for text, start, end in zip(
            *(batch[name].to_pylist() for name in ("data", "start", "end"))
        ):
            entry_states, matrix = (
                model.transfer(text, start, end)
                if text
                else ([(0, 0)], np.zeros((1, 1)))
            )
            lookbacks.append([start - piece_start for piece_start, _ in entry_states])
            matrices.append(matrix.ravel())
        return {"backs": pa.array(lookbacks), "matrix": pa.array(matrices)}

    def select_boundaries(document: pa.Table) -> pa.Table:
        document = document.sort_by("index")
        lookbacks = [*document["backs"].to_pylist(), [0]]
        matrices = [
            np.reshape(flat, (len(rows), -1))
            for flat, rows in zip(document["matrix"].to_pylist(), lookbacks)
        ]
        best = [
            candidates[state]
            for candidates, state in zip(lookbacks, find_best_path(matrices))
        ]
        return (
            document.select(_CHUNK_KEY)
            .append_column("back", [best[:-1]])
            .append_column("short", [best[1:]])
        )

    matrices = map_texts(
        chunks,
        compute_matrices,
        "backs array<long>, matrix array<double>",
        [*_CHUNK_KEY, "start", "end"],
    )
    schema = "doc_id long, text_key long, index long, back long, short long"
    return matrices.groupBy(*_DOCUMENT_KEY).applyInArrow(select_boundaries, schema)


def _encode_long_texts(
    long_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    chunks = _split_into_chunks(long_docs, model, chunk_chars)
    boundaries = _find_token_boundaries(chunks, model).select(
        F.struct(*_CHUNK_KEY).alias("chunk"), "back", "short"
    )
    start = F.col("start") - F.col("back")
    end = F.col("end") - F.col("short")
    joined = chunks.withColumn("chunk", F.struct(*_CHUNK_KEY)).join(boundaries, "chunk")
    aligned_chunks = joined.withColumn(
        "data", F.substring("data", (start + 1).cast("int"), (end - start).cast("int"))
    )

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        return {"ids": _encode_batch(model.inner, batch["data"].to_pylist())}

    encoded_chunks = map_texts(
        aligned_chunks, encode_chunks, "ids array<int>", [*_CHUNK_KEY, "copies"]
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("index", "ids")))["ids"]
    encoded_docs = encoded_chunks.groupBy(*_DOCUMENT_KEY, "copies").agg(
        F.flatten(ordered_ids).alias("token_ids")
    )
    return encoded_docs.select(
        *_DOCUMENT_KEY, "token_ids", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")


def _split_by_size(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that fit in a single chunk and those that need chunking."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    is_long = (
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) > chunk_chars
    )
    columns = [
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_key"),
        text.alias("data"),
    ]
    return docs.filter(~is_long).select(*columns), docs.filter(is_long).select(*columns)


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``token_ids`` and ``text_key`` (the sanitised text's ``xxhash64``).

    A text of up to ``chunk_chars`` bytes is a single chunk with both states known, so it is encoded without a
    shuffle. Null text is treated as empty and yields no tokens, and invalid UTF-8 is replaced with U+FFFD. No BOS
    or EOS tokens are added. Duplicate rows are preserved.
    """
    short_docs, long_docs = _split_by_size(docs, chunk_chars)

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        return {"token_ids": _encode_batch(model.whole, batch["data"].to_pylist())}

    encoded_short = map_texts(
        short_docs, encode_texts, "token_ids array<int>", _DOCUMENT_KEY
    )
    return encoded_short.unionByName(_encode_long_texts(long_docs, model, chunk_chars))


def _decode_batch(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.whole.unk_id())
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    surfaces = model.surfaces.take(ids)
    texts = pc.binary_join(
        to_list_array(counts, surfaces), pa.scalar(b"", pa.large_binary())
    )
    if model.whole.normalize("a").startswith(_SPACE_MARKER):
        # Strip the dummy prefix space added during encoding, which is in the first non-control piece.
        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        first_ids = np.append(ids[non_empty], -1)[
            np.searchsorted(non_empty, counts_to_offsets(counts)[:-1])
        ].tolist()
        has_prefix = [
            model.spellings.get(first_id, "").startswith(_SPACE_MARKER)
            for first_id in first_ids
        ]
        texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
    return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())


def decode(token_ids: str | Column, model: PieceModel) -> Column:
    """Decode a column of token id arrays by concatenating the decoded bytes of each piece.

    The result is the normalised text, with U+2581 replaced by a space. A null array returns null, null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, model)

    return F.make_valid_utf8(decode_udf(token_ids).cast("string"))


def encode_with_roundtrip_check(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``, which is true if decoding restores the text.

    Token ids match those from ``encode``. Single-chunk texts are encoded and decoded in the same step, so a task
    needs only one Python worker. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    short_docs, long_docs = _split_by_size(docs, chunk_chars)

    def encode_and_verify(batch: pa.RecordBatch) -> Columns:
        ids = _encode_batch(model.whole, batch["data"].to_pylist())
        return {
            "token_ids": ids,
            "lossless": pc.equal(
                _decode_batch(ids, model), batch["data"].cast(pa.binary())
            ),
        }

    encoded_short = map_texts(
        short_docs, encode_and_verify, "token_ids array<int>, lossless boolean"
    )
    is_lossless = F.xxhash64(decode("token_ids", model)) == F.col("text_key")
    encoded_long = _encode_long_texts(long_docs, model, chunk_chars).select(
        "doc_id", "token_ids", is_lossless.alias("lossless")
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_short.unionByName(encoded_long).select(
        "doc_id", "token_ids", n_tokens, "lossless"
    )
