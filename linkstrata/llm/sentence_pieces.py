"""Unigram encoding (Kudo, 2018) and decoding with the vocabulary of a SentencePiece model.

Texts are split into chunks at boundaries that no piece can span, typically before each word.
Chunks are deduplicated within a batch and then segmented by a Viterbi search that is vectorised
across chunks.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from linkstrata.llm.batches import map_texts, make_sliced_udf
from linkstrata.llm.double_array import DoubleArrayTrie
from linkstrata.llm.ragged import Ragged, to_struct_array

SPACE_MARKER = "▁"
# Log-probability penalty for a byte-fallback character, relative to the rarest piece.
FALLBACK_PENALTY = 10.0


def _to_log_probabilities(scores: dict[int, float]) -> dict[int, float]:
    """Convert BPE scores to log-probabilities; return unigram scores unchanged.

    A BPE model has integer scores (negated merge ranks) and lists its pieces in descending order
    of frequency. Following Zipf's law, the n-th piece is assigned a probability proportional to
    1/n.
    """
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece_id: -math.log(rank * total)
        for rank, piece_id in enumerate(sorted(scores), 1)
    }


class UnigramModel:
    """A unigram tokenizer with log-probability piece scores and 256 byte-fallback pieces.

    Texts are not normalised, so encoding is lossless; even a literal space marker round-trips via
    byte fallback. With ``dummy_prefix``, a space is prepended to a text before encoding.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        dummy_prefix: bool = True,
    ):
        surfaces = {
            idx: piece.replace(SPACE_MARKER, " ").encode()
            for idx, piece in pieces.items()
        }
        self._dummy_prefix = dummy_prefix
        self._trie = DoubleArrayTrie(
            {surface: idx for idx, surface in surfaces.items()}
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._joined = np.zeros((256, 256), bool)
        byte_pairs = {
            pair for surface in surfaces.values() for pair in zip(surface, surface[1:])
        }
        for pair in byte_pairs:
            self._joined[pair] = True
        self._joined[:, 0x80:0xC0] = True

        # Reserve an extra id as a "no piece" sentinel. It is never chosen and decodes to "".
        self._no_piece = max(*pieces, *byte_ids) + 1
        self.scores = np.full(self._no_piece + 1, -np.inf)
        self.scores[list(scores)] = list(scores.values())
        self.scores[self._byte_ids] = min(scores.values()) - FALLBACK_PENALTY
        self.scores[self._byte_ids[0x80:0xC0]] = 0
        surfaces |= {idx: bytes([byte]) for byte, idx in enumerate(byte_ids)}
        vocab = [surfaces.get(idx, b"") for idx in range(self._no_piece + 1)]
        self._surfaces = Ragged(
            np.frombuffer(b"".join(vocab), np.uint8), list(map(len, vocab))
        )

    @classmethod
    def load(cls, model_file: str) -> "UnigramModel":
        """Load a ``.model`` file with byte fallback. Only the calling process reads the file."""
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte pieces to fall back on")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(fn(i) for fn in special_checks)
        ]
        return cls(
            {idx: model.id_to_piece(idx) for idx in normal_ids},
            _to_log_probabilities({idx: model.get_score(idx) for idx in normal_ids}),
            byte_ids,
            dummy_prefix=model.normalize("a").startswith(SPACE_MARKER),
        )

    def _lattice(self, chunks: Ragged) -> np.ndarray:
        """Build the lattice of matching piece ids, indexed by ``[end, length - 1]`` in bytes."""
        chunk_ends = np.repeat(chunks.offsets[1:], chunks.lengths)
        matches = list(self._trie.matches(chunks.values, chunk_ends))
        shape = (len(chunks.values) + 1, max(len(matches), 1))
        lattice = np.full(shape, self._no_piece, np.min_scalar_type(self._no_piece))
        lattice[1:, 0] = self._byte_ids[chunks.values]
        for length, ends, piece_ids in matches:
            lattice[ends, length - 1] = piece_ids
        return lattice

    def _viterbi(self, chunks: Ragged) -> Ragged:
        """Return the most likely segmentation of each non-empty chunk.

        Ties are broken in favour of the longer last piece.
        """
        lattice = self._lattice(chunks)
        longest_first = np.argsort(-chunks.lengths)
        starts = chunks.offsets[longest_first]
        lengths = chunks.lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = np.zeros(len(lattice))
        last_length = np.zeros(len(lattice), np.int32)
        for pos, count in enumerate(active_counts.tolist(), 1):
            ends = starts[:count] + pos
            width = min(pos, lattice.shape[1])
            prefix_scores = best_scores[ends[:, None] - np.arange(width, 0, -1)]
            if width == pos:
                prefix_scores[:, 0] = 0
            totals = prefix_scores + self.scores[lattice[ends, width - 1 :: -1]]
            best = totals.argmax(axis=1)
            best_scores[ends], last_length[ends] = (
                totals[np.arange(count), best],
                width - best,
            )

        on_path = np.zeros(len(lattice), bool)
        ends = starts + lengths
        while len(ends):
            on_path[ends] = True
            ends = ends - last_length[ends]
            ends, starts = ends[ends > starts], starts[ends > starts]
        ends = np.flatnonzero(on_path)
        return Ragged(
            lattice[ends, last_length[ends] - 1].astype(np.int32),
            chunks.sums(on_path[1:]),
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        text_bytes = Ragged.of_bytes(texts)
        is_chunk_start = np.ones(len(text_bytes.values), bool)
        is_chunk_start[1:] = ~self._joined[
            text_bytes.values[:-1], text_bytes.values[1:]
        ]
        is_chunk_start[text_bytes.offsets[:-1][text_bytes.lengths > 0]] = True
        chunk_offsets = np.append(
            np.flatnonzero(is_chunk_start), len(text_bytes.values)
        )
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes.values)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        pieces = self._viterbi(Ragged.of_bytes(chunks.dictionary)).take(
            chunks.indices.to_numpy()
        )
        piece_counts = np.diff(
            pieces.offsets[np.searchsorted(chunk_offsets, text_bytes.offsets)]
        )
        return Ragged(pieces.values, piece_counts).to_arrow()

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged(id_lists.flatten().fill_null(-1).to_numpy(), lengths)
        in_range = (ids.values >= 0) & (ids.values < self._no_piece)
        surfaces = self._surfaces.take(np.where(in_range, ids.values, self._no_piece))
        encoded = Ragged(surfaces.values, ids.sums(surfaces.lengths))
        prefix = " " if self._dummy_prefix else ""
        texts = (
            encoded[row].tobytes().decode(errors="replace")
            for row in range(len(encoded))
        )
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    def encode(self, text: Column | str) -> Column:
        """Encode each text as piece ids, without truncation or BOS/EOS tokens.

        A null or empty text produces an empty array.
        """
        return map_texts(text, self.encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text, restoring spaces and reassembling byte pieces.

        Null lists and null, special or unknown ids decode to the empty string. Invalid UTF-8 is
        replaced with U+FFFD.
        """
        return make_sliced_udf(self.decode_batch, "string", 1 << 19)(ids)


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, decoded_sha256, round_trip)`` for every input row.

    Rows with a null or duplicate ``doc_id`` are included. Token ids are decoded in the same task,
    and ``round_trip`` is true if the result equals the input. A null text is treated as empty and
    has no tokens. No shuffle is required.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode_batch(texts)
        decoded = model.decode_batch(ids)
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded]
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            token_ids=ids,
            decoded_sha256=pa.array(digests, pa.string()),
            round_trip=pc.equal(decoded, texts),
        )

    fields = "n_tokens: long, token_ids: array<int>, decoded_sha256: string, round_trip: boolean"
    encoded = map_texts("text", encode_and_decode, f"struct<{fields}>")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")
