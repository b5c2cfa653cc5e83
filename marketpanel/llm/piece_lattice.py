"""SentencePiece segmentation as the Viterbi path through a lattice, in max-plus arithmetic.

The lattice has an edge for each piece that occurs in the text, weighted by the piece's score. This
is sufficient for a unigram model. For a BPE model, an edge has weight minus infinity unless running
the merges on its predecessor's text and its own yields exactly those two pieces. The only remaining
path is the BPE tokenization (Berglund et al., "Constructing a BPE Tokenization DFA", 2024).
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from marketpanel.llm.batches import lengths_to_offsets

# (bytes past the boundary, piece id) for the piece that covers the byte before a boundary.
State = tuple[int, int]

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# This byte never occurs in UTF-8, so no piece can span it.
_BOUNDARY_BYTE = b"\xff"
_PAIR_CACHE_SLOTS = 2_000_003
# SentencePiece scores an unknown character this much below the rarest piece.
_UNKNOWN_PENALTY = 10


class PieceLattice:
    """Segmentation lattice for a serialized SentencePiece `model` with byte fallback."""

    def __init__(self, model: bytes):
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.get_piece_size()))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError("The model must have byte fallback")
        # No path uses the unknown piece, so its id serves as the start-of-text sentinel.
        self._start_id = processor.unk_id()
        predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        special_mask = np.any([predicate(ids) for predicate in predicates], 0)
        self._texts = [
            "" if is_special else piece.replace(_SPACE_MARK, " ")
            for piece, is_special in zip(
                processor.id_to_piece(ids), special_mask.tolist()
            )
        ]
        self._scores = np.array(processor.get_score(ids))
        self._merge_scores = dict(zip(self._texts, self._scores.tolist()))
        # BPE scores are negated ranks, whereas unigram scores are log probabilities.
        self._is_bpe = not (self._scores % 1).any()
        self._pair_cache = np.zeros(_PAIR_CACHE_SLOTS, np.int64)
        # A unigram path may use byte fallback for any out-of-vocabulary character, at a penalty.
        self._rules_out_bytes = np.array(
            [self._is_bpe or len(text) == 1 for text in self._texts]
        )
        if not self._is_bpe:
            lead_byte_ids = self._byte_ids[np.arange(256) >> 6 != 0b10]
            self._scores[lead_byte_ids] = (
                self._scores[~special_mask].min() - _UNKNOWN_PENALTY
            )

        self._ids = {
            text.encode(): piece_id for piece_id, text in enumerate(self._texts) if text
        }
        self._lengths = np.array([len(text.encode()) or 1 for text in self._texts])
        self.longest = int(self._lengths.max())
        self._build_trie()

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalization to `text` and return UTF-8 bytes with plain spaces."""
        return self._model.normalize(text).replace(_SPACE_MARK, " ").encode()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids on the best path through each of the normalized `texts`.

        All paths converge at offsets that no piece spans, so each distinct word is encoded once.
        """
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_cut = self._is_cut(data)
        is_cut[offsets] = True
        cuts = is_cut.nonzero()[0]
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        paths = self._best_paths(words.dictionary).take(words.indices)
        word_offsets = cuts.searchsorted(offsets)
        return pa.ListArray.from_arrays(paths.offsets.take(word_offsets), paths.values)

    def states_at(self, data: bytes, boundary: int) -> list[State]:
        """Return the candidate states at `boundary` in `data`, with byte fallback last."""
        if boundary == 0:
            return [(0, self._start_id)]
        return [
            (end - boundary, self._ids[data[start:end]])
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(data)) + 1)
            if data[start:end] in self._ids
        ] + [(0, self._byte_ids[data[boundary - 1]])]

    def transfer_matrix(self, data: bytes, begin: int, end: int) -> np.ndarray:
        """Return the best score from each state at `begin` to each at `end`, up to a constant."""
        entries, exits = (
            np.array(self.states_at(data, boundary)).T for boundary in (begin, end)
        )
        # Skip the span between the first and last cut points: it adds a constant to every score.
        cuts = begin + self._is_cut(data)[begin:end].nonzero()[0]
        if len(cuts) > 1:
            data, end = (
                data[: cuts[0]] + _BOUNDARY_BYTE + data[cuts[-1] :],
                end + cuts[0] + 1 - cuts[-1],
            )
        offsets = np.arange(entries.shape[1]) * (len(data) + 1)
        tiled = np.frombuffer((data + _BOUNDARY_BYTE) * len(offsets), np.uint8)
        scores, pieces = self._sweep(
            tiled, offsets + begin + entries[0], offsets + end, entries[1]
        )
        exit_offsets = offsets[:, None] + end + exits[0]
        return np.where(pieces[exit_offsets] == exits[1], scores[exit_offsets], -np.inf)

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Run a vectorized Viterbi forward pass over all `words`, then backtrack each path."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        data = np.insert(word_bytes, offsets[1:], _BOUNDARY_BYTE[0])
        bounds = offsets + np.arange(len(offsets))
        starts, positions = bounds[:-1], bounds[1:] - 1
        _, pieces = self._sweep(data, starts, positions, self._start_id)
        is_on_path = np.zeros(len(data), bool)
        while len(positions):
            is_on_path[positions] = True
            positions = positions - self._lengths[pieces[positions]]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
        ends = is_on_path.nonzero()[0]
        return pa.ListArray.from_arrays(ends.searchsorted(bounds), pieces[ends])

    def _sweep(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        entry_ids: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and last piece of the best path ending at each offset of `data`.

        Runs the Viterbi forward pass over each range from `starts` to `stops`. `entry_ids` holds
        the piece that precedes each range.
        """
        scores = np.full(len(data), -np.inf)
        pieces = np.full(len(data), -1, np.int32)
        scores[starts], pieces[starts] = 0, entry_ids
        is_known = np.zeros(len(data), bool)

        def relax(origins: np.ndarray, edges: np.ndarray, length: int) -> None:
            is_known[origins] |= self._rules_out_bytes[edges]
            totals = scores[origins] + self._scores[edges]
            improved = (totals > scores[origins + length]) & self._may_follow(
                pieces[origins], edges
            )
            ends = origins[improved] + length
            scores[ends], pieces[ends] = totals[improved], edges[improved]

        while (is_active := starts < stops).any():
            starts = starts[is_active]
            stops = stops[is_active]
            origins = reachable = starts[pieces[starts] >= 0]
            nodes, length = self._first_nodes[data[origins]], 1
            while len(prefix_matches := (nodes >= 0).nonzero()[0]):
                origins, nodes = origins[prefix_matches], nodes[prefix_matches]
                edges = self._node_pieces[nodes]
                full_matches = (edges >= 0).nonzero()[0]
                relax(origins[full_matches], edges[full_matches], length)
                nodes = self._trie.get_indexer((nodes << 8) | data[origins + length])
                length += 1
            if len(unknown := reachable[~is_known[reachable]]):
                relax(unknown, self._byte_ids[data[unknown]], 1)
            starts = starts + 1
        return scores, pieces

    def _may_follow(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray | bool:
        if not self._is_bpe:
            return True
        pairs = left_ids.astype(np.int64) * len(self._texts) + right_ids
        cached = self._pair_cache[pairs % _PAIR_CACHE_SLOTS]
        if len(cache_misses := (cached >> 1 != pairs).nonzero()[0]):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = [
                self._stay_apart(*divmod(pair, len(self._texts)))
                for pair in new_pairs.tolist()
            ]
            self._pair_cache[new_pairs % _PAIR_CACHE_SLOTS] = entries = (
                new_pairs << 1
            ) | is_valid
            cached[cache_misses] = entries[inverse]
        return (cached & 1).astype(bool)

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check whether running BPE on two concatenated pieces yields the same two pieces."""
        left = self._texts[left_id]
        right = self._texts[right_id]
        if left and right and left + right in self._merge_scores:
            return False
        symbols = list(left + right)
        get_score = self._merge_scores.get
        no_merge = -np.inf
        while len(symbols) > 1:
            scores = [
                get_score(first + second, no_merge)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == no_merge:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == [text for text in (left, right) if text]

    def _is_cut(self, data: bytes) -> np.ndarray:
        """Return a mask of cut points: offsets of `data`, end included, that no piece can span."""
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = self._never_joined[_byte_pairs(data)]
        return is_cut

    def _build_trie(self) -> None:
        """Build a trie of piece prefixes, with each node keyed by its parent id and last byte."""
        nodes = {b"": -1}
        for piece in self._ids:
            while piece not in nodes:
                nodes[piece], piece = len(nodes) - 1, piece[:-1]
        prefixes = list(nodes)[1:]
        self._trie = pd.Index(
            np.array([(nodes[text[:-1]] << 8) | text[-1] for text in prefixes])
        )
        self._first_nodes = self._trie.get_indexer((-1 << 8) | np.arange(256))
        self._node_pieces = np.array(
            [self._ids.get(text, -1) for text in prefixes], np.int32
        )
        self._never_joined = np.ones(1 << 16, bool)
        pairs = _byte_pairs(_BOUNDARY_BYTE.join(self._ids))
        self._never_joined[
            pairs[
                (pairs >> 8 != _BOUNDARY_BYTE[0]) & (pairs & 0xFF != _BOUNDARY_BYTE[0])
            ]
        ] = False


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    return (values[:-1] << 8) | values[1:]


def find_viterbi_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before each of the transfer `matrices` and after the last.

    The max-plus product is associative, so the up-sweep multiplies adjacent matrices in a tree.
    The down-sweep uses each product's two outer states to resolve the state between its factors.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_viterbi_states(products + matrices[2 * len(pairs) :])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
