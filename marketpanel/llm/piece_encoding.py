"""SentencePiece encoding with a max-plus parallel scan, and decoding.

Large documents are split into chunks at arbitrary byte offsets, so any task can process any chunk.
Each chunk yields a small transfer matrix between the states at its two boundaries. The scan
combines the matrices to resolve every boundary state, then the chunks are encoded independently.
A single-chunk document has only one start state, so it is encoded without a shuffle.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import Batches, split_batches_by_size, array_to_list
from marketpanel.llm.corpus import select_texts
from marketpanel.llm.piece_lattice import PieceLattice, find_viterbi_states
from marketpanel.storage.scratch import materialize_as_table

_DEFAULT_MODEL = "piece_bpe_32k.model"
_CHUNK_BYTES = 32 << 10
_TRACED_BYTES = 6 << 20
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_CHUNK_KEY = ["row", "doc_id", "chunk"]
_CHUNK_KEY_SCHEMA = "row long, doc_id long, chunk long"


class PieceCodec:
    """Encodes and decodes text with the model at `model_path` (default: one in `TOKENIZER_DIR`).

    The model file is read once on the driver and serialized with the tasks.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        self._model = Path(path).read_bytes()

    def encode(self, docs: DataFrame, chunk_bytes: int = _CHUNK_BYTES) -> DataFrame:
        """Return `doc_id` and the `token_ids` of each row's full text, without BOS or EOS tokens.

        The ids do not depend on `chunk_bytes`. Null or empty text yields no tokens. Rows with a
        null id are dropped, duplicate rows are preserved, and empty input gives an empty result.
        """
        return self._encode(docs, chunk_bytes, lambda batches: batches, _ENCODED_SCHEMA)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. A null array gives null; an out-of-range id raises an error.

        The round trip is lossless unless the model normalizes the text or the text contains
        SentencePiece's whitespace marker, U+2581.
        """

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(self._decoded(id_lists), pa.string())

        return decode(token_ids)

    def round_trip(self, docs: DataFrame, chunk_bytes: int = _CHUNK_BYTES) -> DataFrame:
        """Encode `docs`, adding `n_tokens` and the decoded text's SHA-256 for round-trip checks."""
        schema = f"{_ENCODED_SCHEMA}, decoded_sha256 string"
        encoded = self._encode(docs, chunk_bytes, self._with_digests, schema)
        return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))

    def _encode(
        self,
        docs: DataFrame,
        chunk_bytes: int,
        postprocess: Callable[[Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Encode `docs`, applying `postprocess` in the same Python worker to avoid a second one."""
        texts = select_texts(docs)
        is_large = F.octet_length("text") > chunk_bytes
        encoded_small = texts.filter(~is_large).mapInArrow(
            lambda batches: postprocess(self._trace(batches)), schema
        )

        # Row ids are nondeterministic, so materialize them early to keep them stable on task retry.
        large_docs = texts.filter(is_large).withColumn(
            "row", F.monotonically_increasing_id()
        )
        chunks = large_docs.mapInArrow(
            lambda batches: self._split(batches, chunk_bytes),
            f"{_CHUNK_KEY_SCHEMA}, data binary, begin long, end long",
        )
        chunks = materialize_as_table(chunks).repartition(*_CHUNK_KEY)
        matrices = chunks.mapInArrow(
            self._matrices, f"{_CHUNK_KEY_SCHEMA}, matrix array<array<double>>"
        )
        states = matrices.groupBy("row").applyInArrow(
            _resolve_boundary_states, f"{_CHUNK_KEY_SCHEMA}, entry long, exit long"
        )
        encoded_chunks = chunks.join(states, _CHUNK_KEY).mapInArrow(
            self._trace_chunks, f"{_CHUNK_KEY_SCHEMA}, ids array<int>"
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
        encoded_large = encoded_chunks.groupBy("row", "doc_id").agg(
            F.flatten(sorted_chunks["ids"]).alias("token_ids")
        )
        return encoded_small.union(
            encoded_large.drop("row").mapInArrow(postprocess, schema)
        )

    @cached_property
    def _lattice(self) -> PieceLattice:
        return PieceLattice(self._model)

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def _decoded(self, id_lists: pa.Array) -> Iterator[str | None]:
        for ids in id_lists:
            non_null_ids = (
                ids.values.drop_null().to_numpy().tolist() if ids.is_valid else None
            )
            yield None if non_null_ids is None else self._pieces.decode(non_null_ids)

    def _with_digests(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = self._decoded(batch["token_ids"])
            digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
            yield batch.append_column("decoded_sha256", pa.array(digests, pa.string()))

    def _trace(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TRACED_BYTES):
            texts = [
                self._lattice.normalize(text) for text in array_to_list(batch["text"])
            ]
            yield batch.select(["doc_id"]).append_column(
                "token_ids", self._lattice.encode(texts)
            )

    def _split(self, batches: Batches, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
        """Split texts into chunks `data[begin:end]`, with a max-length piece of overlap per side."""
        for batch in split_batches_by_size(batches, "text"):
            for doc in batch.to_pylist():
                text, overlap = (
                    self._lattice.normalize(doc["text"]),
                    self._lattice.longest,
                )
                begins = np.arange(0, max(len(text), 1), chunk_bytes)
                data_starts, ends = np.maximum(begins - overlap, 0), np.minimum(
                    begins + chunk_bytes, len(text)
                )
                yield pa.record_batch(
                    {
                        "row": np.full(len(begins), doc["row"]),
                        "doc_id": np.full(len(begins), doc["doc_id"]),
                        "chunk": np.arange(len(begins)),
                        "data": [
                            text[start : end + overlap]
                            for start, end in zip(data_starts, ends)
                        ],
                        "begin": begins - data_starts,
                        "end": ends - data_starts,
                    }
                )

    def _matrices(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            chunks = batch.select(["data", "begin", "end"]).to_pylist()
            matrices = [
                self._lattice.transfer_matrix(**chunk).tolist() for chunk in chunks
            ]
            yield batch.select(_CHUNK_KEY).append_column("matrix", pa.array(matrices))

    def _trace_chunks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        def get_piece_end(data: bytes, boundary: int, state: int) -> int:
            return boundary + self._lattice.states_at(data, boundary)[state][0]

        for batch in split_batches_by_size(batches, "data", _TRACED_BYTES):
            columns = (
                array_to_list(batch[name])
                for name in ("data", "begin", "entry", "end", "exit")
            )
            texts = [
                data[
                    get_piece_end(data, begin, entry_state) : get_piece_end(
                        data, end, exit_state
                    )
                ]
                for data, begin, entry_state, end, exit_state in zip(*columns)
            ]
            yield batch.select(_CHUNK_KEY).append_column(
                "ids", self._lattice.encode(texts)
            )


def _resolve_boundary_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    states = find_viterbi_states(
        [np.array(matrix) for matrix in chunks["matrix"].to_pylist()]
    )
    keys = {name: chunks[name] for name in _CHUNK_KEY}
    return pa.table({**keys, "entry": states[:-1], "exit": states[1:]})
