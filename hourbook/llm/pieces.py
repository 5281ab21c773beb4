"""SentencePiece encoding and decoding, using a max-plus scan to distribute large documents across tasks.

A document longer than one chunk is normalized and split at even intervals, including inside words. Each chunk yields
a transfer matrix between the states at its two boundaries (see `piece_lattice`). A document's matrices are combined
associatively to determine the state at every boundary, and each chunk then encodes its own segment of the path.
Single-chunk documents skip the scan. For BPE and unigram models without user-defined symbols, the token ids match
those from encoding the whole text at once, except that ties between unigram paths may be broken differently.

Edge cases: null or empty text has no tokens, and null ids decode to an empty string. Every input row produces an
output row, including duplicates. An empty table returns an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from hourbook.llm.batches import make_arrow_udf, iter_rows
from hourbook.llm.corpus import DOCUMENT_KEY, document_key, text_or_empty
from hourbook.llm.piece_lattice import SPACE_MARK, Lattice, best_leads
from hourbook.scale.joins import join_null_safe

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768

_CHUNK_KEY = [*DOCUMENT_KEY, "n_rows", "chunk"]
_CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, chunk bigint, window string, low bigint, high bigint"


class PieceTokenizer:
    """SentencePiece tokenizer that loads its model on the driver, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""

    def __init__(self, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS):
        self.model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.model)
        self.margin = max(
            map(len, processor.id_to_piece(list(range(processor.piece_size()))))
        )
        if chunk_chars < 4 * self.margin:
            raise ValueError(
                f"A chunk must have room for four pieces, which is {4 * self.margin} characters."
            )
        self.chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row and return its `doc_id`, `text_hash` and `token_ids`."""
        return self._encode(docs, verify=False).drop("round_trip")

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids. The result matches the original text apart from the model's normalization."""
        model = self.model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model)
            for batch in batches:
                rows = (
                    ids.values.to_numpy().tolist() if ids.is_valid else []
                    for ids in batch
                )
                yield pa.array(
                    (_decode_ids(processor, ids) for ids in rows),
                    pa.string(),
                    size=len(batch),
                )

        return arrow_udf(decode_batches, "string")(token_ids)

    def encode_and_verify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `token_ids` and whether the ids decode to its text (`round_trip`)."""
        n_tokens = array_size("token_ids").cast("bigint").alias("n_tokens")
        return self._encode(docs, verify=True).select(
            "doc_id", n_tokens, "token_ids", "round_trip"
        )

    def _encode(self, docs: DataFrame, verify: bool) -> DataFrame:
        """Encode documents, optionally verifying the round trip.

        Single-chunk documents are encoded and decoded in one function so a task needs one Python worker, not two.
        """
        texts = docs.select(*document_key(), text_or_empty().alias("text"))
        is_large = length("text") > self.chunk_chars
        schema = (
            "doc_id bigint, text_hash bigint, token_ids array<int>, round_trip boolean"
        )
        small_docs = texts.filter(~is_large).mapInArrow(
            partial(_encode_documents, model=self.model, verify=verify), schema
        )
        round_trip = (
            xxhash64(self.decode(col("token_ids"))) == col("text_hash")
            if verify
            else lit(False)
        )
        return small_docs.unionByName(
            self._encode_in_chunks(texts.filter(is_large)).withColumn(
                "round_trip", round_trip
            )
        )

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        split_texts = partial(
            _split_into_chunks,
            model=self.model,
            chunk_chars=self.chunk_chars,
            margin=self.margin,
        )
        chunks = texts.mapInArrow(split_texts, _CHUNK_SCHEMA)
        # This shuffle distributes a document's chunks across tasks and deduplicates chunks from duplicate rows.
        chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("n_rows"))

        transfers = chunks.select(*_CHUNK_KEY, self._transfer().alias("transfer"))
        boundary_offsets = make_arrow_udf(best_leads, "array<int>")(
            _collect_in_chunk_order("transfer")
        )
        scanned = transfers.groupBy(*DOCUMENT_KEY, "n_rows").agg(
            boundary_offsets.alias("leads")
        )
        offset_pairs = "transform(slice(leads, 2, size(leads)), (next_lead, at) -> struct(leads[at] AS lead, next_lead))"
        states = scanned.select(
            *DOCUMENT_KEY,
            "n_rows",
            posexplode(expr(offset_pairs)).alias("chunk", "ends"),
        )

        chunk_tokens = join_null_safe(chunks, states, _CHUNK_KEY).select(
            *_CHUNK_KEY, self._trace().alias("ids")
        )
        encoded = chunk_tokens.groupBy(*DOCUMENT_KEY, "n_rows").agg(
            flatten(_collect_in_chunk_order("ids")).alias("token_ids")
        )
        with_duplicates = encoded.withColumn("row", explode(sequence(lit(1), "n_rows")))
        return with_duplicates.select(*DOCUMENT_KEY, "token_ids")

    def _transfer(self) -> Column:
        model = self.model

        def compute_transfer_matrices(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            lattice = Lattice(model)
            arrow_type = pa.struct(
                {"leads": pa.list_(pa.int32()), "scores": pa.list_(pa.float64())}
            )
            return (
                pa.array(
                    [lattice.transfer(*row) for row in iter_rows(batch)], arrow_type
                )
                for batch in batches
            )

        return arrow_udf(
            compute_transfer_matrices, "leads array<int>, scores array<double>"
        )("window", "low", "high")

    def _trace(self) -> Column:
        model = self.model

        def trace_paths(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            lattice = Lattice(model)
            return (
                _to_arrow_id_lists([lattice.trace(*row) for row in iter_rows(batch)])
                for batch in batches
            )

        return arrow_udf(trace_paths, "array<int>")(
            "window", expr("low - ends.lead"), expr("high - ends.next_lead")
        )


def _collect_in_chunk_order(column: str) -> Column:
    return sort_array(collect_list(struct("chunk", column)))[column]


def _to_arrow_id_lists(rows: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def _decode_ids(processor: SentencePieceProcessor, ids: list[int]) -> str:
    return processor.decode(ids) if ids else ""


def _encode_documents(
    batches: Iterator[pa.RecordBatch], model: bytes, verify: bool
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        id_arrays, round_trips = [], []
        for (text,) in iter_rows([batch["text"]]):
            ids = processor.encode(text)
            id_arrays.append(np.array(ids, np.int32))
            round_trips.append(verify and _decode_ids(processor, ids) == text)
        encoded = batch.select(DOCUMENT_KEY).append_column(
            "token_ids", _to_arrow_id_lists(id_arrays)
        )
        yield encoded.append_column("round_trip", pa.array(round_trips, pa.bool_()))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], model: bytes, chunk_chars: int, margin: int
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in filter(len, batches):
        chunks = []
        for doc_id, text_hash, text in iter_rows(batch.columns):
            text = processor.normalize(text).replace(SPACE_MARK, " ")
            n_chunks = max(-(-len(text) // chunk_chars), 1)
            for chunk_index, (low, high) in enumerate(
                pairwise(len(text) * i // n_chunks for i in range(n_chunks + 1))
            ):
                start = max(low - margin, 0)
                chunks.append(
                    (
                        doc_id,
                        text_hash,
                        chunk_index,
                        text[start : high + margin],
                        low - start,
                        high - start,
                    )
                )
        doc_ids, *other_columns = zip(*chunks)
        column_names = [*DOCUMENT_KEY, "chunk", "window", "low", "high"]
        yield pa.record_batch(
            [pa.array(doc_ids, pa.int64()), *other_columns], column_names
        )
