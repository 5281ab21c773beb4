"""Per-task solver that trains support vector machines on one size-bounded shard of examples.

Spark partitions the examples and coordinates the shards (see `svm`); this module holds the numerical routines.
A shard is one row of compressed arrays. Weights have the shape (inputs, variants, labels), so one pass over the
examples updates every one-vs-rest classifier for each hyperparameter variant in a bundle. Each variant stops on its
own duality gap, so the result is the same as fitting it alone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sweeps per proximal center update, updates per duality gap check, and maximum checks before a shard returns.
_SWEEPS, _MOVES, _MEASUREMENTS = 2, 5, 20
# Proximal coefficient (ADMM rho), scaled by the square root of the input's document frequency in the shard.
_STIFFNESS, _TERM_STIFFNESS = 1.0, 0.3
# The fraction by which coordinate steps and proposals overshoot their own solution.
_OVER_RELAXATION = 0.5
# Shared weights add this multiple of their L2 penalty to rho; a smaller rho needs more iterations as a model grows.
_PENALTY_STIFFNESS = 1.0
# Shards with at least this many examples quantize outgoing weights to this fraction of the tolerance or finer.
_LARGE_SHARD, _ROUNDING = 10_000, 1 / 16
# Duals only warm-start the next iteration, so their quantization step is this many times larger.
_DUAL_ROUNDING = 16
# Blocks with at most this many entries, including zeros, cache their matrix.
_SMALL_BLOCK_SIZE = 8_192
# Examples per band, and the minimum number of bands required to split a block.
_BAND_ROWS, _MIN_BANDS = 12, 4
# Results of small shards are buffered and flushed to Spark once they reach this many bytes.
_REPLY_BYTES = 2**20

STATE_SCHEMA = """
    shard int, bundle int, is_open array<boolean>, gaps array<double>, weights binary, resume binary,
    messages array<struct<bucket: int, proposals: binary>>
"""
WEIGHTS_SCHEMA = (
    "bundle int, feature string, token string, idf double, weights array<float>"
)


class Hyperparameters(NamedTuple):
    """Tunable settings: the L2 regularization strength and whether to fit an intercept."""

    regularisation: float = 0.0001
    fit_intercept: bool = True


class IterationContext(NamedTuple):
    """Settings shared by all shards in the current iteration. All `bundles` have the same length."""

    key: str
    label_count: int
    bundles: Sequence[Sequence[Hyperparameters]]
    tolerance: float
    seed: int


class _ShardState(NamedTuple):
    """Consensus `weights` of the inputs a shard owns, its part of the duality `gaps`, and its warm-start values."""

    weights: np.ndarray
    gaps: np.ndarray
    proposals: np.ndarray
    duals: np.ndarray


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress arrays. Grouping bytes by significance helps small and rounded values compress."""
    byte_views = (
        array.ravel().view(np.uint8).reshape(-1, array.itemsize) for array in arrays
    )
    planes = b"".join(plane.copy() for array in byte_views for plane in array.T)
    header = json.dumps(
        [len(planes), [(array.dtype.str, array.shape) for array in arrays]]
    )
    return header.encode() + b"\n" + pa.compress(planes, "zstd", asbytes=True)


def _decompress_arrays(frozen: pa.Scalar) -> list[np.ndarray]:
    header, _, body = frozen.as_py().partition(b"\n")
    size, layouts = json.loads(header)
    planes = np.frombuffer(pa.decompress(body, size, "zstd", asbytes=True), np.uint8)
    arrays = []
    for dtype, shape in layouts:
        itemsize = np.dtype(dtype).itemsize
        count = math.prod(shape)
        arrays.append(
            np.stack(planes[: itemsize * count].reshape(itemsize, count), axis=1)
            .view(dtype)
            .reshape(shape)
        )
        planes = planes[itemsize * count :]
    return arrays


def _build_single_row(
    table: pa.Table, columns: Sequence[str], **values: bytes | pa.Array | np.ndarray
) -> pa.Table:
    """Select `columns` from the first row of `table` and append `values` as binary or list columns."""
    extra_cols = {
        name: (
            [value]
            if isinstance(value, bytes)
            else pa.ListArray.from_arrays([0, len(value)], pa.array(value))
        )
        for name, value in values.items()
    }
    return pa.table({**_repeat_first_row(table, columns, 1), **extra_cols})


def _repeat_first_row(
    table: pa.Table, columns: Sequence[str], num_rows: int
) -> dict[str, pa.Array]:
    return {name: pa.repeat(table[name][0], num_rows) for name in columns}


def _flatten_to_numpy(shard: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(shard[name]).to_numpy()


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index (-1 for null) and the dictionary of distinct values."""
    chunks = values.dictionary_encode().unify_dictionaries().chunks
    return (
        np.concatenate([chunk.indices.fill_null(-1).to_numpy() for chunk in chunks]),
        chunks[-1].dictionary,
    )


def map_shards(
    batches: Iterator[pa.RecordBatch],
    key_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Apply `func` to each group of consecutive rows with the same values in `key_cols`."""
    results, buffered_bytes = [], 0
    for _, group in groupby(
        _split_batches_by_key(batches, key_cols), lambda item: item[0]
    ):
        results.append(func(pa.Table.from_batches([batch for _, batch in group])))
        buffered_bytes += results[-1].get_total_buffer_size()
        if buffered_bytes >= _REPLY_BYTES:
            yield from pa.concat_tables(results).combine_chunks().to_batches()
            results, buffered_bytes = [], 0
            # Workers are reused, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()
    if results:
        yield from pa.concat_tables(results).combine_chunks().to_batches()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        start = 0
        for key, rows in groupby(zip(*(batch[name].to_pylist() for name in key_cols))):
            length = len(list(rows))
            yield key, batch.slice(start, length)
            start += length


def compact_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Copy `batch` with dictionary-encoded features and tokens, to save memory while its shard is being buffered."""
    cells = batch["cells"]
    names = ["feature", "token", "count"]
    feature, token, count = map(cells.values.field, names)
    # All columns share one buffer, which any uncopied view would keep alive.
    fields = [
        feature.dictionary_encode(),
        token.dictionary_encode(),
        count.to_numpy().copy(),
    ]
    encoded = pa.ListArray.from_arrays(
        cells.offsets.to_numpy().copy(), pa.StructArray.from_arrays(fields, names)
    )
    return (
        batch.drop_columns("cells")
        .take(np.arange(len(batch)))
        .append_column("cells", encoded)
    )


def pack_shard(
    table: pa.Table, header_cols: Sequence[str], kept_type: pa.DataType
) -> pa.Table:
    """Pack a shard's rows into a single row that lists each input once and references it by index in `cells`."""
    order = np.argsort(table["shuffled"].to_numpy(), kind="stable")
    cells = pc.list_flatten(table["cells"])
    row_idx = np.repeat(
        np.argsort(order).astype(np.int32),
        pc.list_value_length(table["cells"]).to_numpy(),
    )
    (feature, features), (token, tokens) = (
        _dictionary_encode(pc.struct_field(cells, name))
        for name in ("feature", "token")
    )
    by_row = np.argsort(row_idx, kind="stable").astype(np.int32)
    by_row = by_row[token[by_row] >= 0]
    col_idx, pairs = _dictionary_encode(
        pa.chunked_array(
            [token[by_row].astype(np.int64) * len(features) + feature[by_row]]
        )
    )
    token, feature = np.divmod(pairs.to_numpy(), len(features))
    is_term, is_bias = (
        (features.to_numpy(zero_copy_only=False) == name)[feature]
        for name in ("term", "bias")
    )
    counts = pc.struct_field(cells, "count").to_numpy()[by_row]
    return _build_single_row(
        table,
        header_cols,
        kept=table["kept"].take(order).cast(kept_type).combine_chunks(),
        cells=_compress_arrays(
            np.bincount(row_idx[by_row]), col_idx, counts, is_term, is_bias
        ),
        features=features.take(feature),
        tokens=tokens.take(token),
        doc_freqs=np.bincount(col_idx).astype(np.int32),
    )


def annotate_shared_inputs(shard: pa.Table, shared: pa.Table) -> pa.Table:
    """Attach the model-wide `doc_freq` and `input_id`, and this shard's `share`, for inputs shared across shards."""
    shared = shared.sort_by("input_no")
    arrays = (
        shared[name].to_numpy()
        for name in ("input_no", "doc_freq", "share", "input_id")
    )
    return shard.drop_columns("place").append_column(
        "shared", pa.array([_compress_arrays(*arrays)])
    )


def score_shard(
    shard: pa.Table,
    vocab: pa.Table,
    model: Sequence[str],
    width: int,
    kept_type: pa.DataType,
) -> pa.Table:
    """Compute `scores` for a shard's rows from the `idf` and `weights` of the inputs in their model's vocabulary."""
    lengths, col_idx, counts, is_term, _ = _decompress_arrays(shard["cells"][0])
    size = len(lengths)
    vocab_lookup = np.full(len(is_term), -1)
    vocab_lookup[vocab["input_no"].to_numpy()] = np.arange(len(vocab))
    row_idx = np.repeat(np.arange(size), lengths)
    vocab_idx = vocab_lookup[col_idx]
    in_text = is_term[col_idx]
    terms = (vocab_idx >= 0) & in_text
    others = (vocab_idx >= 0) & ~in_text
    term_rows = row_idx[terms]
    term_idx = vocab_idx[terms]
    other_rows = row_idx[others]
    other_idx = vocab_idx[others]
    tfidf = counts[terms] * np.nan_to_num(vocab["idf"].to_numpy())[term_idx]
    text_norm = np.sqrt(np.bincount(term_rows, tfidf**2, size))
    scores = np.empty((size, width))
    for i, raw_weights in enumerate(
        _flatten_to_numpy(vocab, "weights").reshape(-1, width).T
    ):
        has_weight = ~np.isnan(raw_weights)
        weights = np.where(has_weight, raw_weights, 0)
        text_scores = np.bincount(
            term_rows, tfidf * weights[term_idx], size
        ) / np.where(text_norm > 0, text_norm, 1)
        scores[:, i] = np.bincount(other_rows, weights[other_idx], size) + text_scores
        scores[np.bincount(other_rows, has_weight[other_idx], size) == 0, i] = np.nan
    score_lists = pa.ListArray.from_arrays(
        np.arange(size + 1) * width, pa.array(scores.ravel(), from_pandas=True)
    )
    passthrough = pc.list_flatten(shard["kept"]).cast(kept_type)
    return pa.table(
        {
            **_repeat_first_row(shard, model, size),
            "kept": passthrough,
            "scores": score_lists,
        }
    )


def _compute_idf(doc_freqs: np.ndarray, example_count: int) -> np.ndarray:
    return np.log((1 + example_count) / (1 + doc_freqs)) + 1


def _sum_by_variant(values: np.ndarray) -> np.ndarray:
    return values.sum(axis=(0, 2), dtype=np.float64)


class _FeatureMatrix(NamedTuple):
    """An (examples, inputs) matrix. The leading columns are `dense`; the rest are block-diagonal, stored as `bands`.

    Both matrix products take and return arrays with additional axes for variants and labels.
    """

    dense: np.ndarray
    bands: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the per-input `weights`."""
        (size, num_dense), flat = self.dense.shape, weights.reshape(len(weights), -1)
        scores = self.dense.dot(flat[:num_dense])
        if self.bands.size:
            count, rows, width = self.bands.shape
            scores[: count * rows] += (
                self.bands @ flat[num_dense:].reshape(count, width, -1)
            ).reshape(count * rows, -1)
        return scores.reshape(size, -1, weights.shape[2])

    def forces(self, duals: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by the per-example `duals`."""
        flat = duals.reshape(len(duals), -1)
        product = self.dense.T.dot(flat)
        if self.bands.size:
            count, rows, width = self.bands.shape
            banded = self.bands.mT @ flat[: count * rows].reshape(count, rows, -1)
            product = np.concatenate([product, banded.reshape(count * width, -1)])
        return product.reshape(len(product), -1, duals.shape[2])


class _ExampleBlock:
    """A mini-batch of consecutive examples and the `inputs` that occur in them.

    Most inputs of a large block occur in only one example. Storing them in its band lets matrix products skip zeros.
    """

    def __init__(
        self,
        rows: np.ndarray,
        cols: np.ndarray,
        values: np.ndarray,
        inv_curvature: np.ndarray,
    ):
        self.examples = slice(int(rows[0]), int(rows[-1]) + 1)
        size = int(rows[-1] - rows[0]) + 1
        rows = rows - rows[0]
        self.inputs, local_cols = np.unique(cols, return_inverse=True)
        self._cells = rows * len(self.inputs) + local_cols
        num_bands = size // _BAND_ROWS
        width = 0
        if num_bands >= _MIN_BANDS:
            width = self._fill_bands(rows, local_cols, size, num_bands)
        self._shapes = (size, len(self.inputs) - num_bands * width), (
            num_bands,
            _BAND_ROWS,
            width,
        )
        self._value, self.give, self._matrix = (
            values.astype(np.float32),
            inv_curvature.take(self.inputs, axis=0),
            None,
        )
        # All examples in a block update at once, so scale each step down by the example's overlap with the others.
        matrix = self.matrix()
        overlap = _FeatureMatrix(
            *(part * part.sum(axis=-2, keepdims=True) for part in matrix)
        )
        self.step_size = (1 + _OVER_RELAXATION) / np.maximum(
            overlap.scores(self.give), 1e-12
        )
        if matrix.dense.size + matrix.bands.size <= _SMALL_BLOCK_SIZE:
            self._matrix = matrix

    def _fill_bands(
        self, rows: np.ndarray, local_cols: np.ndarray, size: int, num_bands: int
    ) -> int:
        """Move the same number of single-occurrence inputs into each band and return that number."""
        singletons = np.flatnonzero(np.bincount(local_cols)[local_cols] == 1)
        starts = np.searchsorted(
            rows[singletons], np.arange(num_bands + 1) * _BAND_ROWS
        )
        offsets = np.arange(np.diff(starts).min())
        banded_idx = singletons[starts[:-1, None] + offsets]
        is_dense = np.ones(len(self.inputs), bool)
        is_dense[local_cols[banded_idx]] = False
        num_dense = len(self.inputs) - banded_idx.size
        self.inputs = np.append(
            self.inputs[is_dense], self.inputs[local_cols[banded_idx]]
        )
        self._cells = rows * num_dense + is_dense.cumsum()[local_cols] - 1
        self._cells[banded_idx] = (
            size * num_dense + rows[banded_idx] * len(offsets) + offsets
        )
        return len(offsets)

    def matrix(self) -> _FeatureMatrix:
        """Return the block's feature matrix. Large matrices are built on demand so the shard stays sparse in memory."""
        if self._matrix is not None:
            return self._matrix
        dense_size, banded_size = map(math.prod, self._shapes)
        cells = np.zeros(dense_size + banded_size, np.float32)
        cells[self._cells] = self._value
        return _FeatureMatrix(
            cells[:dense_size].reshape(self._shapes[0]),
            cells[dense_size:].reshape(self._shapes[1]),
        )


class _ShardSubproblem:
    """A shard's ADMM subproblem: hinge loss, its share of the L2 penalty, and a proximal term on each weight.

    It covers only the unconverged variants of the shard's bundle. With two labels it fits only the first,
    since the second classifier's weights are the negation of the first's.
    """

    def __init__(self, shard: pa.Table, is_open: np.ndarray, context: IterationContext):
        self.is_open = is_open
        variants = compress(context.bundles[shard["bundle"][0].as_py()], is_open)
        regularisation, fit_intercept = map(np.array, zip(*variants))
        lengths, col_idx, counts, is_term, is_bias = _decompress_arrays(
            shard["cells"][0]
        )
        self.model_size = shard["example_count"][0].as_py()
        self.own_freqs = np.bincount(col_idx)
        doc_freqs = self.own_freqs.copy()
        shares = np.ones(len(is_term))
        # The shard that assigned an input's id owns it: it stores the consensus weights and accounts for the residual.
        self.is_own = np.ones(len(is_term), bool)
        if "shared" in shard.column_names:
            input_idx, shared_freqs, local_shares, input_ids = _decompress_arrays(
                shard["shared"][0]
            )
            self.is_own[input_idx] = input_ids >> 32 == shard["shard"][0].as_py()
            doc_freqs[input_idx], shares[input_idx] = shared_freqs, local_shares
        # Only terms are IDF-weighted: other inputs are treated as present in every example.
        self.doc_freqs = np.where(is_term, doc_freqs, self.model_size)
        self.idfs = _compute_idf(self.doc_freqs, self.model_size)

        self.is_shared, self.own_shares = shares < 1, shares[
            self.is_own, None, None
        ].astype(np.float32)
        self.is_large_part = self.is_shared.any() and len(lengths) >= _LARGE_SHARD
        self.penalty = np.outer(
            self.model_size * shares * ~is_bias, regularisation
        ).astype(np.float32)[:, :, None]
        rho = np.where(is_term, _TERM_STIFFNESS, _STIFFNESS) * np.sqrt(self.own_freqs)
        self.stiffness = rho.astype(np.float32)[:, None, None]
        self.stiffness = (
            self.stiffness
            + _PENALTY_STIFFNESS * self.penalty * self.is_shared[:, None, None]
        )
        # Inverse curvature of each weight's L2 and proximal terms; zero for an intercept that is not fitted.
        self.give = (fit_intercept | ~is_bias[:, None])[:, :, None] / (
            self.penalty + self.stiffness
        )

        labels = _flatten_to_numpy(shard, "model_labels")
        self.step = context
        fitted, self.signs = (
            (labels[:1], [1, -1]) if len(labels) == 2 else (labels, [1])
        )
        self.targets = np.where(
            _flatten_to_numpy(shard, "kept")[:, None, None] == fitted,
            np.float32(1),
            np.float32(-1),
        )
        self.bounds = np.minimum(self.targets, 0), np.maximum(self.targets, 0)
        self.duals = np.zeros(
            (len(self.targets), len(regularisation), len(fitted)), np.float32
        )
        # For frequent inputs rho grows with the square root of the shard size, so many examples can update at once.
        block_rows = int(np.sqrt(len(lengths)) / 2) + 1
        offsets = np.append(0, lengths.cumsum())
        self.blocks = []
        for start in range(0, len(lengths), block_rows):
            end = min(start + block_rows, len(lengths))
            row_idx = np.arange(end - start).repeat(lengths[start:end])
            cells = slice(offsets[start], offsets[end])
            values = counts[cells] * self.idfs[col_idx[cells]]
            in_text = is_term[col_idx[cells]]
            values[in_text] /= np.sqrt(np.bincount(row_idx, values**2 * in_text))[
                row_idx[in_text]
            ]
            self.blocks.append(
                _ExampleBlock(start + row_idx, col_idx[cells], values, self.give)
            )

    def solve(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Solve to within half the tolerance and return the weights, duals and duality gaps.

        Runs dual coordinate descent (Hsieh et al., 2008) on one block of examples at a time, warm-started from `duals`.
        The proximal `centers` of unshared inputs track their weights, and variants are dropped as they converge.
        A large shard of a multi-shard model returns early with infinite gaps: the consensus step is about to
        update its centers, and its gaps are evaluated there.
        """
        rng = np.random.default_rng(self.step.seed)
        weights = np.ascontiguousarray(self.give * self.stiffness * centers)
        for block in self.blocks:
            weights[block.inputs] += block.give * block.matrix().forces(
                self.duals[block.examples]
            )
        unshared = (
            np.flatnonzero(~self.is_shared) if self.is_shared.any() else slice(None)
        )
        active = np.arange(weights.shape[1])
        centers = centers[unshared]
        solution = np.empty_like(weights)
        duals = np.empty_like(self.duals)
        gaps = np.empty(len(active))
        for _ in range(_MEASUREMENTS):
            center_coef = self.give[unshared] * self.stiffness[unshared]
            for _ in range(_MOVES):
                for _ in range(_SWEEPS):
                    rng.shuffle(self.blocks)
                    self._sweep(weights)
                delta = weights[unshared] - centers
                centers += delta
                weights[unshared] += center_coef * delta
            if self.is_large_part:
                return weights, self.duals, np.full(len(active), np.inf)
            solution[:, active], duals[:, active], gaps[active] = (
                weights,
                self.duals,
                self.gaps(weights),
            )
            keep = gaps[active] > self.step.tolerance / 2 * len(self.targets)
            if not keep.any():
                break
            if not keep.all():
                active = active[keep]
                weights = weights.compress(keep, 1)
                centers = centers.compress(keep, 1)
                self._narrow(keep)
        return solution, duals, gaps

    def _narrow(self, keep_mask: np.ndarray) -> None:
        self.penalty, self.give = self.penalty.compress(
            keep_mask, 1
        ), self.give.compress(keep_mask, 1)
        self.duals, self.stiffness = self.duals.compress(
            keep_mask, 1
        ), self.stiffness.compress(keep_mask, 1)
        for block in self.blocks:
            block.give, block.step_size = block.give.compress(
                keep_mask, 1
            ), block.step_size.compress(keep_mask, 1)

    def _sweep(self, weights: np.ndarray) -> None:
        # NumPy scatters an input's weights much faster as one record than as a row of numbers.
        record_dtype = np.dtype((np.void, weights[0].nbytes))
        records, lower, upper = weights.ravel().view(record_dtype), *self.bounds
        for block in self.blocks:
            rows = block.examples
            matrix = block.matrix()
            block_weights = weights.take(block.inputs, axis=0)
            duals = self.duals[rows]
            unclipped = duals + block.step_size * (
                self.targets[rows] - matrix.scores(block_weights)
            )
            dual_delta = (
                np.minimum(np.maximum(unclipped, lower[rows]), upper[rows]) - duals
            )
            duals += dual_delta
            weight_delta = matrix.forces(dual_delta)
            weight_delta *= block.give
            block_weights += weight_delta
            records.put(block.inputs, np.frombuffer(block_weights, record_dtype))

    def gaps(
        self, weights: np.ndarray, shared_residual: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return this shard's contribution to each variant's duality gap, multiplied by the model's example count.

        The gap bounds how much the objective can improve within an L-infinity distance of 1 from `weights`. An input's
        stationarity residual is `penalty * weights - X.T @ duals`; for a shared input, it depends on the other shards.
        """
        slack, residual = 0.0, self.penalty * weights
        for block in self.blocks:
            matrix = block.matrix()
            duals = self.duals[block.examples]
            violation = 1 - self.targets[block.examples] * matrix.scores(
                weights.take(block.inputs, axis=0)
            )
            slack += _sum_by_variant(
                np.maximum(violation, 0) - np.abs(duals) * violation
            )
            residual[block.inputs] -= matrix.forces(duals)
        residual[self.is_shared & self.is_own] = shared_residual
        abs_grad = np.abs(residual[self.is_own]) * (self.give[self.is_own] > 0)
        penalty = self.penalty[self.is_own]
        step = np.minimum(abs_grad / np.maximum(penalty, 1e-12), 1)
        return len(self.signs) * (
            slack
            + _sum_by_variant((abs_grad - penalty / 2 * step) * step / self.own_shares)
        )

    @property
    def grid(self) -> float:
        """Quantization step: a power of two well below the tolerance, or 0. Most weights round to 0 or a few bits."""
        step = (
            self.is_large_part
            * self.step.tolerance
            * min(_ROUNDING, 1 / self.targets.shape[2])
        )
        return 2.0 ** math.floor(math.log2(step)) if step > 0 else 0.0

    def advance(
        self, prev: _ShardState | None, consensus: np.ndarray | None
    ) -> _ShardState:
        """Run one iteration on unconverged variants, given the `consensus` of the `prev` shared-input proposals."""
        shared = self.is_shared
        is_open = self.is_open
        shape = self.duals.shape[1:]
        weights = np.zeros((len(shared), *shape), np.float32)
        gaps = np.full(shape[0], np.inf)
        scaled_dual = 0.0
        if prev is not None:
            self.duals[:], weights = prev.duals[:, is_open], prev.proposals.compress(
                is_open, 1
            )
        if consensus is not None:
            consensus = consensus.compress(is_open, 1)
            scaled_dual = weights[shared] - consensus
            weights[shared] = consensus
            # Summed over all shards, the offsets from the proximal centers match the change in the consensus.
            owned = shared & self.is_own
            delta = (
                weights[owned] - prev.weights[shared[self.is_own]].compress(is_open, 1)
            ) / (1 + _OVER_RELAXATION)
            gaps = self.gaps(
                weights,
                (_OVER_RELAXATION * self.penalty - self.stiffness)[owned] * delta,
            )

        centers = weights.copy()
        centers[shared] -= scaled_dual
        proposals, duals, local_gaps = self.solve(centers)
        proposals[shared] += scaled_dual + _OVER_RELAXATION * (
            proposals[shared] - weights[shared]
        )
        if not shared.any():
            weights, gaps = proposals, local_gaps

        quantized = _quantize(proposals, self.grid), _quantize(
            duals, min(_DUAL_ROUNDING * self.grid, 1)
        )
        state = _ShardState(weights[self.is_own], gaps / self.model_size, *quantized)
        if is_open.all():
            return state
        (
            prev.weights[:, is_open],
            prev.gaps[is_open],
            prev.proposals[:, is_open],
            prev.duals[:, is_open],
        ) = state
        prev.proposals[:, ~is_open] = prev.duals[:, ~is_open] = 0
        return prev


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    # Adding zero normalizes -0.0 to 0.0.
    return np.rint(values / step) * step + 0.0 if step else values


def fit_shard(
    shard: pa.Table, context: IterationContext, max_iterations: int
) -> pa.Table:
    """Fit a single-shard model and return its weights. The first row lists gaps above the tolerance in `open_gaps`."""
    state = None
    is_open = np.ones(len(context.bundles[0]), bool)
    for iteration in range(max_iterations):
        problem = _ShardSubproblem(
            shard, is_open, context._replace(seed=context.seed + iteration)
        )
        state = problem.advance(state, None)
        is_open = state.gaps > context.tolerance
        if not is_open.any():
            break
    rows = _build_weight_rows(
        shard, np.arange(len(state.weights)), problem.idfs, state.weights, context
    )
    offsets = np.append(0, np.full(len(rows), is_open.sum()))
    return rows.append_column(
        "open_gaps", pa.ListArray.from_arrays(offsets, state.gaps[is_open])
    )


def advance_shard(
    shard: pa.Table, updates: pa.Table | None, context: IterationContext
) -> pa.Table:
    """Run one iteration on one shard of a multi-shard model and return its new state, without its examples.

    One row of `updates` holds the previous state; each other row holds the `consensus` for a `bucket` of shared inputs.
    The state's `messages` are the next proposals for those buckets. `updates` is empty once the model has finished.
    """
    if updates is not None and not len(updates):
        return pa.table({})
    input_idx, _, _, input_ids = _decompress_arrays(shard["shared"][0])
    buckets = (input_ids + (input_ids >> 32)) % shard["shard_count"][0].as_py()
    by_bucket = np.lexsort((input_ids, buckets))
    prev = None
    consensus = None
    is_open = np.ones(len(context.bundles[0]), bool)
    if updates is not None:
        stored = updates.filter(updates["bucket"].is_null())
        replies = updates.filter(updates["bucket"].is_valid())
        prev = _ShardState(
            _decompress_arrays(stored["weights"][0])[-1],
            _flatten_to_numpy(stored, "gaps").copy(),
            *_decompress_arrays(stored["resume"][0]),
        )
        is_open = _flatten_to_numpy(stored, "is_open")
        means = [
            _decompress_arrays(mean)[0]
            for mean in replies.sort_by("bucket")["consensus"]
        ]
        consensus = np.concatenate(means)[np.argsort(by_bucket)] if means else None
    problem = _ShardSubproblem(shard, is_open, context)
    state = problem.advance(prev, consensus)

    bucket_ids, starts = np.unique(buckets[by_bucket], return_index=True)
    # Send counts instead of shares: shares are proportional to their square roots, and counts compress far better.
    local_freqs = problem.own_freqs[input_idx]
    quant_step = np.array([problem.grid])
    proposals = [
        _compress_arrays(
            input_ids[indices],
            local_freqs[indices],
            state.proposals[input_idx[indices]],
            quant_step,
        )
        for indices in np.split(by_bucket, starts)[1:]
    ]
    fields = [bucket_ids.astype(np.int32), pa.array(proposals, pa.binary())]
    return _build_single_row(
        shard,
        [context.key, "shard", "bundle"],
        is_open=is_open,
        gaps=state.gaps,
        weights=_compress_arrays(
            problem.is_own, problem.doc_freqs[problem.is_own], state.weights
        ),
        resume=_compress_arrays(state.proposals, state.duals),
        messages=pa.StructArray.from_arrays(fields, ["bucket", "proposals"]),
    )


def compute_consensus(messages: pa.Table, model: Sequence[str]) -> pa.Table:
    """For each `sender`, return the mean of all proposals for its inputs, weighted by each shard's share."""
    messages = messages.sort_by("sender")
    input_ids, local_freqs, proposals, quant_steps = zip(
        *map(_decompress_arrays, messages["proposals"])
    )
    unique_ids = np.unique(np.concatenate(input_ids))
    indices = [np.searchsorted(unique_ids, ids) for ids in input_ids]
    sums = np.zeros((len(unique_ids), *proposals[0].shape[1:]))
    share_totals = np.zeros((len(unique_ids), 1, 1))
    for idx, freqs, proposal in zip(indices, local_freqs, proposals):
        sqrt_freqs = np.sqrt(freqs)[:, None, None]
        sums[idx] += sqrt_freqs * proposal
        share_totals[idx] += sqrt_freqs
    means = _quantize(
        (sums / share_totals).astype(np.float32), float(np.min(quant_steps))
    )
    replies = [_compress_arrays(means[idx]) for idx in indices]
    routing_cols = {"shard": messages["sender"], "bucket": messages["shard"]}
    return pa.table(
        {
            **_repeat_first_row(messages, model, len(messages)),
            **routing_cols,
            "consensus": replies,
        }
    )


def extract_shard_weights(
    vocab: pa.Table, state: pa.Table, context: IterationContext
) -> pa.Table:
    """Return the consensus weights of the inputs this shard owns, meaning those whose id it assigned."""
    is_owned, doc_freqs, weights = _decompress_arrays(state["weights"][0])
    idfs = _compute_idf(doc_freqs, vocab["example_count"][0].as_py())
    return _build_weight_rows(vocab, np.flatnonzero(is_owned), idfs, weights, context)


def _build_weight_rows(
    shard: pa.Table,
    input_idx: np.ndarray,
    idfs: np.ndarray,
    weights: np.ndarray,
    context: IterationContext,
) -> pa.Table:
    """Build one row of weights per input. A binary model's second label is negated, and absent labels are null."""
    labels = _flatten_to_numpy(shard, "model_labels")
    width = weights.shape[1] * context.label_count
    dense = np.full((*weights.shape[:2], context.label_count), np.nan, np.float32)
    dense[:, :, labels] = weights * np.float32([1, -1] if len(labels) == 2 else [1])
    vectors = pa.ListArray.from_arrays(
        np.arange(len(dense) + 1) * width, pa.array(dense.ravel(), from_pandas=True)
    )
    input_cols = {
        name: pc.list_flatten(shard[f"{name}s"]).take(input_idx)
        for name in ("feature", "token")
    }
    return pa.table(
        {
            **_repeat_first_row(shard, [context.key, "bundle"], len(dense)),
            **input_cols,
            "idf": idfs,
            "weights": vectors,
        }
    )
