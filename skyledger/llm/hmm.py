"""A hidden Markov model over 32-bit symbols, trained by Baum-Welch on a table of sequences.

Each task runs the forward-backward algorithm over its sequences and accumulates expected counts.
Spark sums them across tasks, and only the totals, which are the size of the model, are collected.
Each task's partial counts are nearly as large, so larger models use larger partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from skyledger.llm.batches import (
    Batches,
    sizes_to_offsets,
    byte_lengths,
    concat_bytes,
    chunk_slices,
)
from skyledger.session import temporary_settings

logger = logging.getLogger(__name__)

SYMBOL_DTYPE = np.dtype("<u4")
SLAB_SYMBOLS = 400_000
_CACHED_SYMBOLS = 4096
# Minimum input symbols per count that a task emits, unless this would leave cores idle.
_MIN_SYMBOLS_PER_COUNT = 4
_ENTRIES_PER_BATCH = 1 << 15
# Without this, shuffle files from every iteration remain until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# Pseudocounts that keep every probability positive. The transition prior applies per transition.
# The emission prior applies per state and is spread over the symbols by overall frequency.
_TRANSITION_PRIOR = 0.1
_EMISSION_PRIOR = 2000.0


@dataclass(frozen=True)
class _PackedSequences:
    """A slab of consecutive time steps from several sequences, stored time-major, longest first."""

    symbols: np.ndarray
    owners: np.ndarray
    steps: list[tuple[int, int]]


def _bundles(
    sequences: pa.Array,
) -> Iterator[tuple[np.ndarray, list[_PackedSequences]]]:
    """Bucket sequences by length for vectorization. Yield each bucket's row indices and slabs."""
    symbols = concat_bytes(sequences).view(SYMBOL_DTYPE)
    lengths = byte_lengths(sequences) // SYMBOL_DTYPE.itemsize
    starts = sizes_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    for bucket in chunk_slices(lengths[order], SLAB_SYMBOLS):
        rows = order[bucket]
        batch_sizes = np.searchsorted(-lengths[rows], -np.arange(lengths[rows[0]]))
        slabs = []
        for span in chunk_slices(batch_sizes, SLAB_SYMBOLS + SLAB_SYMBOLS // 4):
            offsets = sizes_to_offsets(batch_sizes[span])
            sequence_ids = np.arange(offsets[-1]) - np.repeat(
                offsets[:-1], batch_sizes[span]
            )
            positions = starts[rows][sequence_ids] + np.repeat(
                range(span.start, span.stop), batch_sizes[span]
            )
            steps = list(pairwise(offsets.tolist()))
            slabs.append(
                _PackedSequences(
                    symbols[positions].astype(np.intp), sequence_ids, steps
                )
            )
        yield rows, slabs


@lru_cache(maxsize=1)
def _get_scratch_buffer(symbols: int, states: int, precision: np.dtype) -> np.ndarray:
    """Return a per-worker buffer that fits any slab, as allocation can outweigh the computation."""
    return np.empty((symbols, states), precision)


class _EmissionCounts:
    """Accumulates state probabilities per symbol.

    Indexing dominates the cost of a scatter-add, so when the number of states is even, they are
    packed in pairs as the real and imaginary parts of a complex number.
    """

    def __init__(self, symbols: int, states: int):
        num_rows, dtype = (
            (states, np.float64) if states % 2 else (states // 2, np.complex128)
        )
        self._totals = np.zeros((num_rows, symbols), dtype)

    def add(self, symbols: np.ndarray, states: np.ndarray) -> None:
        for start in range(0, len(states), _CACHED_SYMBOLS):
            chunk = slice(start, start + _CACHED_SYMBOLS)
            columns = states[chunk].astype(np.float64).view(self._totals.dtype).T
            for totals, probs in zip(self._totals, columns):
                np.add.at(totals, symbols[chunk], probs)

    def by_symbol(self) -> np.ndarray:
        return self._totals.T.copy().view(np.float64)


def _normalize(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``initial[state]``, ``transitions[from, to]``, ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a random model with sticky states, so they quickly specialize by passage."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (len(frequencies), states)
        )
        emissions = frequencies[:, None] * noise
        transitions = 0.99 * np.eye(states) + 0.01 / states
        return cls(np.full(states, 1 / states), transitions, _normalize(emissions, 0))

    def _forward(
        self,
        slab: _PackedSequences,
        prior: np.ndarray,
        states: np.ndarray | None = None,
        scales: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run the scaled forward recursion from ``prior``, each sequence's next-state distribution.

        Returns the prior for the next slab. Optional output arrays: ``states`` receives the
        filtered state probabilities after each symbol, and ``scales`` receives each symbol's
        probability given the preceding symbols.
        """
        # An all-ones matrix puts the row sum in every column, which divides faster than broadcasting.
        ones = np.ones_like(self.transitions)
        for start, stop in slab.steps:
            out = None if states is None else states[start:stop]
            alpha = self.emissions.take(
                slab.symbols[start:stop], axis=0, out=out, mode="clip"
            )
            alpha *= prior[: stop - start]
            row_sums = alpha.dot(ones)
            alpha /= row_sums
            if scales is not None:
                scales[start:stop] = row_sums[:, 0]
            prior = alpha.dot(self.transitions)
        return prior

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        totals = np.zeros(len(sequences))
        for rows, slabs in _bundles(sequences):
            prior = self.initial[None]
            for slab in slabs:
                scales = np.empty(len(slab.symbols))
                prior = self._forward(slab, prior, scales=scales)
                totals[rows] += np.bincount(
                    slab.owners, np.log10(scales, out=scales), len(rows)
                )
        return totals

    def expected_counts(self, sequences: pa.Array | Iterable[pa.Array]) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked in that order.

        The backward pass smooths each step using the ratio of the next step's posterior to its
        predicted state probabilities, so it needs no emission lookups. Only one slab's
        probabilities are held in memory at a time. For sequences that span several slabs, they
        are recomputed from the prior at the start of each slab.
        """
        initial_counts = np.zeros(self.initial.shape)
        transition_weights = np.zeros(self.transitions.shape)
        emission_counts = _EmissionCounts(*self.emissions.shape)
        transitions_t = self.transitions.T.copy()
        buffer = _get_scratch_buffer(
            3 * SLAB_SYMBOLS, len(initial_counts), transitions_t.dtype
        )
        batches = [sequences] if isinstance(sequences, pa.Array) else sequences
        for _, slabs in chain.from_iterable(map(_bundles, batches)):
            priors = [self.initial[None]]
            for slab in slabs[:-1]:
                priors.append(self._forward(slab, priors[-1]))
            next_posterior = buffer[:0]
            for slab, prior in zip(slabs[::-1], priors[::-1]):
                state_probs = buffer[: len(slab.symbols)]
                self._forward(slab, prior, state_probs)
                for start, stop in reversed(slab.steps):
                    active_probs = state_probs[start : start + len(next_posterior)]
                    ratios = next_posterior / active_probs.dot(self.transitions)
                    transition_weights += active_probs.T.dot(ratios)
                    active_probs *= ratios.dot(transitions_t)
                    next_posterior = state_probs[start:stop]
                next_posterior = next_posterior.copy()
                emission_counts.add(slab.symbols, state_probs)
            initial_counts += next_posterior.sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                emission_counts.by_symbol(),
            ]
        )


def _coalesce_sequences(sequences: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Coalesce until task output is small relative to its input, down to one partition per core."""
    cores = sequences.sparkSession.sparkContext.defaultParallelism
    total_bytes = sequences.select(F.sum(octet_length(sequences[0]))).first()[0] or 0
    min_task_bytes = (
        _MIN_SYMBOLS_PER_COUNT * model.emissions.size * SYMBOL_DTYPE.itemsize
    )
    return sequences.coalesce(cores * max(total_bytes // (cores * min_task_bytes), 1))


def _aggregate_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    # Single precision is enough for one step; the counts are accumulated in double precision.
    float32_model = HiddenMarkovModel(
        *(param.astype(np.float32) for param in astuple(model))
    )
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(float32_model)
    state_cols = [f"state_{i}" for i in range(len(model.initial))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = broadcast_model.value.expected_counts(batch[0] for batch in batches)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        for start in range(0, len(nonzero_rows), _ENTRIES_PER_BATCH):
            entries = nonzero_rows[start : start + _ENTRIES_PER_BATCH]
            yield pa.record_batch(
                [entries, *counts[entries].T], names=["entry", *state_cols]
            )

    schema = ", ".join(["entry long", *[f"{name} double" for name in state_cols]])
    with temporary_settings(sequences.sparkSession, _SHUFFLE_CLEANUP_CONF):
        partial_counts = sequences.mapInArrow(compute_partial_counts, schema)
        summed = partial_counts.groupBy("entry").agg(*map(F.sum, state_cols)).toArrow()
    broadcast_model.destroy()
    entries, *columns = (column.to_numpy() for column in summed.columns)
    totals = np.zeros(shape)
    totals[entries] = np.column_stack(columns)
    return totals


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    states: int,
    passes: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model to a single-column DataFrame of non-empty sequences packed as ``SYMBOL_DTYPE``.

    ``frequencies`` holds the symbols' relative frequencies, which must all be positive. Each pass
    scans every row.
    """
    model = HiddenMarkovModel.random(frequencies, states, seed)
    sequences = _coalesce_sequences(sequences, model)
    for iteration in range(passes):
        logger.info("Baum-Welch: pass %d of %d", iteration + 1, passes)
        initial_counts, transition_counts, emission_counts = np.split(
            _aggregate_expected_counts(sequences, model), [1, 1 + states]
        )
        model = HiddenMarkovModel(
            _normalize(initial_counts[0] + _TRANSITION_PRIOR, 0),
            _normalize(transition_counts + _TRANSITION_PRIOR, 1),
            _normalize(emission_counts + _EMISSION_PRIOR * frequencies[:, None], 0),
        )
    return model
