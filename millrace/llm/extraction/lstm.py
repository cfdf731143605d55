"""A bidirectional LSTM for binary sequence labelling.

Sequences are passed concatenated, along with their lengths. They are packed longest first, so each
time step is one matrix product for all sequences and both directions, with no padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from millrace.llm import arrays

UNLABELLED = -1

Weights = dict[str, np.ndarray]


class _ForwardCache(NamedTuple):
    """Forward pass activations. Gates, cells and states are per direction, in packed order."""

    order: np.ndarray
    steps: list[slice]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, an LSTM in each direction, and a linear output layer over all three."""

    weights: Weights

    @classmethod
    def untrained(
        cls, input_size: int, width: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(width), shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * width), np.float32)
        gate_bias[..., width : 2 * width] = 1
        return cls(
            {
                "embed": init_weights(input_size, width) / 2,
                "embed_bias": np.zeros(width, np.float32),
                "input": init_weights(2, width, 4 * width),
                "recurrent": init_weights(2, width, 4 * width),
                "gate_bias": gate_bias,
                "from_state": init_weights(2, width, 1),
                "from_embedded": init_weights(width),
                "bias": np.zeros(1, np.float32),
            }
        )

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of ``features``."""
        return self._forward(features, lengths).logits

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross entropy over the rows labelled 0 or 1."""
        weights = self.weights
        cache = self._forward(features, lengths)
        is_labelled = labels != UNLABELLED
        errors = (_sigmoid(cache.logits) - labels) * is_labelled
        d_logits = (errors / max(is_labelled.sum(), 1)).astype(features.dtype)
        d_packed = d_logits[cache.order][..., None]
        d_gates, d_recurrent = self._through_time(
            cache, d_packed * weights["from_state"].mT
        )

        d_embedded = np.outer(d_logits, weights["from_embedded"])
        for rows, d_inputs in zip(cache.order, d_gates @ weights["input"].mT):
            d_embedded[rows] += d_inputs
        d_embedded *= cache.embedded > 0
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(1, keepdims=True),
            "from_state": cache.states.mT @ d_packed,
            "from_embedded": d_logits @ cache.embedded,
            "bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights = self.weights
        width = len(self.weights["embed_bias"])
        order, steps = _pack_sequence_indices(lengths)
        embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        cells, states = np.empty((2, 2, len(features), width), gates.dtype)
        cell = state = np.zeros((2, len(lengths), width), gates.dtype)
        for step in steps:
            step_gates = gates[:, step]
            batch_size = step.stop - step.start
            step_gates += state[:, :batch_size] @ weights["recurrent"]
            step_gates[..., :-width] = _sigmoid(step_gates[..., :-width])
            step_gates[..., -width:] = np.tanh(step_gates[..., -width:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            cells[:, step] = cell = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            states[:, step] = state = output_gate * np.tanh(cell)

        logits = embedded @ weights["from_embedded"] + weights["bias"]
        for rows, direction_logits in zip(order, states @ weights["from_state"]):
            logits[rows] += direction_logits[:, 0]
        return _ForwardCache(order, steps, embedded, gates, cells, states, logits)

    def _through_time(
        self, cache: _ForwardCache, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to the gate pre-activations and the recurrent weights."""
        recurrent = self.weights["recurrent"]
        d_gates = np.empty_like(cache.gates)
        d_cells = np.zeros_like(cache.cells)
        d_recurrent = np.zeros_like(recurrent)
        for prev_step, step in reversed(list(pairwise([None, *cache.steps]))):
            prev_rows = prev_step and slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[:, step]
            )
            tanh_cell = np.tanh(cache.cells[:, step])
            d_state = d_states[:, step]
            d_cell = d_cells[:, step] + d_state * output_gate * (1 - tanh_cell**2)
            gate_gradients = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell
                * (cache.cells[:, prev_rows] if prev_rows else 0)
                * forget_gate
                * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[:, step] = d_step_gates = np.concatenate(gate_gradients, axis=2)
            if prev_rows:
                d_cells[:, prev_rows] = d_cell * forget_gate
                d_states[:, prev_rows] += d_step_gates @ recurrent.mT
                d_recurrent += cache.states[:, prev_rows].mT @ d_step_gates
        return d_gates, d_recurrent


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int = 24,
    num_steps: int = 500,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> BiLstm:
    """Train on sequences of features and labels with AdamW. Training is deterministic."""
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(examples[0][0].shape[1], width, rng)
    first_moments = dict.fromkeys(model.weights, 0)
    second_moments = dict.fromkeys(model.weights, 0)
    for step in range(1, num_steps + 1):
        features, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        gradients = model.gradients(
            np.concatenate(features), lengths, np.concatenate(labels)
        )
        step_size = learning_rate * (1 - step / (num_steps + 1))
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            direction = first_moments[name] / (1 - 0.9**step) / rms
            model.weights[name] -= step_size * (direction + 0.1 * model.weights[name])
    return model


def _pack_sequence_indices(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row indices for each direction and the slice for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_steps = arrays.parent_indices(batch_sizes)
    sequence_ids = longest_first[
        arrays.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    offsets = arrays.lengths_to_offsets(lengths)
    order = np.stack(
        [offsets[sequence_ids] + time_steps, offsets[sequence_ids + 1] - 1 - time_steps]
    )
    return order, [
        slice(*bounds)
        for bounds in pairwise(arrays.lengths_to_offsets(batch_sizes).tolist())
    ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
