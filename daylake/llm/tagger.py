"""A character-level bidirectional LSTM with a CRF layer, implemented in NumPy.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). Arrays have
shape (time, feature, batch), so each time step is vectorized over the whole batch and both
directions.

Each character in a corpus requires 120 activations, so cheap approximations are used: hard sigmoids
for the gates, and a piecewise quadratic instead of tanh, which can take four times as long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 12
_LEARNING_RATE = 0.03
_MAX_GRADIENT = 5.0
_STATE_RESET_RATE = 0.2
# Pre-activation slopes for the three gates (centered on 0.5) and the candidate cell state.
_GATE_SLOPES = np.repeat(np.float32([0.3, 0.3, 0.3, 0.5]), _HIDDEN_SIZE)[:, None]
# Sequences per matrix multiplication, sized to fit in the L1 cache.
_BLOCK_SIZE = 128


def _split_blocks(values: np.ndarray) -> list[np.ndarray]:
    """Split a (feature, direction, batch) array into (direction, feature, block) views."""
    return np.dsplit(
        values.swapaxes(0, 1), range(_BLOCK_SIZE, values.shape[2], _BLOCK_SIZE)
    )


def _approx_tanh(values: np.ndarray) -> np.ndarray:
    """Approximate ``tanh(2 * values)`` to within 0.05 with a smooth piecewise quadratic."""
    clipped = values.clip(-1, 1)
    factors = np.abs(clipped)
    clipped *= np.subtract(2, factors, out=factors)
    return clipped


def _approx_tanh_derivative(activations: np.ndarray) -> np.ndarray:
    return 2 * np.sqrt(np.maximum(1 - np.abs(activations), 0))


def _is_unsaturated(gate: np.ndarray) -> np.ndarray:
    """Return a mask of the gate values in the linear region of the hard sigmoid."""
    return (gate > 0) & (gate < 1)


class BiLstmCrf(NamedTuple):
    """BiLSTM-CRF model weights.

    Per direction, ``gates`` has rows for the input, forget and output gates and the candidate cell
    state, and columns for the embedding, the hidden state and a bias.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(cls, n_codes: int, n_tags: int, seed: int = 0) -> BiLstmCrf:
        rng = np.random.default_rng(seed)
        gates = rng.normal(
            0, 0.25, (2, 4 * _HIDDEN_SIZE, _EMBEDDING_DIM + _HIDDEN_SIZE + 1)
        )
        gates[:, _HIDDEN_SIZE : 2 * _HIDDEN_SIZE, -1] = 1
        embeddings = rng.normal(0, 0.5, (_EMBEDDING_DIM, n_codes))
        output = rng.normal(0, 0.25, (n_tags, 2 * _HIDDEN_SIZE))
        weights = (
            embeddings,
            gates,
            output,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _states(
        self, codes: np.ndarray, cell: np.ndarray | int, tape: list | None
    ) -> Iterator[np.ndarray]:
        """Yield each step's hidden states as (feature, direction, batch), reusing one buffer.

        If given, ``tape`` records the intermediate values needed for backpropagation.
        """
        batch_size = codes.shape[1]
        weights = self.gates * _GATE_SLOPES
        weights[:, : 3 * _HIDDEN_SIZE, -1] += 0.5
        # Put the feature axis before the direction axis so that each gate is contiguous in memory.
        inputs = np.ones((weights.shape[2], 2, batch_size), weights.dtype)
        preactivations = np.empty((4, _HIDDEN_SIZE, 2, batch_size), weights.dtype)
        blocks = list(
            zip(
                _split_blocks(inputs),
                _split_blocks(preactivations.reshape(-1, 2, batch_size)),
                strict=True,
            )
        )
        gates = preactivations[:3]
        hidden = inputs[_EMBEDDING_DIM:-1]
        input_gate, forget_gate, output_gate = gates
        hidden[:] = 0
        cell = cell + hidden
        vectors = self.embeddings.T.copy()
        for step_codes in np.stack([codes, codes[::-1]], axis=1):
            inputs[:_EMBEDDING_DIM] = vectors.take(step_codes, axis=0).transpose(
                2, 0, 1
            )
            for input_block, preactivation_block in blocks:
                np.matmul(weights, input_block, out=preactivation_block)
            gates.clip(0, 1, out=gates)
            candidate = _approx_tanh(preactivations[3])
            if tape is not None:
                tape.append(
                    (inputs.copy(), *gates.copy(), candidate.copy(), cell.copy())
                )
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=candidate)
            yield np.multiply(output_gate, _approx_tanh(cell), out=hidden)

    def emissions(
        self, codes: np.ndarray, cell: np.ndarray | int = 0, tape: list | None = None
    ) -> np.ndarray:
        """Compute each tag's emission score at each time step of each sequence in ``codes``."""
        scores = np.tile(self.bias, (len(codes), 1, codes.shape[1]))
        forward, backward = np.hsplit(self.output, 2)
        for step, hidden in enumerate(self._states(codes, cell, tape)):
            scores[step] += forward @ hidden[:, 0]
            scores[~step] += backward @ hidden[:, 1]
        return scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return each sequence's best tag path, skipping Viterbi if it is provably all zeros."""
        scores = self.emissions(codes)
        tags = np.zeros(codes.shape, np.uint8)
        needs_decoding = _needs_viterbi(scores, self.transitions)
        tags[:, needs_decoding] = _viterbi(
            scores.compress(needs_decoding, axis=2), self.transitions
        )
        return tags

    def gradients(
        self, codes: np.ndarray, tags: np.ndarray, cell: np.ndarray | int = 0
    ) -> tuple[float, BiLstmCrf, np.ndarray]:
        """Return the negative log-likelihood of ``tags``, its gradients and the final cell state.

        ``cell`` is the initial cell state of the sequences.
        """
        tape: list = []
        scores = self.emissions(codes, cell, tape)
        cells = [
            forget_gate * prev_cell + input_gate * candidate
            for _, input_gate, forget_gate, _, candidate, prev_cell in tape
        ]
        loss, d_scores, d_transitions = _crf_gradients(scores, self.transitions, tags)
        d_states = (self.output.T @ d_scores).reshape(len(codes), 2, _HIDDEN_SIZE, -1)
        states = np.empty_like(d_states)
        d_gates = np.zeros_like(self.gates)
        d_hidden = 0
        d_cell = 0
        d_embedded = np.zeros((_EMBEDDING_DIM, *codes.shape), d_gates.dtype)
        for step in reversed(range(len(codes))):
            inputs, input_gate, forget_gate, output_gate, candidate, prev_cell = tape[
                step
            ]
            cell_tanh = _approx_tanh(cells[step])
            states[step, 0], states[~step, 1] = (output_gate * cell_tanh).swapaxes(0, 1)
            d_hidden = d_hidden + np.stack(
                [d_states[step, 0], d_states[~step, 1]], axis=1
            )
            d_cell = d_cell + d_hidden * output_gate * _approx_tanh_derivative(
                cell_tanh
            )
            d_preactivations = np.concatenate(
                [
                    d_cell * candidate * _is_unsaturated(input_gate),
                    d_cell * prev_cell * _is_unsaturated(forget_gate),
                    d_hidden * cell_tanh * _is_unsaturated(output_gate),
                    d_cell * input_gate * _approx_tanh_derivative(candidate),
                ]
            ).swapaxes(0, 1)
            d_preactivations *= _GATE_SLOPES
            d_gates += d_preactivations @ inputs.transpose(1, 2, 0)
            d_inputs = self.gates.swapaxes(1, 2) @ d_preactivations
            d_embedded[:, step] += d_inputs[0, :_EMBEDDING_DIM]
            d_embedded[:, ~step] += d_inputs[1, :_EMBEDDING_DIM]
            d_hidden = d_inputs[:, _EMBEDDING_DIM:-1].swapaxes(0, 1)
            d_cell = d_cell * forget_gate
        flat_codes = codes.ravel()
        n_codes = self.embeddings.shape[1]
        d_embeddings = np.stack(
            [np.bincount(flat_codes, row.ravel(), n_codes) for row in d_embedded]
        )
        d_output = (d_scores @ states.reshape(len(codes), 2 * _HIDDEN_SIZE, -1).mT).sum(
            axis=0
        )
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return (
            loss,
            BiLstmCrf(d_embeddings, d_gates, d_output, d_bias, d_transitions),
            cells[-1],
        )


def _needs_viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-sequence mask that is false where the all-zero path is provably optimal.

    A better path must contain a run of nonzero tags that outscores the zeros. An upper bound on
    that gain is computed by taking the best tag and the best transition at each time step.
    """
    gains = transitions - transitions[0, 0]
    reduce_max = partial(np.maximum.reduce, initial=-np.inf)
    entry_gains = gains[0, 1:, None]
    inner_gains = reduce_max(gains[1:, 1:])[:, None]
    max_gain = run_gain = reduce_max(scores[0, 1:]) - scores[0, 0]
    for emission in scores[1:]:
        run_gain = (
            np.maximum(
                reduce_max(emission[1:] + entry_gains),
                run_gain + reduce_max(emission[1:] + inner_gains),
            )
            - emission[0]
        )
        max_gain = np.maximum(max_gain, run_gain)
    return max_gain + gains[:, 0].max() >= 0


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag paths, overwriting ``scores`` with cumulative path scores."""
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        tags[step] = (scores[step] + transitions.take(tags[step + 1], axis=1)).argmax(
            axis=0
        )
    return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients: expected minus observed tag and transition counts."""
    likelihoods = np.exp(scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    scales = np.empty((len(scores), 1, scores.shape[2]))
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    likelihoods /= scales
    for step in reversed(range(len(scores) - 1)):
        backward[step] = exp_transitions @ (likelihoods[step + 1] * backward[step + 1])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (likelihoods * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def fit_network(
    network: BiLstmCrf,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
) -> None:
    """Train the network in place on (codes, tags) batches, using Adam with learning rate decay.

    Most sequences carry over a final cell state from the previous batch, so that short examples
    prepare the network for the state that accumulates over a long inference window.
    """
    rng, cell = np.random.default_rng(0), 0
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        codes, tags = next_batch()
        _, gradients, cell = network.gradients(codes, tags, cell)
        cell = cell * (rng.random(codes.shape[1]) > _STATE_RESET_RATE)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        scale = 1 / max(codes.shape[1], norm / _MAX_GRADIENT)
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / n_steps)
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weight, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient * scale - m)
            v += 0.01 * (np.square(gradient * scale) - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
