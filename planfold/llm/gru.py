"""A small bidirectional gated recurrent unit (GRU) network that classifies each byte of a segment.

Gates use hard sigmoid and candidate states use softsign, at a quarter of the cost of exponentials.
Arrays have shape (position, feature, segment), so each time step is vectorized over long rows.
"""

from dataclasses import dataclass

import numpy as np

_ADAM_DECAYS = 0.9, 0.99
_DIRECTIONS = slice(None), slice(None, None, -1)


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU with weights indexed by direction.

    The rows of `from_bytes` and `from_state` are the update, reset and candidate units.
    """

    from_bytes: np.ndarray
    from_state: np.ndarray
    to_labels: np.ndarray
    label_bias: np.ndarray

    @classmethod
    def random(
        cls, n_hidden: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = (
            (2, 3 * n_hidden, 256),
            (2, 3 * n_hidden, n_hidden),
            (2, n_labels, n_hidden),
            (n_labels, 1),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.from_bytes, self.from_state, self.to_labels, self.label_bias

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Predict probabilities (position, label, segment) from input bytes (position, segment)."""
        states = [
            self._states(direction, segments[order])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states)

    def gradients(
        self, segments: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the weight gradients of the mean cross-entropy over the positions in `mask`."""
        caches = [], []
        states = [
            self._states(direction, segments[order], caches[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask[:, None] / mask.sum()
        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            d_states = self.to_labels[direction].T @ d_logits[order]
            gru_grads = self._backward(
                direction, segments[order], caches[direction], d_states
            )
            direction_grads.append(
                (*gru_grads, _sum_outer_products(d_logits, states[direction]))
            )
        return *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))[:, None]

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        logits = self.to_labels[0] @ states[0]
        logits += self.to_labels[1] @ states[1]
        logits += self.label_bias
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def _states(
        self, direction: int, segments: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        w_input = self.from_bytes[direction]
        w_hidden = self.from_state[direction]
        n_hidden = w_hidden.shape[1]
        states = np.empty((len(segments), n_hidden, segments.shape[1]), w_hidden.dtype)
        state = np.zeros_like(states[0])
        for position, row in enumerate(segments):
            input_proj = w_input.take(row, axis=1, mode="clip")
            hidden_proj = w_hidden @ state
            gates = input_proj[: 2 * n_hidden]
            candidate = input_proj[2 * n_hidden :]
            gates += hidden_proj[: 2 * n_hidden]
            gates += 0.5
            gates.clip(0, 1, out=gates)
            candidate += gates[n_hidden:] * hidden_proj[2 * n_hidden :]
            candidate /= np.abs(candidate) + 1
            if cache is not None:
                cache.append((state, gates, candidate, hidden_proj[2 * n_hidden :]))
            state = np.add(
                state, gates[:n_hidden] * (candidate - state), out=states[position]
            )
        return states

    def _backward(
        self, direction: int, segments: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backpropagation through time for one direction."""
        prev_states, gates, candidate, hidden_proj = map(np.stack, zip(*cache))
        update, reset = np.split(gates, 2, axis=1)
        candidate_derivs = update * (1 - np.abs(candidate)) ** 2
        gate_derivs = np.hstack(
            [candidate - prev_states, candidate_derivs * hidden_proj]
        )
        gate_derivs *= (gates > 0) & (gates < 1)
        d_input_proj = np.hstack([gate_derivs, candidate_derivs])
        d_hidden_proj = np.hstack([gate_derivs, candidate_derivs * reset])

        d_state = np.zeros_like(d_states[0])
        for position in reversed(range(len(segments))):
            d_state = d_state + d_states[position]
            d_state_tiled = np.vstack([d_state] * 3)
            d_input_proj[position] *= d_state_tiled
            d_hidden_proj[position] *= d_state_tiled
            d_carry = d_state * (1 - update[position])
            d_state = d_carry + self.from_state[direction].T @ d_hidden_proj[position]

        flat_bytes = segments.ravel()
        d_w_input = [
            np.bincount(flat_bytes, d_unit.ravel(), 256)
            for d_unit in d_input_proj.swapaxes(0, 1)
        ]
        return np.array(d_w_input), _sum_outer_products(d_hidden_proj, prev_states)


def train(
    network: ByteGru,
    batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rate: float = 0.03,
) -> None:
    """Train in place with Adam, one step per batch, decaying the learning rate towards zero."""
    beta1, beta2 = _ADAM_DECAYS
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    for step, batch in enumerate(batches, 1):
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / len(batches)))
        step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        gradients = network.gradients(*batch)
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            network.weights, gradients, moments
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(1, 2)).sum(0)
