"""A small bidirectional LSTM in numpy that gives every item of a sequence a yes-or-no label.

An item is some measures and some bags of hashed tokens. Each bag is pooled into a learnt vector. Many sequences are
run together, step by step and without padding, so memory follows the number of items however unequal they are.
"""

from typing import NamedTuple

import numpy as np

from loadbay.functions.buffers import sizes_to_offsets

Weights = dict[str, np.ndarray]

_BUCKETS, _EMBEDDING, _HIDDEN = 1 << 13, 8, 24


class FeatureSequence(NamedTuple):
    """A row of ``measures`` per item. Each bag has the hashes of all items in turn and their positive counts."""

    measures: np.ndarray
    bags: tuple[tuple[np.ndarray, np.ndarray], ...]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _ForwardPass:
    """One run of the network over some sequences. The first axis of the recurrent arrays is the direction."""

    def __init__(self, weights: Weights, sequences: list[FeatureSequence]):
        self.weights, self.bags, pooled = weights, [], []
        for table, parts in zip(
            weights["embeddings"], zip(*(sequence.bags for sequence in sequences))
        ):
            hashes, sizes = map(np.concatenate, zip(*parts))
            # A few tokens add up and many average out, so a long text weighs no more than a short one.
            buckets = hashes % _BUCKETS
            scales = (4 / (3 + sizes[:, None])).astype(table.dtype)
            self.bags.append((buckets, sizes, scales))
            pooled.append(
                np.add.reduceat(
                    table.take(buckets, axis=0), sizes_to_offsets(sizes)[:-1]
                )
                * scales
            )
        self.inputs = np.concatenate(
            [*pooled, np.concatenate([sequence.measures for sequence in sequences])],
            axis=1,
        )

        # Items are ordered by step, longest sequence first, so the sequences still running are always a prefix.
        lengths = np.array([len(sequence.measures) for sequence in sequences])
        starts = np.repeat(sizes_to_offsets(lengths)[:-1], lengths)
        sizes = np.repeat(lengths, lengths)
        steps = np.arange(len(starts)) - starts
        forward = np.lexsort((-sizes, steps))
        self.order = np.stack([forward, (starts + sizes - 1 - steps)[forward]])
        self.bounds = sizes_to_offsets(np.bincount(steps)).tolist()

        self.gates = self.inputs[self.order] @ weights["input"] + weights["bias"]
        self.cells, self.states = np.empty(
            (2, 2, len(steps), _HIDDEN), self.gates.dtype
        )
        cell = state = np.zeros((2, len(lengths), _HIDDEN), self.gates.dtype)
        for low, high in zip(self.bounds, self.bounds[1:]):
            gates = self.gates[:, low:high]
            gates[:] = _sigmoid(gates + state[:, : high - low] @ weights["recurrent"])
            admit, keep, show, news = self._split(gates)
            cell = self.cells[:, low:high] = keep * cell[:, : high - low] + admit * (
                2 * news - 1
            )
            state = self.states[:, low:high] = show * np.tanh(cell)
        self.item_order = np.argsort(self.order, axis=1)
        self.features = np.concatenate(
            [*self._by_item(self.states), self.inputs], axis=1
        )
        self.logits = self.features @ weights["output"] + weights["offset"]

    @staticmethod
    def _split(gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., low : low + _HIDDEN] for low in range(0, 4 * _HIDDEN, _HIDDEN)
        ]

    def _by_item(self, values: np.ndarray) -> list[np.ndarray]:
        return [direction[order] for direction, order in zip(values, self.item_order)]

    def _one_step_earlier(self, values: np.ndarray) -> np.ndarray:
        widths = np.diff(self.bounds)
        earlier = values[
            :, np.arange(self.bounds[-1]) - np.repeat(np.append(0, widths[:-1]), widths)
        ]
        earlier[:, : widths[0]] = 0
        return earlier

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Backpropagation through time, from the derivative of the loss by each logit."""
        d_features = np.outer(d_logits, self.weights["output"])
        d_states = np.stack(
            [
                d_features[self.order[0], :_HIDDEN],
                d_features[self.order[1], _HIDDEN : 2 * _HIDDEN],
            ]
        )
        d_cells = np.zeros_like(self.cells)
        d_gates = self.gates * (1 - self.gates)
        squashed = np.tanh(self.cells)
        earlier_cells = self._one_step_earlier(self.cells)
        backward = np.ascontiguousarray(self.weights["recurrent"].mT)
        for step in reversed(range(len(self.bounds) - 1)):
            now = np.s_[:, self.bounds[step] : self.bounds[step + 1]]
            admit, keep, show, news = self._split(self.gates[now])
            d_cell = d_cells[now] + d_states[now] * show * (1 - squashed[now] ** 2)
            d_admit = d_cell * (2 * news - 1)
            d_keep = d_cell * earlier_cells[now]
            d_news = 2 * d_cell * admit
            d_gates[now] *= np.concatenate(
                [d_admit, d_keep, d_states[now] * squashed[now], d_news], axis=2
            )
            if step:
                before = np.s_[
                    :, self.bounds[step - 1] : self.bounds[step - 1] + d_cell.shape[1]
                ]
                d_cells[before] = d_cell * keep
                d_states[before] += d_gates[now] @ backward
        d_inputs = d_features[:, 2 * _HIDDEN :] + sum(
            self._by_item(d_gates @ self.weights["input"].mT)
        )
        d_embeddings = np.empty_like(self.weights["embeddings"])
        for bag, (buckets, sizes, scales) in enumerate(self.bags):
            for axis, column in enumerate(
                (d_inputs[:, bag * _EMBEDDING : (bag + 1) * _EMBEDDING] * scales).T
            ):
                d_embeddings[bag, :, axis] = np.bincount(
                    buckets, np.repeat(column, sizes), _BUCKETS
                )
        return {
            "embeddings": d_embeddings,
            "input": self.inputs[self.order].mT @ d_gates,
            "recurrent": self._one_step_earlier(self.states).mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ self.features,
            "offset": d_logits.sum(keepdims=True),
        }


def predict(weights: Weights, sequences: list[FeatureSequence]) -> np.ndarray:
    """The label of every item of the sequences in turn."""
    return (
        _ForwardPass(weights, sequences).logits > 0 if sequences else np.empty(0, bool)
    )


def _init_weights(example: FeatureSequence, random: np.random.Generator) -> Weights:
    width = len(example.bags) * _EMBEDDING + example.measures.shape[1]
    weights = {
        # Tokens that training never sees stay at zero and so say nothing.
        "embeddings": np.zeros((len(example.bags), _BUCKETS, _EMBEDDING)),
        "input": random.normal(0, width**-0.5, (2, width, 4 * _HIDDEN)),
        "recurrent": random.normal(0, _HIDDEN**-0.5, (2, _HIDDEN, 4 * _HIDDEN)),
        "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], _HIDDEN), (2, 1, 1)),
        "output": random.normal(0, 0.1, 2 * _HIDDEN + width),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def fit(
    sequences: list[FeatureSequence],
    labels: list[np.ndarray],
    steps: int,
    seed: int,
    batch: int = 16,
) -> Weights:
    """Minimise the cross entropy with Adam. Labels are 1, 0, or NaN for items that only give context."""
    random = np.random.default_rng(seed)
    weights = _init_weights(sequences[0], random)
    means, squares = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        chosen = random.integers(len(sequences), size=batch)
        run = _ForwardPass(weights, [sequences[number] for number in chosen])
        errors = np.nan_to_num(
            _sigmoid(run.logits) - np.concatenate([labels[number] for number in chosen])
        )
        rate = (
            0.02
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in run.gradients(
            errors.astype(np.float32) / len(errors)
        ).items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient * gradient - squares[name])
            # The large constant keeps rare tokens, whose gradients are tiny, from being learnt by heart.
            weights[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-4)
    return weights
