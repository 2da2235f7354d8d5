"""A character-level convolutional network in NumPy that classifies a value given its context.

Each character is represented by the sum of its character and character-class embeddings, with separate tables for
value and context. One convolution with ReLU runs over the whole example, regardless of length. Global max and mean
pooling feed a linear output layer.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scalehouse.llm.arrays import lengths_to_offsets
from scalehouse.llm.fitting import adam, sigmoid

KERNEL_WIDTH = 5
EMBEDDING_DIM = 12
NUM_FILTERS = 32
BATCH_SIZE = 64

_CHARS_PER_CHUNK = 1 << 12
_WINDOWS_AT_ONCE = 1 << 14
_OVERSAMPLE_LENGTH_THRESHOLD = 1 << 10
_CHAR_CLASS_PREDICATES = (
    str.isdigit,
    str.islower,
    str.isupper,
    str.isspace,
    str.isprintable,
    bool,
)
_ASCII_CHAR_CLASSES = [
    next(
        char_class
        for char_class, predicate in enumerate(_CHAR_CLASS_PREDICATES)
        if predicate(chr(code))
    )
    for code in range(128)
]
_SYMBOL_CLASSES = np.array(
    [
        char_class + segment * len(_CHAR_CLASS_PREDICATES)
        for segment in (0, 1)
        for char_class in _ASCII_CHAR_CLASSES
    ]
)
_VALUE_TRANSLATION_TABLE = bytes(code | 0x80 for code in range(256))
_PADDING = bytes(KERNEL_WIDTH - 1)


def encode_example(before: str, value: str, after: str) -> bytes:
    """Encode a value and its context as ASCII, adding 128 inside the value. Non-ASCII characters become ``?``."""
    left, middle, right = (
        part.encode("ascii", "replace") for part in (before, value, after)
    )
    return _PADDING + left + middle.translate(_VALUE_TRANSLATION_TABLE) + right


class ConvNet(NamedTuple):
    """The weights of the network."""

    characters: np.ndarray
    kinds: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize random weights. Characters in the same class start with similar embeddings."""
        return cls(
            0.05 * rng.standard_normal((256, EMBEDDING_DIM)),
            rng.standard_normal((2 * len(_CHAR_CLASS_PREDICATES), EMBEDDING_DIM)),
            rng.standard_normal((KERNEL_WIDTH * EMBEDDING_DIM, NUM_FILTERS))
            / np.sqrt(KERNEL_WIDTH * EMBEDDING_DIM),
            np.zeros(NUM_FILTERS),
            0.1 * rng.standard_normal(2 * NUM_FILTERS),
            np.zeros(1),
        )

    @classmethod
    def fit(
        cls,
        positives: Sequence[bytes],
        negatives: Sequence[bytes],
        steps: int = 300,
        start: "ConvNet | None" = None,
    ) -> "ConvNet":
        """Minimise the logistic loss over class-balanced batches, starting from ``start`` or random weights.

        Trains for ``steps`` batches, or more if needed to see every example. The returned weights are float32.
        """
        rng = np.random.default_rng(0)
        half_batch = BATCH_SIZE // 2
        model = (
            cls.untrained(rng)
            if start is None
            else cls(*(weights.astype(float) for weights in start))
        )
        steps = max(steps, math.ceil(max(len(positives), len(negatives)) / half_batch))
        batches = zip(
            *(
                _oversample_indices(examples, steps * half_batch, rng).reshape(
                    steps, half_batch
                )
                for examples in (positives, negatives)
            )
        )

        def compute_batch_gradients() -> "ConvNet":
            batch = [
                examples[i]
                for examples, indices in zip((positives, negatives), next(batches))
                for i in indices
            ]
            return model.gradients(batch, np.repeat([1.0, 0.0], half_batch))

        adam(model, compute_batch_gradients, steps, rate=0.01)
        return cls(*(weights.astype(np.float32) for weights in model))

    def flat(self) -> np.ndarray:
        """Flatten all weights into one array."""
        return np.concatenate([weights.ravel() for weights in self])

    @classmethod
    def from_flat(cls, flat_weights: np.ndarray) -> "ConvNet":
        """Rebuild a network from the output of :meth:`flat`."""
        shapes = [weights.shape for weights in cls.untrained(np.random.default_rng(0))]
        parts = np.split(
            flat_weights, np.cumsum([math.prod(shape) for shape in shapes])
        )
        return cls(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def logits(self, examples: Sequence[bytes]) -> np.ndarray:
        """Return the log odds of each example."""
        # Precompute each symbol's contribution to the filters at every kernel position.
        lookup_tables = (
            self.characters + self.kinds[_SYMBOL_CLASSES]
        ) @ self.filters.reshape(KERNEL_WIDTH, EMBEDDING_DIM, NUM_FILTERS)
        lookup_tables[0] += self.filter_bias
        lengths = np.fromiter(map(len, examples), int)
        pooled = np.zeros((len(examples), 2 * NUM_FILTERS))
        for length in np.unique(lengths).tolist():
            same_length_rows = np.flatnonzero(lengths == length)
            chunk_size = max(_CHARS_PER_CHUNK // length, 1)
            for rows in np.split(
                same_length_rows, range(chunk_size, len(same_length_rows), chunk_size)
            ):
                pooled[rows] = _pool_features(
                    lookup_tables, [examples[row] for row in rows.tolist()]
                )
        return pooled @ self.output + self.output_bias

    def gradients(self, examples: Sequence[bytes], labels: np.ndarray) -> "ConvNet":
        """Return the gradient of the mean logistic loss for each weight, processing long examples in chunks."""
        symbols, offsets = _concat_examples(examples)
        chunk_starts = range(0, offsets[-1], _WINDOWS_AT_ONCE)
        lengths = np.diff(offsets)

        @lru_cache(maxsize=1)
        def forward_chunk(start: int) -> tuple[np.ndarray, ...]:
            chunk = symbols[start : start + _WINDOWS_AT_ONCE + KERNEL_WIDTH - 1]
            windows = self._windows(chunk)
            example_ids = (
                np.searchsorted(offsets, start + np.arange(len(windows)), "right") - 1
            )
            return (
                chunk,
                windows,
                self._activations(windows),
                example_ids,
                np.flatnonzero(np.diff(example_ids, prepend=-1)),
            )

        maxima, sums, tie_counts = np.zeros((3, len(examples), NUM_FILTERS))
        for _, _, activations, example_ids, run_starts in map(
            forward_chunk, chunk_starts
        ):
            maxima[example_ids[run_starts]] = np.maximum(
                maxima[example_ids[run_starts]],
                np.maximum.reduceat(activations, run_starts),
            )
            sums[example_ids[run_starts]] += np.add.reduceat(activations, run_starts)
        for _, _, activations, example_ids, run_starts in map(
            forward_chunk, chunk_starts
        ):
            tie_counts[example_ids[run_starts]] += np.add.reduceat(
                activations == maxima[example_ids], run_starts, dtype=int
            )
        pooled = np.hstack([maxima, sums / lengths[:, None]])
        grad_logits = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            examples
        )

        grad_max_pool = np.outer(grad_logits, self.output[:NUM_FILTERS]) / tie_counts
        grad_mean_pool = np.outer(grad_logits / lengths, self.output[NUM_FILTERS:])
        grad_chars, grad_filters, grad_bias = (
            np.zeros(weights.shape)
            for weights in (self.characters, self.filters, self.filter_bias)
        )
        for chunk, windows, activations, example_ids, _ in map(
            forward_chunk, chunk_starts
        ):
            grad_conv = (
                grad_max_pool[example_ids] * (activations == maxima[example_ids])
                + grad_mean_pool[example_ids]
            ) * (activations > 0)
            grad_windows = (grad_conv @ self.filters.T).reshape(
                len(windows), KERNEL_WIDTH, EMBEDDING_DIM
            )
            grad_embeddings = np.zeros((len(chunk), EMBEDDING_DIM))
            for shift in range(KERNEL_WIDTH):
                grad_embeddings[shift : shift + len(windows)] += grad_windows[:, shift]
            grad_chars += np.column_stack(
                [np.bincount(chunk, column, 256) for column in grad_embeddings.T]
            )
            grad_filters += windows.T @ grad_conv
            grad_bias += grad_conv.sum(0)
        grad_char_classes = np.eye(len(self.kinds))[_SYMBOL_CLASSES].T @ grad_chars
        return ConvNet(
            grad_chars,
            grad_char_classes,
            grad_filters,
            grad_bias,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        embeddings = (self.characters + self.kinds[_SYMBOL_CLASSES])[symbols]
        return np.ascontiguousarray(
            sliding_window_view(embeddings.ravel(), KERNEL_WIDTH * EMBEDDING_DIM)[
                ::EMBEDDING_DIM
            ]
        )

    def _activations(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(windows @ self.filters + self.filter_bias, 0)


def _pool_features(lookup_tables: np.ndarray, examples: Sequence[bytes]) -> np.ndarray:
    """Return the max- and mean-pooled activations of each filter for equal-length examples."""
    symbols = (
        np.frombuffer(_PADDING.join([*examples, b""]), np.uint8)
        .reshape(len(examples), -1)
        .T
    )
    length, (maxima, sums) = len(examples[0]), np.zeros((2, len(examples), NUM_FILTERS))
    for start in range(0, length, _CHARS_PER_CHUNK):
        end = min(start + _CHARS_PER_CHUNK, length)
        activations = lookup_tables[0].take(symbols[start:end], axis=0)
        for shift in range(1, KERNEL_WIDTH):
            activations += lookup_tables[shift].take(
                symbols[start + shift : end + shift], axis=0
            )
        np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        maxima = np.maximum(maxima, activations.max(0))
        sums = sums + activations.sum(0)
    return np.hstack([maxima, sums / length])


def _concat_examples(examples: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and window offsets. Each example's left padding also pads the previous one."""
    return np.frombuffer(b"".join([*examples, _PADDING]), np.uint8), lengths_to_offsets(
        [len(example) for example in examples]
    )


def _oversample_indices(
    examples: Sequence[bytes], count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``count`` shuffled indices: every example once, plus repeats sampled from the shorter examples."""
    lengths = np.fromiter(map(len, examples), int)
    short_indices = np.flatnonzero(
        lengths <= max(_OVERSAMPLE_LENGTH_THRESHOLD, np.median(lengths))
    )
    return rng.permutation(
        np.concatenate(
            [np.arange(len(examples)), rng.choice(short_indices, count - len(examples))]
        )
    )
