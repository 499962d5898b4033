"""Convolutional classifier for fixed-length byte windows."""

import numpy as np

from scrubwell.llm.adam import minimize

# Padding byte for short windows; it never occurs in valid UTF-8.
PADDING = 0xFF

_BATCH_SIZE = 128


class ByteCnn:
    """CNN with byte embeddings, filters of several widths, global max pooling and a softmax."""

    def __init__(
        self,
        num_classes: int,
        kernel_sizes: tuple[int, ...] = (2, 3, 5),
        filters: int = 24,
        embedding_size: int = 8,
        seed: int = 0,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._widest = max(kernel_sizes)
        self.embedding = self._initial((256, embedding_size), fan_in=1)
        self.kernels = [
            self._initial(
                (kernel_size * embedding_size, filters), kernel_size * embedding_size
            )
            for kernel_size in kernel_sizes
        ]
        self.output = np.zeros((len(kernel_sizes) * filters, num_classes), np.float32)
        self.bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels, self.output, self.bias]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        probabilities = np.empty((len(windows), len(self.bias)))
        for start in range(0, len(windows), _BATCH_SIZE):
            _, patches = self._patches(windows[start : start + _BATCH_SIZE])
            pooled = np.hstack(
                [activation.max(axis=0) for activation in self._responses(patches)]
            )
            probabilities[start : start + _BATCH_SIZE] = self._softmax(pooled)
        return probabilities

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy, randomly truncating windows so the model learns short texts."""
        length = windows.shape[1]

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_idx = self._random.integers(len(windows), size=_BATCH_SIZE // 2)
            cutoffs = self._random.integers(
                length // 8, 2 * length, size=(len(batch_idx), 1)
            )
            truncated = np.where(
                np.arange(length) < cutoffs, windows[batch_idx], PADDING
            )
            return self.gradients(truncated, labels[batch_idx])

        minimize(self.parameters, compute_batch_gradients, steps, rate=0.02)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each array in ``parameters``."""
        byte_patches, patches = self._patches(windows)
        activations = self._responses(patches)
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        logit_grad = (self._softmax(pooled) - np.eye(len(self.bias))[labels]) / len(
            windows
        )

        embed_grad = np.zeros(self.embedding.shape)
        kernel_grads = []
        dim = embed_grad.shape[1]
        pooled_grads = np.hsplit(logit_grad @ self.output.T, len(self.kernels))
        for kernel, activation, grad in zip(self.kernels, activations, pooled_grads):
            max_idx = activation.argmax(axis=0), np.arange(len(windows))[:, None]
            kernel_grads.append(
                np.einsum("nfp,nf->pf", patches[max_idx][..., : len(kernel)], grad)
            )
            byte_ids = byte_patches[max_idx][..., : len(kernel) // dim]
            np.add.at(
                embed_grad,
                byte_ids.ravel(),
                (grad[..., None] * kernel.T).reshape(-1, dim),
            )
        return [
            embed_grad,
            *kernel_grads,
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _initial(self, shape: tuple[int, int], fan_in: int) -> np.ndarray:
        return self._random.normal(0, fan_in**-0.5, shape).astype(np.float32)

    def _patches(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the widest filter's byte patches and their embeddings, by position and window."""
        padded = np.pad(
            windows.T, ((0, self._widest - 1), (0, 0)), constant_values=PADDING
        )
        byte_ids = np.lib.stride_tricks.sliding_window_view(
            padded, self._widest, axis=0
        )
        return byte_ids, self.embedding.take(byte_ids, axis=0).reshape(
            *byte_ids.shape[:2], -1
        )

    def _responses(self, patches: np.ndarray) -> list[np.ndarray]:
        flattened = patches.reshape(-1, patches.shape[2])
        shape = (*patches.shape[:2], -1)
        return [
            (flattened[:, : len(kernel)] @ kernel).reshape(shape)
            for kernel in self.kernels
        ]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
