"""Forward-backward inference on linear chains, vectorized over batches of variable-length sequences."""

from __future__ import annotations

import numpy as np

_SEGMENT_LENGTH = 64
_TOLERANCE = 1e-9


class LinearChainPosterior:
    """Posterior label distribution for concatenated sequences; ``is_first`` flags the start of each sequence.

    ``scores`` has shape (labels, positions); ``transitions[a, b]`` is the score for label ``b`` following ``a``.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
    ) -> None:
        emissions = np.exp(scores - scores.max(axis=0))
        self._steps = np.exp(transitions - transitions.max())
        self._follows = np.flatnonzero(~is_first)
        self._forward = emissions * _compute_forward_messages(
            emissions, self._steps.T, is_first
        )
        beta = _compute_forward_messages(
            emissions[:, ::-1], self._steps, np.roll(is_first, -1)[::-1]
        )[:, ::-1]
        self._backward = emissions * beta
        joint = self._forward * beta
        self.marginals = joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, self._follows - 1]
        backward = self._backward[:, self._follows]
        normalizers = ((self._steps.T @ forward) * backward).sum(axis=0)
        return self._steps * ((forward / normalizers) @ backward.T)


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute each position's label distribution given all earlier positions in its sequence.

    Positions are split into fixed-length segments that are processed in a vectorized pass. A segment is recomputed
    whenever its incoming message changes. The chain mixes quickly, so two passes usually match the sequential result.
    """
    num_labels, num_positions = emissions.shape
    num_segments = -(-num_positions // _SEGMENT_LENGTH)
    padding = num_segments * _SEGMENT_LENGTH - num_positions
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = np.ascontiguousarray(
        padded.reshape(num_labels, num_segments, _SEGMENT_LENGTH).transpose(2, 0, 1)
    )
    is_first = np.pad(is_first, (0, padding)).reshape(num_segments, _SEGMENT_LENGTH).T

    messages = np.empty_like(emissions)
    incoming = np.full((num_labels, num_segments + 1), 1 / num_labels)
    stale = np.arange(num_segments)
    while stale.size:
        stale_emissions = emissions.take(stale, axis=2)
        is_start = is_first[:, stale]
        message = incoming[:, stale]
        updated = np.empty_like(stale_emissions)
        for position in range(_SEGMENT_LENGTH):
            updated[position] = np.where(is_start[position], 1 / num_labels, message)
            message = transitions @ (updated[position] * stale_emissions[position])
            message /= message.sum(axis=0)
        messages[:, :, stale] = updated
        next_segments = stale + 1
        changed = (
            np.abs(message - incoming[:, next_segments]) > _TOLERANCE * message
        ).any(axis=0)
        incoming[:, next_segments] = message
        stale = next_segments[changed & (next_segments < num_segments)]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
