"""Components of a context-mixing model, vectorised over the bits of many bytes.

A gram is a target byte plus the few preceding bytes. Predictions for that byte's eight bits depend
only on the gram, so identical grams have the same cost wherever they occur.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Costs are quantised to multiples of this many bits so that sums are order-independent.
COST_STEP = 2.0**-20

_CONFIDENCE_STEPS = np.array([0.5, 2.5, 8.5, 32.5], np.float32)
_PRIOR_COUNT = np.float32(0.3)
_LOGIT_LIMIT = 12.0
_KNOTS = 25
_LEARNING_RATE = 0.03


def unpack_bits(grams: np.ndarray) -> np.ndarray:
    """Unpack each gram's target byte into eight bits, most significant first."""
    return np.unpackbits(grams.astype(np.uint8))


@dataclass(frozen=True)
class ContextPredictors:
    """Configuration for the bit predictors: one per order, counting 0s and 1s after each context.

    A context is the last ``order`` bytes and the bits of the current byte so far. Every context has
    its own counts. Scoring broadcasts a table of at most ``2 ** table_bits`` frequent grams and
    joins the rest, so ``table_bits`` trades memory against shuffle size without affecting scores.

    ``recalling`` is the number of extra predictors, with contexts of 8, 16, 24 ... bytes, that adapt
    to the text being scored. ``phrases`` adds one for long passages repeated in the training texts.
    """

    orders: Sequence[int] = (0, 1, 2, 3, 4, 5)
    table_bits: int = 22
    recalling: int = 3
    phrases: bool = True

    def __post_init__(self) -> None:
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("the orders must rise, from 0 at least to 7 at most")
        if not 4 <= self.table_bits <= 26:
            raise ValueError("table_bits must lie between 4 and 26")
        if not 0 <= self.recalling <= 32:
            raise ValueError("recalling must lie between 0 and 32")


def encode_predictions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Encode counts as int16: log-odds of a 1 scaled by 256, with confidence in the low 3 bits."""
    logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
    scaled = np.rint(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT) * 256).astype(np.int16)
    total = zeros + ones
    return scaled * 8 + sum(
        (total > threshold).astype(np.int16) for threshold in _CONFIDENCE_STEPS
    )


class Mixer:
    """Gated logistic mixer of bit predictions, refined by an adaptive probability map.

    The gate selects a weight set based on the longest observed context and its count. The map then
    corrects the mixed log-odds using a separate curve for each partial byte. Both learn online,
    with an AdaGrad step after each prediction. See Mahoney, "Adaptive weighing of context
    models for lossless data compression" (2005).
    """

    def __init__(self, num_inputs: int, parameters: np.ndarray | None = None) -> None:
        num_weights = num_inputs * (num_inputs * len(_CONFIDENCE_STEPS) + 1)
        if parameters is None:
            parameters = np.concatenate(
                [np.full(num_weights, 1 / num_inputs), np.zeros(256 * _KNOTS)]
            )
        self.parameters = np.array(parameters, np.float32)
        self._weights = self.parameters[:num_weights].reshape(num_inputs, -1)
        self._curves = self.parameters[num_weights:]
        self._squares = np.full(len(self.parameters), 1e-2)

    def code(
        self,
        grams: np.ndarray,
        predictions: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each gram's coding cost in bits, given the encoded ``predictions`` for its bits.

        If per-gram ``sample_weights`` are given, also update the mixer with one gradient step.
        """
        logits = (predictions >> 3) * np.float32(1 / 256)
        confidence = predictions & 7
        gate_offsets = np.arange(len(predictions), dtype=np.int16)[:, None] * len(
            _CONFIDENCE_STEPS
        )
        gates = (
            ((gate_offsets + confidence) * (confidence > 0)).max(axis=0).astype(np.intp)
        )
        mixed = sum(
            weights.take(gates) * row for weights, row in zip(self._weights, logits)
        )
        mixed = mixed.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)

        position = (mixed / np.float32(2 * _LOGIT_LIMIT) + 0.5) * (_KNOTS - 1)
        lower = np.minimum(np.floor(position), _KNOTS - 2)
        partial_bytes = ((grams & 255).astype(np.intp)[:, None] + 256) >> np.arange(
            8, 0, -1
        )
        knots = partial_bytes.reshape(-1) * _KNOTS + lower.astype(np.intp)
        frac = position - lower
        refined = (
            mixed + self._curves[knots] * (1 - frac) + self._curves[knots + 1] * frac
        )

        bits = unpack_bits(grams).astype(np.float32)
        if sample_weights is not None:
            sample_weights = np.repeat(sample_weights, 8)
            mixed_error, refined_error = (
                (bits - _sigmoid(logit)) * sample_weights for logit in (mixed, refined)
            )
            num_gates = self._weights.shape[1]
            num_knots = len(self._curves)
            gradients = [
                np.bincount(gates, mixed_error * row, num_gates) for row in logits
            ]
            gradients.append(
                np.bincount(knots, refined_error * (1 - frac), num_knots)
                + np.bincount(knots + 1, refined_error * frac, num_knots)
            )
            self._step(np.concatenate(gradients))
        costs = np.log2(1 + np.exp(refined * (1 - 2 * bits)))
        return costs.reshape(-1, 8).sum(axis=1, dtype=np.float64)

    def _step(self, gradients: np.ndarray) -> None:
        self._squares += gradients**2
        self.parameters += _LEARNING_RATE * gradients / np.sqrt(self._squares)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
