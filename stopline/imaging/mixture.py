"""A per-pixel adaptive Gaussian mixture background model (Zivkovic 2004) with shadow detection."""

from __future__ import annotations

import numpy as np

from stopline.imaging import codec

BACKGROUND, SHADOW, FOREGROUND = 0, 127, 255

# Model parameters. Distance thresholds are squared colour distances in units of variance.
COMPONENTS = 5
HISTORY = 500
UPDATES_PER_FRAME = 2
INITIAL_VARIANCE = 15
MIN_VARIANCE = 4
MAX_VARIANCE = 75
ABSORB_DISTANCE, BACKGROUND_DISTANCE = 9, 16
BACKGROUND_WEIGHT = 0.9
COMPLEXITY_PRIOR = 0.05
MIN_SHADOW_RATIO = 0.5

_WEIGHT = 0
_VARIANCE = 1
_MEAN = slice(2, 5)
_FIELDS = 5
_COUNT_BYTES = 8
# A model update makes dozens of passes over every pixel. A tile of this size stays in the CPU cache between passes.
_TILE_PIXELS = 12_288


class GaussianMixture:
    """Background model for an image or any fixed region of it. Pixels are modelled independently.

    ``table`` has shape (component, field, pixel). Each pixel keeps its most recently matched component at
    index 0. That component nearly always matches the next colour too, so most pixels can skip the others.
    """

    def __init__(self, state: bytes | None = None):
        self.frames = int.from_bytes(state[:_COUNT_BYTES], "big") if state else 0
        self.table = codec.unpack(state[_COUNT_BYTES:]) if state else None

    def save(self) -> bytes | None:
        """Serialise the state so a new ``GaussianMixture`` can resume from it. Return None before the first frame."""
        return (
            self.frames.to_bytes(_COUNT_BYTES, "big") + codec.pack(self.table)
            if self.frames
            else None
        )

    def learn(self, image: np.ndarray) -> np.ndarray:
        """Classify the pixels of the next frame, then update the model with them."""
        colour = np.ascontiguousarray(image.reshape(-1, 3).T).astype(np.float32)
        mask = np.full(colour.shape[1], BACKGROUND, np.uint8)
        if self.table is None:
            self.table = np.zeros((COMPONENTS, _FIELDS, len(mask)), np.float32)
            self.table[0, _WEIGHT], self.table[0, _MEAN] = 1, colour
            self._reinforce(np.zeros_like(colour), new_pixels=np.arange(len(mask)))
            return np.full(image.shape[:2], FOREGROUND, np.uint8)
        front = self.table[0]
        residual = colour - front[_MEAN]
        distance = _dot(residual, residual)

        ambiguous = np.flatnonzero(
            (distance >= ABSORB_DISTANCE * front[_VARIANCE]) | (front[_WEIGHT] <= 0.5)
        )
        components = self.table.take(ambiguous, axis=2)
        samples = colour.take(ambiguous, axis=1)
        residuals = samples - components[:, _MEAN]
        distances = _dot(residuals, residuals)
        mask[ambiguous] = _classify(components, samples, distances)

        slot, is_new = _choose_component(components, distances)
        selected = np.take_along_axis(components, slot[None, None], axis=0)[0]
        np.copyto(selected[_WEIGHT], 0 if self.frames else 1, where=is_new)
        np.copyto(selected[_MEAN], samples, where=is_new)
        self.table[slot, :, ambiguous] = components[0].T
        front[:, ambiguous] = selected
        residual[:, ambiguous] = samples - selected[_MEAN]

        self._reinforce(residual, ambiguous[is_new])
        return mask.reshape(image.shape[:2])

    def _reinforce(self, residual: np.ndarray, new_pixels: np.ndarray) -> None:
        starts = range(0, residual.shape[1], _TILE_PIXELS)
        for start, tile_new_pixels in zip(
            starts, np.split(new_pixels, new_pixels.searchsorted(starts[1:]))
        ):
            tile = slice(start, start + _TILE_PIXELS)
            self._reinforce_front(
                self.table[..., tile], residual[:, tile], tile_new_pixels - start
            )
        self.frames += 1

    def _reinforce_front(
        self, table: np.ndarray, residual: np.ndarray, new_pixels: np.ndarray
    ) -> None:
        """Update each pixel's first component from its colour ``residual``, and decay the other weights."""
        weights = table[:, _WEIGHT]
        variance = table[0, _VARIANCE]
        front_weight = weights[0]
        other_weights = weights[1:]
        distance = _dot(residual, residual)
        residual_scale = 1.0
        decay = 1.0
        prior_penalty = 0.0
        for update in range(1, UPDATES_PER_FRAME + 1):
            rate = 1 / min(2 * (self.frames * UPDATES_PER_FRAME + update), HISTORY)
            front_weight *= 1 - rate
            front_weight += rate * (1 - COMPLEXITY_PRIOR)
            step = rate / front_weight
            variance += step * (distance * residual_scale**2 - variance)
            variance.clip(MIN_VARIANCE, MAX_VARIANCE, out=variance)
            if update == 1:
                variance[new_pixels] = INITIAL_VARIANCE
            residual_scale = residual_scale * (1 - step)
            decay = decay * (1 - rate)
            prior_penalty = prior_penalty * (1 - rate) + rate * COMPLEXITY_PRIOR
        residual *= 1 - residual_scale
        table[0, _MEAN] += residual
        other_weights *= decay
        other_weights -= prior_penalty
        other_weights.clip(0, 1, out=other_weights)
        weights *= 1 / weights.sum(axis=0)


def _classify(
    table: np.ndarray, colour: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    weight = table[:, _WEIGHT]
    mean = table[:, _MEAN]
    threshold = BACKGROUND_DISTANCE * table[:, _VARIANCE]
    higher_weight_sum = sum(other * (other > weight) for other in weight)
    is_dominant = (higher_weight_sum < BACKGROUND_WEIGHT) & (weight > 0)
    dot_product = _dot(colour, mean)
    ratio = dot_product / np.maximum(_dot(mean, mean), 1e-6)
    distortion = _dot(colour, colour) - ratio * dot_product
    is_background = is_dominant & (distances < threshold)
    is_shadow = (
        is_dominant
        & (ratio >= MIN_SHADOW_RATIO)
        & (ratio <= 1)
        & (distortion < threshold * ratio**2)
    )
    return np.where(
        is_background.any(axis=0),
        BACKGROUND,
        np.where(is_shadow.any(axis=0), SHADOW, FOREGROUND),
    )


def _choose_component(
    table: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the highest-weight matching component or, if none matches, flag the lowest-weight one for replacement."""
    weight = table[:, _WEIGHT]
    is_match = (distances < ABSORB_DISTANCE * table[:, _VARIANCE]) & (weight > 0)
    return np.where(is_match, weight, -weight).argmax(axis=0), ~is_match.any(axis=0)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products over the colour channels, which are on the second-to-last axis."""
    return np.einsum("...cp,...cp->...p", left, right)
