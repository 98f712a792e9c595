"""Tests for single-image operations against naive reference implementations."""

import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from stopline.imaging import codec, motion
from stopline.imaging.mixture import GaussianMixture
from stopline.imaging.regions import find_outer_regions
from tests.support import plain, scenes

sides = st.integers(1, 40)
seeds = st.integers(0, 10_000)
noise = st.builds(scenes.noise, sides, sides, seeds)
pictures = noise | noise.map(lambda image: image.repeat(1 + image[:, 0, 0] % 5, axis=0))
masks = st.builds(
    lambda image, threshold: image[..., 0] < threshold, noise, st.integers(0, 255)
)


@given(pictures, st.lists(st.integers(0, 4), min_size=1, max_size=5))
def test_decodes_every_row_filter(image, filters):
    data = scenes.encode_png(image, filters)
    assert np.array_equal(codec.decode(data), image)
    assert codec.validated_png_size(data) == image.shape[1::-1]


@given(pictures)
def test_encode_decode_round_trip(image):
    assert np.array_equal(plain.decode(codec.encode(image)), image)
    assert np.array_equal(
        plain.decode(codec.encode(image[..., 0])), image[..., [0, 0, 0]]
    )


def test_corrupt_files_are_rejected():
    # Each file is deliberately corrupted for this test.
    valid_png = scenes.encode_png(scenes.noise(4, 3))
    scanlines = bytes(3 * 13)
    corrupt_files = [
        None,
        *(valid_png[:length] for length in range(len(valid_png))),
        valid_png[:45] + bytes([valid_png[45] ^ 1]) + valid_png[46:],
        scenes.wrap_in_png(zlib.compress(scanlines[:-1]), 4, 3),
        scenes.wrap_in_png(zlib.compress(scanlines + b"\0"), 4, 3),
        scenes.wrap_in_png(zlib.compress(scanlines)[:-2], 4, 3),
        scenes.wrap_in_png(zlib.compress(b"\7" + scanlines[1:]), 4, 3),
        scenes.wrap_in_png(zlib.compress(scanlines), 4, 3, colour_type=6),
        scenes.wrap_in_png(zlib.compress(b""), 0, 0),
        scenes.wrap_in_png(zlib.compress(scanlines), 2**32 - 1, 2**32 - 1),
        b"\xff\xd8\xff not really a JPEG",
    ]
    assert [
        data
        for data in corrupt_files
        if codec.decode(data) is not None or codec.validated_png_size(data)
    ] == []


@given(
    arrays(
        st.sampled_from([np.uint8, np.float32, np.bool_]),
        array_shapes(min_dims=2, max_dims=3),
    )
)
def test_pack_unpack_round_trip(array):
    np.testing.assert_array_equal(
        codec.unpack(codec.pack(array.T)), array.T, strict=True
    )


def test_preprocess_frame_matches_reference():
    image = scenes.noise(640, 480)
    assert np.array_equal(
        motion.downscale(image, 500), plain.resize(image, 500, 375, plain.area_weights)
    )
    error = abs(motion.preprocess_frame(image) - plain.preprocess_picture(image))
    assert error.max() <= 1 and error.mean() < 0.001


@settings(max_examples=300)
@given(masks)
def test_regions_match_contour_tracing_reference(mask):
    assert find_outer_regions(mask) == plain.find_regions(mask)


def test_contour_area_includes_holes_and_nested_regions():
    mask = np.zeros((480, 640), bool)
    mask[117:177, 230:290] = True
    mask[130:160, 240:270] = False
    mask[140:150, 250:260] = True
    assert find_outer_regions(mask) == [(230, 117, 60, 60, 3481.0, 259, 146)]


def test_clean_mask_removes_noise_and_shadows():
    mask = np.zeros((60, 80), np.uint8)
    mask[5:7, 5:7], mask[20:50, 20:50] = 255, 127
    assert [int(stage.sum()) for stage in motion.clean_mask(mask)] == [4, 0, 0]


@pytest.mark.parametrize(
    ("box", "shape"),
    [
        ((2, 3, 4, 5), (5, 4, 3)),
        ((-2, 8, 5, 9), (2, 3, 3)),
        ((20, 0, 5, 5), None),
        ((-9, -9, 5, 5), None),
    ],
)
def test_crops_are_clamped_to_image_bounds(box, shape):
    crop = motion.crop_and_zoom(scenes.noise(20, 10), box)
    assert (None if crop is None else crop.shape) == shape


def make_dynamic_background_frames(count):
    """Yield noisy frames with transient shadows and colours, and a permanent lighting change halfway through."""
    rng = np.random.default_rng(5)
    background = scenes.noise(12, 10) * 0.6 + 60
    for frame_idx in range(count):
        samples = rng.random((10, 12, 1))
        frame = np.where(samples < 0.05, background * 0.7, background) * (
            1 if frame_idx < count // 2 else 1.2
        )
        frame = np.where(
            samples > 0.93, rng.integers(0, 4, background.shape) * 80, frame
        )
        yield (frame + rng.normal(0, 2, background.shape)).clip(0, 255).astype(np.uint8)


def test_mixture_matches_per_pixel_reference():
    frames = list(make_dynamic_background_frames(300))
    mixture = GaussianMixture()
    actual = np.array([mixture.learn(frame) for frame in frames])
    expected = np.array([*plain.background_masks(frames)])
    assert set(expected[10:].ravel()) == {0, 127, 255}
    assert (actual == expected).mean() > 0.995


def test_restored_mixture_matches_uninterrupted_run():
    uninterrupted = GaussianMixture()
    state = GaussianMixture().save()
    for frame in make_dynamic_background_frames(30):
        restored = GaussianMixture(state)
        assert np.array_equal(restored.learn(frame), uninterrupted.learn(frame))
        state = restored.save()


def peak_bytes(func, image):
    tracemalloc.start()
    try:
        func(image)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tiling_does_not_change_mixture_output_or_state(monkeypatch):
    untiled = GaussianMixture()
    tiled = GaussianMixture()
    expected = [untiled.learn(frame) for frame in make_dynamic_background_frames(40)]
    monkeypatch.setattr("stopline.imaging.mixture._TILE_PIXELS", 32)
    assert np.array_equal(
        [tiled.learn(frame) for frame in make_dynamic_background_frames(40)], expected
    )
    assert tiled.save() == untiled.save()


def test_first_frame_skips_empty_components_to_limit_peak_memory():
    mixture = GaussianMixture()
    assert (
        peak_bytes(mixture.learn, scenes.noise(640, 480)) < 1.5 * mixture.table.nbytes
    )


def test_oversized_image_is_rejected_without_decompression(monkeypatch):
    huge_png, wide_png = (
        scenes.wrap_in_png(b"", *size) for size in [(30_000, 30_000), (4000, 3000)]
    )
    monkeypatch.delattr(codec.zlib, "decompressobj")
    assert codec.decode(huge_png, decoder=lambda _: pytest.fail("decoded")) is None
    assert not any(
        motion.is_full_frame(data) or motion.decode_full_frame(data)
        for data in (huge_png, wide_png)
    )
