"""Read plates from evidence images with a pluggable OCR model, and train a template-matching model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.functions.text import from_base64, is_plate
from stopline.imaging import codec, glyphs, raster
from stopline.imaging.codec import Decoder
from stopline.operators.evidence import upscale_crop
from stopline.operators.plates import MIN_CONFIDENCE, reading_sort_key
from stopline.scaling.tasks import flat_map_rows

log = logging.getLogger(__name__)

# A recognizer maps an RGB or greyscale image to (text, confidence) pairs. Its loader runs once per task.
Recognizer = Callable[[np.ndarray], Iterable[tuple[str, float]]]
RecognizerLoader = Callable[[], Recognizer]

_PRIOR_WEIGHT = 0.01


def extract_snapshot_crops(docs: DataFrame) -> DataFrame:
    """Return each document's id and stored plate, with its snapshot bytes as ``crop``."""
    return docs.select(
        "violation_id",
        "license_plate",
        from_base64(F.col("car_snapshot_base64")).alias("crop"),
    )


def read_plates(
    crops: DataFrame,
    loader: RecognizerLoader,
    min_confidence: float = MIN_CONFIDENCE,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Run OCR on each ``crop`` and add the best reading as ``read_plate``, with its ``confidence``.

    The crop is upscaled; if no text is found, a second ``attempt`` runs with enhanced contrast.
    A model failure leaves the plate null and sets ``read_error`` without failing the task. ``attempt``
    is null if and only if the crop cannot be decoded as a complete image.
    """
    output_schema = "attempt int, readings array<struct<raw_text: string, confidence: double>>, read_error string"
    ocr_results = flat_map_rows(
        crops,
        _PlateReader(loader, decoder),
        reads=["crop"],
        gives=output_schema,
        batch_rows=256,
    )
    sort_keys = F.transform(
        "readings",
        lambda reading, pos: reading_sort_key(
            reading.raw_text, reading.confidence, pos, min_confidence
        ),
    )
    return ocr_results.withColumn("best", F.array_min(sort_keys)).selectExpr(
        *crops.columns,
        "best.plate as read_plate",
        "-best.doubt as confidence",
        "attempt",
        "read_error",
    )


def fit_plate_reader(crops: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Fit a ``template`` per ``glyph`` by averaging its cells across crops labelled with ``license_plate``.

    A crop is used only if its cell count equals the plate length. The remaining mislabelled samples
    are too few to shift the mean.
    """

    def extract_samples(crop_bytes: bytes | None, plate: str) -> Iterator[tuple]:
        if (crop := codec.decode(crop_bytes, decoder)) is not None and len(
            cells := glyphs.extract_glyphs(crop)
        ) == len(plate):
            yield from zip(plate, cells)

    labelled = crops.filter(is_plate(F.col("license_plate"))).select(
        "crop", "license_plate"
    )
    output_schema = "glyph string, ink array<double>"
    samples = flat_map_rows(
        labelled,
        extract_samples,
        takes=labelled.columns,
        gives=output_schema,
        batch_rows=256,
    )
    pixel_means = ", ".join(
        f"round(avg(ink[{pixel}]), 6)" for pixel in range(glyphs.GLYPH_DOTS)
    )
    return samples.groupBy("glyph").agg(
        F.count("*").alias("n_cells"), F.expr(f"array({pixel_means}) as template")
    )


def build_template_loader(model: DataFrame) -> RecognizerLoader:
    """Build a loader for ``read_plates`` by collecting the output of ``fit_plate_reader`` (at most 36 rows)."""
    rows = sorted(model.select("glyph", "n_cells", "template").collect())
    alphabet = np.array([row.glyph for row in rows])
    templates = glyphs.normalise_cells(
        np.reshape([row.template for row in rows], (-1, glyphs.GLYPH_DOTS))
    )
    blurred_templates = glyphs.blur_cells(templates)
    # A character that occurs only as an OCR error gets the true character's template; the prior breaks the tie.
    prior = _PRIOR_WEIGHT * np.log([row.n_cells for row in rows])

    def recognize(image: np.ndarray) -> list[tuple[str, float]]:
        cells = glyphs.extract_glyphs(image)
        if not (len(cells) and len(alphabet)):
            return []
        similarity = max(
            cells @ templates.T,
            cells @ blurred_templates.T,
            key=lambda scores: scores.max(axis=1).sum(),
        )
        return [
            (
                "".join(alphabet[(similarity + prior).argmax(axis=1)]),
                round(float(similarity.max(axis=1).min()), 4),
            )
        ]

    return lambda: recognize


class _PlateReader:
    """Row function that runs OCR on crops, lazily loading the recognizer once per task."""

    def __init__(self, loader: RecognizerLoader, decoder: Decoder | None):
        self.load, self.decoder = loader, decoder

    @cached_property
    def recognizer(self) -> Recognizer | None:
        try:
            return self.load()
        except Exception:
            log.exception("The plate recogniser could not be loaded")
            return None

    def __call__(self, crop_bytes: bytes | None) -> Iterator[tuple]:
        crop = codec.decode(crop_bytes, self.decoder)
        if crop is None:
            yield None, None, None
        elif self.recognizer is None:
            yield 1, None, "recogniser unavailable"
        else:
            yield self._read(upscale_crop(crop))

    def _read(self, image: np.ndarray) -> tuple:
        attempt = 1
        try:
            if not (readings := list(self.recognizer(image))):
                attempt = 2
                readings = self.recognizer(raster.equalise(raster.grey(image)))
            return (
                attempt,
                [
                    (str(text), float(confidence))
                    for text, confidence in readings
                    if text
                ],
                None,
            )
        except Exception as error:
            return attempt, None, repr(error)
