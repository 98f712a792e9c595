import random
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.language_id import (
    RandomProjection,
    count_ngrams,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import documents

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "tam rin sol kep",
    "bb": "mat nir los pek",
    "cc": "жил мор тав пуш",
    "dd": "山川 日月 火水 木金",
}
LABELLED_SCHEMA = "text string, lang string"


def make_language_text(language, seed, count):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(count)
    )


@given(st.lists(st.text("abÉ山 1.\n", max_size=25), min_size=1, max_size=5))
def test_profile_is_weighted_sum_of_trigram_vectors(texts):
    projection = RandomProjection(dimensions=128)

    def encode(letter, shift):
        return np.roll(
            1
            - 2
            * np.unpackbits(projection.letter_signs(np.array([ord(letter)]))).astype(
                int
            ),
            8 * shift,
        )

    for text, actual in zip(
        texts,
        projection.bundle(
            count_ngrams(pa.array(texts), np.arange(len(texts))), len(texts)
        ),
    ):
        letters = " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""])
        trigrams = Counter(zip(letters, letters[1:], letters[2:]))
        vectors = [
            round(n**0.5) * encode(a, 2) * encode(b, 1) * encode(c, 0)
            for (a, b, c), n in trigrams.items()
        ]
        assert np.array_equal(actual, sum(vectors, np.zeros(128)))


def test_identifies_language_of_unseen_texts(spark):
    training = [
        (make_language_text(language, seed, 30), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    profiles = train_language_profiles(
        spark.createDataFrame(
            [*training, ("tam", None), (None, "ee"), ("42", "ff")], LABELLED_SCHEMA
        )
    )
    assert profiles.languages == list(SYLLABLES)
    cases = [
        (language, size) for language in SYLLABLES for size in (3, 5, 10, 100, 40_000)
    ]
    texts = [
        make_language_text(language, 99 + size, size).upper()
        for language, size in cases
    ] + [None, "", "12 + 3 😀"]
    actual = (
        identify_languages(documents(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual] == [language for language, _ in cases] + [
        "und"
    ] * 3
    assert all(0.2 < row.score <= 1 for row in actual[:-3]) and [
        row.score for row in actual[-3:]
    ] == [0, 0, 0]


def test_breaks_ties_alphabetically_by_language(spark):
    profiles = train_language_profiles(
        spark.createDataFrame(
            [("same text", "zz"), ("same text", "yy")], LABELLED_SCHEMA
        )
    )
    assert (
        identify_languages(documents(spark, ["same"]), profiles).first().lang_pred
        == "yy"
    )
