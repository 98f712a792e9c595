import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm import near_dedup
from stopline.llm.near_dedup import (
    REGISTERS,
    drop_near_duplicates,
    near_duplicate_classes,
    probability_jaccard,
    minhash_signatures,
    weighted_shingles,
)
from stopline.llm.words import GOLDEN_RATIO_64, mix64
from tests.llm.corpus import documents, make_text, replace_words
from tests.llm.plain import connected_components, split_on_whitespace


def reference_probability_jaccard(left, right, width=5):
    tokens = [split_on_whitespace((text or "").lower()) for text in (left, right)]
    x, y = (
        Counter(
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        )
        for words in tokens
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


@given(st.text("ab ", max_size=50), st.text("aB ", max_size=50))
def test_probability_jaccard_matches_reference(left, right):
    shingles = weighted_shingles(pa.array([left, right]), 2)
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        reference_probability_jaccard(left, right, 2)
    )


def test_early_stopping_does_not_change_signatures():
    shingles = weighted_shingles(pa.array(["", "a b a a c", make_text(1, 400)]), 1)
    for text_index, signature in enumerate(minhash_signatures(shingles)):
        keys, weights = shingles.of(text_index)
        draws = mix64(
            keys + GOLDEN_RATIO_64 * np.arange(5000, dtype=np.uint64)[:, None]
        )
        arrival_times = np.cumsum(
            -np.log(((draws >> 11) + 1) * 2.0**-53) / weights, axis=0
        )
        order = np.argsort(arrival_times.ravel())
        first_arrivals = order[
            np.unique(draws.ravel()[order] % REGISTERS, return_index=True)[1]
        ]
        assert np.array_equal(signature, keys[first_arrivals % len(keys)])


def test_register_match_rate_estimates_probability_jaccard():
    pairs = [
        (f"a{n} " * 8 + f"b{n} c{n}", f"a{n} " + f"b{n} " * 5 + f"d{n}")
        for n in range(60)
    ]
    registers = minhash_signatures(
        weighted_shingles(pa.array([text for pair in pairs for text in pair]), 1)
    )
    assert np.mean(registers[::2] == registers[1::2]) == pytest.approx(
        reference_probability_jaccard(*pairs[0], 1), abs=0.015
    )


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(5)
    bases = [make_text(seed, 60 + 5 * seed) for seed in range(12)]
    texts = [
        replace_words(base, rng.sample(range(60), rng.randint(0, 3)), n)
        for n, base in enumerate(rng.choices(bases, k=70))
    ]
    texts += [
        replace_words(make_text("chain", 100), range(0, 10 * step, 10))
        for step in range(8)
    ]
    at_threshold = [make_text("edge", 14), " ".join(make_text("edge", 14).split()[:12])]
    texts += [
        *at_threshold,
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two other words",
        "ha " * 40,
        "ha " * 90,
    ]
    pairs = combinations(range(len(texts)), 2)
    roots = connected_components(
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(texts[a], texts[b]) >= 0.8 - 1e-9
    )
    expected = [roots.get(doc_id, doc_id) for doc_id in range(len(texts))]

    actual = near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.class_id, row.class_size) for row in actual] == [
        (root, expected.count(root)) for root in expected
    ]


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    dupes = [
        (100 + n, replace_words(make_text("crowd", 200), [n % 200], n))
        for n in range(1500)
    ]
    rows = [
        *dupes,
        (None, make_text("crowd", 200)),
        (1, "again"),
        (1, "again"),
        (2, "one"),
        (2, "two"),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert Counter(map(tuple, deduplicated)) == Counter([dupes[0], *rows[-4:]])


def test_texts_that_only_share_a_passage_are_never_compared(spark, monkeypatch):
    pair_counts = []
    similar_pairs = near_dedup._similar_pairs
    monkeypatch.setattr(
        near_dedup,
        "_similar_pairs",
        lambda *args: pair_counts.append(args[-1].count()) or similar_pairs(*args),
    )
    docs = documents(
        spark,
        [
            f"{make_text(seed, 14 + seed % 30)} {make_text('passage', 100)}"
            for seed in range(1000)
        ],
    )
    assert near_duplicate_classes(docs).filter(
        "class_size = 1"
    ).count() == 1000 and not any(pair_counts)


def test_most_pairs_just_below_threshold_are_pruned_before_text_comparison(
    spark, monkeypatch
):
    pair_counts = []
    similar_pairs = near_dedup._similar_pairs
    monkeypatch.setattr(
        near_dedup,
        "_similar_pairs",
        lambda *args: pair_counts.append(args[-1].count()) or similar_pairs(*args),
    )
    # Texts sharing one edit have similarity 0.77, so they pass the prefilter only with two parity collisions.
    texts = [
        replace_words(make_text("base", 80), positions)
        for positions in combinations(range(5, 75, 5), 2)
    ]
    n_borderline_pairs = sum(
        len(set(a) & set(b)) for a, b in combinations(combinations(range(14), 2), 2)
    )
    assert near_duplicate_classes(documents(spark, texts)).filter(
        "class_size = 1"
    ).count() == len(texts)
    assert sum(pair_counts) < n_borderline_pairs / 5
