import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.anchors import find_anchors
from stopline.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import documents, make_text, replace_words


def reference_suffix_dedup(texts, window):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[pos : pos + window]
        for content in contents
        for pos in range(len(content) - window + 1)
    )
    for content in contents:
        mask = np.zeros(len(content), bool)
        for pos in range(len(content) - window + 1):
            mask[pos : pos + window] |= counts[content[pos : pos + window]] > 1
        runs = [
            list(positions)
            for removed, positions in groupby(range(len(content)), mask.__getitem__)
            if removed
        ]
        yield len(content), [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            content, np.uint8
        )[~mask].tobytes()


def assert_matches_reference(spark, texts, window, **options):
    actual = (
        remove_repeats(documents(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(reference_suffix_dedup(texts, window))
    assert [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ] == expected
    assert any(runs for _, runs, _ in expected) and any(
        kept_bytes for _, _, kept_bytes in expected
    )


def test_passages_at_and_around_the_threshold(spark):
    def letters(seed, size):
        return "".join(random.Random(seed).choices("abcdefgh ", k=size))

    texts = [
        f"{pad * 30}{letters(size, size)}{pad}"
        for size in (399, 400, 401)
        for pad in "XY"
    ]
    adjacent = letters("t", 800)
    overlapping = letters("o", 1000)
    long = make_text("long", 9000)
    texts += [
        adjacent,
        adjacent[:400],
        adjacent[400:],
        overlapping,
        overlapping[:450],
        overlapping[451:],
    ]
    texts += [
        long,
        replace_words(long, range(0, 9000, 55)),
        letters("own", 500) + "|" + letters("own", 500),
    ]
    texts += [
        "q" * 400,
        "z" * 401,
        "ab" * 900,
        "é" + letters("cut", 420) + "é",
        "©" + letters("cut", 420) + "è",
    ]
    texts += [
        letters("split", 600)[:300],
        letters("split", 600)[300:],
        letters("split", 600),
    ]
    assert_matches_reference(
        spark,
        [
            *texts,
            None,
            "",
            "short",
            "short",
            letters("copy", 400),
            letters("copy", 400),
        ],
        400,
    )


@pytest.mark.parametrize(
    "window, alphabet, max_group",
    [(4, "abcdefghijklmnop", 2), (17, "ab", 1000), (50, "ab", 3)],
)
def test_random_small_alphabet_texts_match_reference(
    spark, window, alphabet, max_group
):
    rng = random.Random(window)
    base_text = "".join(rng.choices(alphabet, k=8 * window))

    def make_fragment():
        start = rng.randrange(len(base_text))
        return rng.choice(
            [
                base_text[start : start + 2 * window],
                "".join(rng.choices(alphabet, k=window)),
                "a" * (start // 6),
            ]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 7))) for _ in range(90)
    ]
    assert_matches_reference(spark, texts, window, max_group=max_group)


def test_handles_skew_from_widely_shared_passage(spark):
    texts = [
        f"{make_text(seed, seed % 30)} {make_text('hot', 70)} {make_text(-seed, seed % 7)}"
        for seed in range(300)
    ]
    assert_matches_reference(spark, texts, 400, max_group=20)


@given(
    st.lists(st.text("ab", max_size=90), min_size=1, max_size=4).filter(any),
    st.integers(4, 40),
)
def test_every_window_has_exactly_one_anchor(texts, window):
    offsets = np.cumsum([0, *map(len, texts)])
    anchors = find_anchors(
        np.frombuffer("".join(texts).encode(), np.uint8), offsets, window
    )
    covered_starts = [
        pos
        for first, size in zip(anchors.starts - anchors.leads, anchors.windows)
        for pos in range(first, first + size)
    ]
    assert covered_starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window + 1)
    ]
