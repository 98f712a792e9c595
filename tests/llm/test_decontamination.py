import random
import re

import pytest

from stopline.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    decontaminate,
)
from tests.llm.corpus import documents, make_text, replace_words

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap(text, item):
    words, item_words = (
        re.findall(r"\w+", (value or "").lower()) for value in (text, item)
    )
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 7 and any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_matches_brute_force_alignment(spark):
    rng = random.Random(8)
    items = [make_text(size, size) for size in (4, 7, 9, 11, 12, 13, 14, 20, 30)]
    texts = [None, ""]
    for seed in range(500):
        words = rng.choice(items).split()[rng.randint(0, 1) :][: rng.randint(10, 18)]
        leak = replace_words(
            " ".join(words), rng.sample(range(len(words)), rng.randint(0, 3))
        )
        leak = rng.choice(
            [
                leak,
                leak.title().replace("Ss", "ß"),
                leak.replace(" ", ",\n", 2),
                f"“{leak}”",
            ]
        )
        texts.append(
            f"{make_text(seed, seed % 3 * 9)} {leak} {make_text(-seed, seed % 4 * 5)}"
        )
    actual = find_benchmark_overlaps(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA),
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if has_overlap(text, item)]
        for text in texts
    ]
    assert [
        (row.contaminated, row.item_ids) for row in actual.orderBy("doc_id").collect()
    ] == [(bool(ids), ids) for ids in expected]
    assert 100 < sum(map(bool, expected)) < 400


def test_locates_overlaps_and_handles_null_empty_and_duplicate_items(spark):
    item = make_text("item", 40)
    null_id_item = make_text("unnamed", 20)
    benchmark = spark.createDataFrame(
        [(3, item), (3, item), (4, None), (5, ""), (None, null_id_item)], ITEMS_SCHEMA
    )
    fragments = " ".join(item.split()[:8]), " ".join(item.split()[8:16])
    docs = documents(
        spark,
        [
            f"{make_text('long', 50_000)} {replace_words(item, [15, 25])} end",
            null_id_item,
            *fragments,
        ],
    )
    actual = find_benchmark_overlaps(docs, benchmark).orderBy("doc_id").collect()
    assert [list(map(tuple, row.overlaps)) for row in actual] == [
        [(3, 50_000, 50_040)],
        [(None, 0, 20)],
        [],
        [],
    ]
    assert sorted(map(tuple, decontaminate(docs, benchmark).collect())) == list(
        enumerate(fragments, 2)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))
