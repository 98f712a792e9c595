from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.mixing import MixConfig, capped_targets, mix_sources, sainte_lague
from stopline.llm.queries import tiered_weights
from tests.llm.corpus import make_text
from tests.llm.plain import split_on_whitespace

SOURCES = ["web"] * 900 + ["Books"] * 12 + ["élan"] * 200 + [None] * 300
RECIPE = MixConfig(block_words=4, shard_words=2000)


@pytest.fixture(scope="module")
def rows():
    return [
        (n, make_text(n, n % 50) if n % 97 else None, source)
        for n, source in enumerate(SOURCES)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=6).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    assert sainte_lague(np.array(votes, float), seats).tolist() == allocated


def test_capped_targets_redistributes_excess():
    weights = np.array([5.0, 2, 1, 0])
    assert capped_targets(weights, np.array([10, 50, 900, 900]), 100).tolist() == [
        10,
        50,
        40,
        0,
    ]
    assert capped_targets(weights, np.array([1, 2, 3, 900]), 100).tolist() == [
        1,
        2,
        3,
        0,
    ]
    with pytest.raises(ValueError):
        capped_targets(-weights, weights, 1)


def test_source_and_shard_word_counts_match_targets(docs, rows):
    mix = mix_sources(docs, tiered_weights, RECIPE)
    documents = mix.documents.collect()
    excerpts = mix.excerpts.collect()
    sizes = Counter()
    per_source = Counter()
    per_document = Counter()
    per_shard = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    remaining = sizes.total() - 3 * sizes["Books"]
    targets = {
        "Books": 3 * sizes["Books"],
        "web": remaining * 2 / 8,
        "élan": remaining / 8,
        None: remaining * 5 / 8,
    }
    for excerpt in excerpts:
        assert (
            split_on_whitespace(excerpt.text)
            == split_on_whitespace(rows[excerpt.doc_id][1])[excerpt.first_word :][
                : excerpt.n_words
            ]
        )
        per_document[excerpt.doc_id] += excerpt.n_words
        per_shard[excerpt.shard, excerpt.source] += excerpt.n_words
    for row in documents:
        assert (row.size, row.source_size) == (
            len(split_on_whitespace(rows[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == per_document[row.doc_id] <= 3 * row.size
        per_source[row.source] += row.taken
    assert len(documents) == len(rows) and per_source == pytest.approx(
        targets, rel=0.003
    )
    for shard in range(sizes.total() // 2000):
        for source, target in targets.items():
            assert per_shard[shard, source] == pytest.approx(
                2000 * target / sizes.total(), abs=4
            )


def test_sampling_depends_on_seed_not_partitioning(docs):
    def get_sampled_counts(df, seed):
        mix = mix_sources(df, {"web": 1, None: 1}, MixConfig(budget=0.3, seed=seed))
        return dict(mix.documents.select("doc_id", "taken").collect())

    baseline = get_sampled_counts(docs, 1)
    assert (
        baseline
        == get_sampled_counts(docs.repartition(3), 1)
        != get_sampled_counts(docs, 2)
    )
    assert not any(
        baseline[doc_id]
        for doc_id, source in enumerate(SOURCES)
        if source in ("Books", "élan")
    )
