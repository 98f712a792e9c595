import random
from collections import Counter
from math import log10

import pytest

from stopline.llm import lm_scoring, tables
from stopline.llm.lm_scoring import score_texts, train_ngrams
from stopline.llm.queries import language_model_scores
from stopline.sources.storage import Location
from tests.llm.corpus import documents, words
from tests.llm.plain import split_on_whitespace

END_TOKEN = " "


def tokens(text):
    return [*split_on_whitespace((text or "").encode().lower().decode()), END_TOKEN]


class ReferenceModel:
    """Recursive reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.seen = Counter()
        self.spent = Counter()
        grams = Counter(
            gram[start:]
            for text in texts
            for gram in self.grams(text)
            for start in range(len(gram))
        )
        self.kept = {
            gram: count
            for gram, count in grams.items()
            if count >= min_count or len(gram) == 1
        }
        self.words = [gram[0] for gram in grams if len(gram) == 1]
        for gram, count in grams.items():
            self.seen[gram[:-1]] += count
            self.spent[gram[:-1]] += count - 0.75 if gram in self.kept else 0

    def grams(self, text):
        padded = [END_TOKEN, *tokens(text)]
        return [
            tuple(padded[max(end - self.order, 0) : end])
            for end in range(2, len(padded) + 1)
        ]

    def chance(self, gram):
        backoff_prob = (
            self.chance(gram[1:]) if len(gram) > 1 else 1 / (len(self.words) + 1)
        )
        if not (total := self.seen[gram[:-1]]):
            return backoff_prob
        return (
            max(self.kept.get(gram, 0) - 0.75, 0)
            + (total - self.spent[gram[:-1]]) * backoff_prob
        ) / total

    def scores(self, text):
        counts = [self.kept.get((token,), 0) for token in tokens(text)]
        unigram = sum(
            log10((count + 1) / (self.seen[()] + len(self.words) + 1))
            for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram,
            sum(log10(self.chance(gram)) for gram in self.grams(text)),
        )


def make_phrase_text(seed, count):
    rng = random.Random(seed)
    phrases = [
        "the Cat sat",
        "on the\tmat",
        "É é",
        "a dog\nran",
        "</s>",
        f"rare{rng.randrange(60)}",
        "the",
    ]
    return " ".join(rng.choices(phrases, k=count))


@pytest.mark.parametrize(
    "order, min_count, core_grams", [(1, 1, 3), (2, 2, 10**6), (3, 2, 12), (4, 1, 0)]
)
def test_automaton_scores_match_reference_model(spark, order, min_count, core_grams):
    training = [None, "", *(make_phrase_text(seed, seed % 9) for seed in range(80))]
    texts = [
        *training[:12],
        *(make_phrase_text(seed, 5) for seed in range(100, 120)),
        "never seen the cat",
        make_phrase_text("long", 3000),
    ]
    model = train_ngrams(documents(spark, training), order, min_count=min_count)
    actual = score_texts(
        documents(spark, texts), model, chunk_bytes=400, core_grams=core_grams
    ).orderBy("doc_id")
    reference = ReferenceModel(training, order, min_count)
    assert (model.n_tokens, model.n_words) == (reference.seen[()], len(reference.words))
    for text, row in zip(texts, actual.collect(), strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            row.unigram_score,
            row.score,
        ) == pytest.approx(reference.scores(text))
    for gram in reference.grams("the cat sat on the unknown"):
        assert sum(
            reference.chance((*gram[:-1], word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_corpus_scores_include_singleton_bigrams(spark, tmp_path):
    texts = [f"{make_phrase_text(seed, 4)} only{seed} once{seed}" for seed in range(30)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = language_model_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    reference = ReferenceModel(
        [texts[row.doc_id] for row in actual if not row.held_out], order=2, min_count=1
    )
    assert [row.score for row in actual] == pytest.approx(
        [reference.scores(text)[3] for text in texts]
    )


def test_empty_model_returns_zero_scores(spark):
    actual = score_texts(
        documents(spark, ["some words"]), train_ngrams(documents(spark, []))
    ).first()
    assert (actual.n_tokens, actual.n_known, actual.unigram_score, actual.score) == (
        3,
        0,
        0,
        0,
    )


def test_staged_model_and_lookup_results_use_few_bytes_per_ngram(spark, monkeypatch):
    file_sizes = []

    def spy_stage(df, **options):
        staged = tables.stage(df, **options)
        if "text" not in staged.columns:
            file_sizes.extend(
                Location(spark, file).size() for file in staged.inputFiles()
            )
        return staged

    monkeypatch.setattr(lm_scoring, "stage", spy_stage)
    rng = random.Random(1)
    vocabulary = words("vocabulary", 2000)
    docs = documents(
        spark, [" ".join(rng.choices(vocabulary, k=1000)) for _ in range(200)]
    )
    model = train_ngrams(docs)
    assert (
        score_texts(docs, model, core_grams=0).filter("n_known = 1001").count() == 200
    )
    assert sum(file_sizes) < 9 * model.grams.count()


def test_scores_are_independent_of_chunk_partitioning_and_order(spark, monkeypatch):
    texts = [make_phrase_text(seed, seed % 9) for seed in range(60)]
    model = train_ngrams(documents(spark, texts[:40]))
    reference = ReferenceModel(texts[:40], order=2, min_count=1)
    monkeypatch.setattr(
        lm_scoring, "stage", lambda df: tables.stage(tables.stage(df).repartition(3))
    )
    for core_grams in 5, 10**6:
        actual = (
            score_texts(documents(spark, texts), model, core_grams=core_grams)
            .orderBy("doc_id")
            .collect()
        )
        assert [row.score for row in actual] == pytest.approx(
            [reference.scores(text)[3] for text in texts]
        )
