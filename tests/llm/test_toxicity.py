import math
import random

import pytest

from stopline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import documents, make_text

# Synthetic toxic words.
INSULTS = ["zorgnit", "blathup", "quixfop"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_sentences(seed, count):
    return [f"{make_text((seed, index), 8)}." for index in range(count)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(2), []
    for doc_id in range(400):
        sentences = make_sentences(doc_id, rng.randint(1, 12))
        if doc_id % 5 == 0:
            sentences.insert(
                rng.randint(0, len(sentences)),
                f"{make_text(doc_id, 3)} {rng.choice(INSULTS)}!",
            )
        texts.append(" ".join(sentences))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    insults = [
        f"Ñu {make_text(seed, 4)}, {INSULTS[seed % 3].upper()}?" for seed in range(30)
    ]
    toxic = [
        " ".join([*make_sentences(-seed, seed), insult, *make_sentences(seed, 3)])
        for seed, insult in enumerate(insults)
    ]
    clean = [
        " ".join(make_sentences(f"clean{seed}", 1 + seed**2)) for seed in range(30)
    ]
    scored_rows = (
        score_toxicity(documents(spark, toxic + clean), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * 30 + [0] * 30
    flagged = [
        [row.text[sentence.start : sentence.end] for sentence in row.offending]
        for row in scored_rows
    ]
    assert flagged == [[insult] for insult in insults] + [[]] * 30


def test_sentence_scores_combine_by_noisy_or(spark, model):
    constant_model = model._replace(weights=0 * model.weights, bias=math.log(0.3 / 0.7))
    scored_rows = (
        score_toxicity(
            documents(spark, [None, "", "One.", "One. Two", "a\nb!c"]), constant_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [0, 0, 0.3, 1 - 0.7**2, 1 - 0.7**3]
    )
    assert [row.predicted for row in scored_rows] == [0, 0, 0, 1, 1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = " ".join(make_sentences("long", 8000))
    assert [
        row.doc_id
        for row in drop_toxic(
            documents(spark, [f"{long_text} zorgnit", long_text]), model
        ).collect()
    ] == [1]


def test_training_sample_is_bounded_and_deterministic(labelled):
    docs, labels = labelled
    first, second = (
        train_toxicity(df, labels, TrainingConfig(max_documents=150))
        for df in (docs, docs.repartition(5))
    )
    assert (
        first.weights.tolist() == second.weights.tolist() and first.bias == second.bias
    )
    assert not len(train_toxicity(docs, labels, TrainingConfig(max_bytes=700)).features)


def test_model_trained_without_toxic_examples_keeps_all_documents(labelled):
    docs, labels = labelled
    assert (
        drop_toxic(docs, train_toxicity(docs, labels.filter("toxic = 0"))).count()
        == 400
    )
