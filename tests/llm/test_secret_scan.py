"""All passwords, tokens and keys in this file are fake test data."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.guess_cost import (
    SEGMENT_COST,
    character_cost,
    min_cost_segmentation,
    match_patterns,
    total_cost,
)
from stopline.llm.secret_scan import find_secrets, frequent_words, redacted_text
from tests.llm.corpus import documents, make_text

RANKS = {"password": 1, "horse": 50, "staple": 900}
HEX = "9f3a61c07be24d58a1c6e0b7"
KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.mark.parametrize(
    "value, expected",
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Horse1987", [("word", "Horse"), ("date", "1987")]),
        ("24.12.2001staple", [("date", "24.12.2001"), ("word", "staple")]),
        ("asdfghzzzzzz", [("walk", "asdfgh"), ("repeat", "zzzzzz")]),
        ("horsehorsehorse", [("repeat", "horsehorsehorse")]),
        ("k7#Vq2horse", [("brute_force", "k7#Vq2"), ("word", "horse")]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, expected):
    assert [
        (part.pattern, value[part.start : part.end])
        for part in min_cost_segmentation(value, RANKS)
    ] == expected


@given(
    st.lists(
        st.sampled_from(["horse", "1", "9", "87", "qwe", "r", "#", "aa", "Z"]),
        min_size=1,
        max_size=7,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)

    @cache
    def get_min_cost(start):
        brute_force = [
            (end, sum(map(character_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates = brute_force + [
            (segment.end, segment.cost)
            for segment in match_patterns(value, start, RANKS)
        ]
        return min(
            (cost + SEGMENT_COST + get_min_cost(end) for end, cost in candidates),
            default=0,
        )

    assert total_cost(min_cost_segmentation(value, RANKS)) == pytest.approx(
        get_min_cost(0) - SEGMENT_COST
    )


def test_detects_secrets_and_ignores_benign_values(spark):
    cases = {
        f'😀 API_Key" : "{HEX}"': [("assign", HEX), ("hex", HEX), ("strong", HEX)],
        f"{KEY} {KEY[:-1]} {HEX[:-1]} token=abcde": [
            ("access", KEY),
            ("weak", "abcde"),
        ],
        "passwd=xxxxxxxx toKen:\nk7Vq2mZp toKen=k7Vq2mZp": [("assign", "xxxxxxxx")],
        "pwd: k7#Vq2!mZp, and the password is Horse1987.": [
            ("strong", "k7#Vq2!mZp"),
            ("weak", "Horse1987"),
        ],
        "db://me:qwerty123@host.example --passphrase 'horse 4 staple!'": [
            ("weak", "qwerty123"),
            ("strong", "horse 4 staple!"),
        ],
        "The password is required. pwd=${PWD} pwd: <yours> pwd = getpass() pwd: horse pwd=admin": [
            ("weak", "admin")
        ],
        f"{make_text('long', 60_000)} {KEY}": [("access", KEY)],
        "": [],
        None: [],
    }
    actual = (
        find_secrets(documents(spark, cases), ["horse", "staple"])
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in actual
    ] == list(cases.values())


def test_overlapping_secrets_are_redacted_once(spark):
    actual = find_secrets(
        documents(spark, [f"é token={HEX}!x and {KEY}.", "nothing", None])
    ).orderBy("doc_id")
    assert [row[0] for row in actual.select(redacted_text("*")).collect()] == [
        "é token=* and *.",
        "nothing",
        None,
    ]


@pytest.mark.parametrize("quote", ['"', "'"])
def test_long_quoted_values_are_matched_in_full(spark, quote):
    # A fake key with JSON-escaped newlines.
    body = [f"k7Vq2mZp{row}, Xw;Rt/9" for row in range(90)]
    key = "\\n".join(["-----BEGIN MADE UP KEY-----", *body, "-----END-----"])
    texts = [
        f'{{"private_key": {quote}{value}{quote}, "id": 7}}' for value in (key, "*")
    ]
    actual = (
        find_secrets(documents(spark, texts[:1]))
        .withColumn("clean", redacted_text("*"))
        .first()
    )
    assert [
        (span.kind, actual.text[span.start : span.end]) for span in actual.secrets
    ] == [("strong", key)]
    assert actual.clean == texts[1]


def test_detects_secrets_nested_in_long_quoted_object(spark):
    text = (
        f"""credentials='{{"note": "{make_text("note", 60)}", "pwd": "k7#Vq2!mZp"}}'"""
    )
    actual = find_secrets(documents(spark, [text])).first()
    assert [(span.kind, text[span.start : span.end]) for span in actual.secrets] == [
        ("strong", "k7#Vq2!mZp")
    ]


def test_frequent_words_counts_across_all_documents(spark):
    docs = documents(
        spark, ["Horse, staple of a horse", None, "battery HORSE staple", "correct"]
    )
    assert frequent_words(docs, 3) == ["horse", "staple", "battery"]
