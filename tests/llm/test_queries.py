import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from stopline.llm import queries
from stopline.llm.tables import stage
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, make_text

PER_DOCUMENT_SCHEMAS = {
    queries.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    queries.deduplicated_lines: "n_lines:bigint,n_removed:bigint,text:string",
    queries.repeated_passages: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int,offending:string",
    queries.language_model_scores: (
        "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double"
    ),
    queries.near_duplicates: "class_id:bigint,class_size:bigint",
    queries.languages: "held_out:boolean,lang_pred:string,score:double",
    queries.secret_spans: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.benchmark_leaks: "contaminated:boolean,n_items:bigint,overlaps:string",
}
CONFLICTING_COLUMNS = "key Found result row doc node chunk scores score size lot toxic kept held_out clean repeats a.b".split()


def save(spark, data_dir, docs=(), labels=(), items=(), extra_columns=()):
    tables = {
        "documents": spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        new_columns = {
            column: F.lit("extra")
            for column in extra_columns
            if column not in df.columns
        }
        df.withColumns(new_columns).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    labels = [(0, 0), (1, 1), (6, 0), (6, 0), (7, None), (None, 1)]
    items = [(0, None), (None, ""), (1, make_text(1, 30))]
    return save(
        spark,
        tmp_path_factory.mktemp("odd"),
        edge_case_rows(),
        labels,
        items,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("none"))


@pytest.mark.parametrize("query", PER_DOCUMENT_SCHEMAS)
def test_returns_complete_result_for_every_edge_case_row(spark, odd_corpus, query):
    result = query(spark, odd_corpus)
    assert (
        result.schema.simpleString()
        == f"struct<doc_id:bigint,{PER_DOCUMENT_SCHEMAS[query]}>"
    )
    rows = result.drop("text", "source", "class_id").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert not any(None in row[1:] for row in rows)


def test_models_generalize_to_held_out_samples(spark, sample_dir):
    def get_held_out(query, label_table):
        return (
            query(spark, sample_dir)
            .filter("held_out")
            .join(queries.read(spark, sample_dir, label_table), "doc_id")
            .collect()
        )

    toxicity = get_held_out(queries.toxicity_scores, "labels")
    languages = get_held_out(queries.languages, "documents")
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in toxicity + languages
    )
    assert (
        sum(row.predicted == row.toxic for row in toxicity) >= 0.95 * len(toxicity) > 50
    )
    assert (
        sum(row.lang_pred == row.lang for row in languages)
        >= 0.95 * len(languages)
        > 150
    )
    lm_scores = get_held_out(queries.language_model_scores, "documents")
    assert (
        sum(row.score > row.base_score for row in lm_scores)
        >= 0.9 * len(lm_scores)
        > 100
    )


def test_secret_spans_returns_spans_and_sha256(spark, tmp_path):
    # The token is fake.
    data_dir = save(
        spark, tmp_path, [(1, "é token=9f3a61c07be24d58a1c6e0b7", None, None, None)]
    )
    digest = hashlib.sha256(b"assign:2:32,hex:8:32").hexdigest()
    assert queries.secret_spans(spark, data_dir).first() == (
        1,
        1,
        0,
        1,
        digest,
        "assign:2:32,hex:8:32,strong:8:32",
    )


def test_assignment_span_covers_full_match(spark, tmp_path):
    # Fake credentials. The hex match ends inside the following key name, and the last value is too short.
    text = f"😀 {'0' * 23}api_KEY' : 'abcdef' secret=AKIA{'X' * 16} token=abcde"
    actual = queries.secret_spans(
        spark, save(spark, tmp_path, [(1, text, None, None, None)])
    ).first()
    base_spans = ["hex:2:26", "assign:25:43", "assign:45:72", "access:52:72"]
    assert actual[1:5] == (
        2,
        1,
        1,
        hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
    )
    assert [
        span for span in actual.spans.split(",") if span in base_spans
    ] == base_spans


def test_repeated_passages_reports_removed_bytes_and_original_size(spark, tmp_path):
    long = make_text("passage", 60)
    short = " ".join(f"w{n}" for n in range(60))
    texts = [
        f"a{long}b",
        f"c{long}d",
        f"e{short}f",
        f"g{short}h",
        make_text("clean", 90),
    ]
    data_dir = save(
        spark,
        tmp_path,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    actual = queries.repeated_passages(spark, data_dir).orderBy("doc_id").collect()
    assert len(short) < 400 <= len(long.encode())
    assert [row.n_bytes for row in actual] == [len(text.encode()) for text in texts]
    assert [(row.n_removed, row.n_spans) for row in actual] == [
        (len(long.encode()), 1)
    ] * 2 + [(0, 0)] * 3
    assert actual[0].kept_sha256 == hashlib.sha256(b"ab").hexdigest()
