from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from periodgrid.llm.byte_bpe import Vocabulary, decode
from periodgrid.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path
from periodgrid.storage import stage
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id != 100)) for doc_id in range(101)]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    # Synthetic documents: clean texts with a footer, then low-quality texts, duplicates and edge cases.
    footer = generate_text(1000, 25)
    long_text = generate_text(1001, 30_000)
    texts = [f"{generate_text(seed, 100)}\n{footer}" for seed in range(100)]
    texts += [
        generate_text(100, 60).replace(" ", "$$$ "),
        "spam " * 50,
        None,
        "",
        footer,
        generate_text(0, 100),
        generate_text(1, 100) + " more",
        long_text,
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[2], (None, generate_text(200, 100), None, None, None)]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs.append(
            stage(
                transform(
                    spark, stage_outputs[-1] if stage_outputs else docs_df, folder
                ),
                name,
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])

    filtered, cleaned, deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars")
        for df in stage_outputs[:-1]
    )
    assert Counter(row[0] for row in filtered) == Counter(
        [*range(100), 2, 104, 105, 106, 107, None]
    )
    assert Counter(row[0] for row in cleaned) == Counter(
        [*range(100), 2, 105, 106, 107, None]
    )
    assert all(
        footer not in text and n_chars == len(text) for _, text, n_chars in cleaned
    )
    assert [row[0] for row in deduped] == [*range(100), 107, None]
    assert set(mixed) <= set(deduped) and set(Counter(mixed).values()) == {1, 2}
    decoded_text = (
        decode(
            col("token_ids"), Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))
        )
        .cast("string")
        .alias("text")
    )
    assert collect_sorted_rows(stage_outputs[-1].select("doc_id", decoded_text)) == [
        row[:2] for row in mixed
    ]


def test_heavily_duplicated_text_is_deduplicated_to_one_intact_document(spark, folder):
    # Synthetic documents, all with a footer. Every third document has the same three-line body.
    footer = generate_text(1000, 10)
    duplicate_body = "\n".join(generate_text(seed, 80) for seed in (1001, 1002, 1003))
    bodies = [
        generate_text(seed, 100) if seed % 3 else duplicate_body for seed in range(90)
    ]
    texts = [f"{body}\n{footer}" for body in bodies]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    for name, transform in corpus_pipeline.STAGES[:3]:
        docs_df = stage(transform(spark, docs_df, folder), name)
    unique_docs = [
        (doc_id, body) for doc_id, body in enumerate(bodies) if body != duplicate_body
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [
        (0, duplicate_body),
        *unique_docs,
    ]


def test_drops_lines_in_over_one_percent_and_at_least_five_documents_per_source(
    spark, folder
):
    # Synthetic sources: (document count, documents containing the notice, whether the notice is boilerplate).
    sources = {"over": (400, 5, True), "at": (500, 5, False), "few": (100, 4, False)}
    rows, expected = [], []
    for source, (n_docs, n_notices, is_boilerplate) in sources.items():
        for i in range(n_docs):
            body = f"story {i}"
            text = f"{body}\nnotice" if i < n_notices else body
            expected.append((len(rows), body if is_boilerplate else text))
            rows.append((len(rows), text, "en", source, len(text)))
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, make_df(spark, DOCS_SCHEMA, rows), folder
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_empty_corpus_returns_expected_columns_and_no_rows(spark, folder):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result_df.count() == 0
    )
