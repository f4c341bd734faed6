import operator
import random
from collections import Counter
from functools import partial
from itertools import accumulate

import pytest
import sentencepiece

from periodgrid.llm import transducer as transducer_module
from periodgrid.llm.queries import (
    PIECE_MODEL_FILE,
    token_counts,
    resolve_tokenizer_path,
)
from periodgrid.llm.token_counts import (
    compose,
    count_tokens,
    prefix_scan,
    build_state_map,
)
from periodgrid.llm.transducer import PieceModel, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    return lambda text: len(tokenizer.encode(text or ""))


def generate_adversarial_texts(model, count):
    """Yield concatenations of vocabulary pieces and long single-character runs to trigger long-range merges."""
    rng = random.Random(1)
    for _ in range(count):
        parts = [
            (
                rng.choice(model.pieces)
                if rng.random() < 0.8
                else rng.choice(" -=a\n😀.") * rng.randint(1, 40)
            )
            for _ in range(5)
        ]
        yield "".join(parts).replace("▁", rng.choice(["", " ", "▁"]))


def test_transducer_counts_match_sentencepiece_across_rebuilds(
    model, library_count, monkeypatch
):
    monkeypatch.setattr(transducer_module, "MAX_TRANSITIONS", 10_000)
    texts = list(generate_adversarial_texts(model, 2000))
    assert list(map(Transducer(model).count, texts)) == list(map(library_count, texts))


@pytest.mark.parametrize("size", [1, 3, 7])
def test_composed_state_maps_match_sentencepiece_on_every_prefix(
    model, library_count, size
):
    transducer = Transducer(model)
    for text in generate_adversarial_texts(model, 150):
        chunk_starts = range(0, len(text), size)
        state_maps = [
            build_state_map(transducer, text[start : start + size], start == 0)
            for start in chunk_starts
        ]
        prefix_maps = prefix_scan(state_maps, partial(compose, transducer))
        counts = [
            prefix.emitted + transducer.restore(prefix.exit).pending
            for prefix in prefix_maps
        ]
        assert counts == [library_count(text[: start + size]) for start in chunk_starts]


def test_prefix_scan_preserves_operand_order():
    for length in range(20):
        letters = list("abcdefghijklmnopqrst"[:length])
        assert prefix_scan(letters, operator.add) == list(accumulate(letters))


def test_counts_tokens_in_edge_case_rows_and_long_texts(spark, model, library_count):
    long_text = generate_text(1, 300) * 100
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 5001, "😀" * 100, long_text]),
        (None, long_text),
        (None, long_text),
        (4, "a"),
        (4, "b" * 100),
    ]
    docs_df = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    result_rows = count_tokens(docs_df, model, chunk_size=64).collect()
    assert Counter(row[:3] for row in result_rows) == Counter(
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    )
    assert all(row.tokens_by_chunk[-1] == row.n_tokens for row in result_rows)


def test_counts_tokens_in_large_chunks_of_alternating_ascii_and_multibyte_characters(
    spark, model, library_count
):
    text = "a😀" * 150_000
    counts_df = count_tokens(make_documents(spark, [text]), model, chunk_size=200_000)
    assert collect_sorted_rows(counts_df, "tokens_by_chunk") == [
        ([library_count(text[:200_000]), library_count(text)],)
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(make_documents(spark, []), model).count() == 0


def test_sample_corpus_counts_match_sentencepiece(spark, library_count):
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), library_count(doc["text"]))
        for doc in read_sample_rows("documents", "sf0.01")
    ]
    assert collect_sorted_rows(token_counts(spark, data_folder("sf0.01"))) == sorted(
        (*row, row[2] > 4096) for row in expected_counts
    )
