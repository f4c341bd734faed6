import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import col

from periodgrid.llm import byte_bpe
from periodgrid.llm.byte_bpe import Vocabulary, decode, encode, merge_by_heap
from periodgrid.llm.queries import (
    BYTE_RANKS_FILE,
    token_digests,
    resolve_tokenizer_path,
)
from periodgrid.llm.word_split import WordSplitter, too_new_for_tiktoken
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_plan_string,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, collect_sorted_rows, session_settings

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "DICTIONARY_BYTES", 20_000)
    rng = random.Random(1)
    tokens = list(vocabulary.ranks)
    random_texts = [
        b"".join(rng.choices(tokens, k=12)).decode(errors="ignore") for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(text.replace(" ", "") for text in random_texts),
        "a" * 256,
        "a" * 100_001,
        generate_text(1, 500) * 200,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a"), (4, "another")]
    encoded_df = encode(
        with_conflicting_columns(make_df(spark, "doc_id long, text string", rows)),
        vocabulary,
    )
    actual = encoded_df.select(
        "doc_id", "token_ids", decode(col("token_ids"), vocabulary)
    ).collect()
    reference_encoder = make_reference_encoder(vocabulary)
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(reference_encoder(text)), (text or "").encode())
        for doc_id, text in rows
    )
    assert len(get_plan_string(encoded_df)) <= byte_bpe.PLAN_TEXT_LENGTH
    with session_settings(spark, {byte_bpe.PLAN_TEXT_SETTING: 1 << 30}):
        assert "Exchange" not in get_plan_string(encoded_df)


def test_merge_order_matches_tiktoken_with_ties_and_shuffled_ranks(spark):
    rng = random.Random(2)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    shuffled_vocab = Vocabulary(
        {
            token: rank
            for rank, token in enumerate(
                SINGLE_BYTES + rng.sample(merged_tokens, len(merged_tokens))
            )
        }
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(400)]
    expected = list(map(make_reference_encoder(shuffled_vocab), texts))
    assert collect_sorted_rows(
        encode(make_documents(spark, texts), shuffled_vocab), "doc_id", "token_ids"
    ) == list(enumerate(expected))
    for word, ids in zip(map(str.encode, texts), expected):
        assert (
            word in shuffled_vocab.ranks
            or merge_by_heap(word, shuffled_vocab.ranks) == ids
        )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched_bytes = make_reference_encoder(
        Vocabulary(dict(zip(SINGLE_BYTES, range(256))), pattern)
    )(text)
    assert (
        set(WordSplitter(pattern, too_new_for_tiktoken())(text))
        ^ set(bytes(matched_bytes).decode())
        == set()
    )


def test_recent_unicode_letters_and_digits_match_tiktoken(spark, vocabulary):
    texts = [
        f"it{char}'s {char}'ll 1{char}... 😀{char}."
        for char in "\u088f\ua7ce\U00011de0\U000323b0\U00010d50"
    ]
    actual = collect_sorted_rows(
        encode(make_documents(spark, texts), vocabulary), "doc_id", "token_ids"
    )
    assert actual == list(enumerate(map(make_reference_encoder(vocabulary), texts)))


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    vocabulary = Vocabulary(dict(zip(SINGLE_BYTES, range(256))))
    ids_df = make_df(
        spark, "ids array<int>", [([255, 0, None, -1, 999, 195],), ([],), (None,)]
    )
    assert collect_sorted_rows(
        ids_df.select(decode(col("ids"), vocabulary).alias("bytes"))
    ) == [(b"",), (b"\xff\x00\xc3",), (None,)]
    assert encode(make_documents(spark, []), vocabulary).count() == 0


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, vocabulary):
    reference_encoder = make_reference_encoder(vocabulary)
    expected = []
    for doc in read_sample_rows("documents"):
        ids = reference_encoder(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(token_digests(spark, data_folder("sf0.001"))) == sorted(
        expected
    )
