import hashlib
import random
import struct
import tracemalloc
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.llm import bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import get_executed_plan, read_table, collect_sorted_tuples

SINGLE_BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@cache
def encoders():
    vocabulary = bpe.Vocabulary.load()
    return bpe.Encoder(vocabulary), make_tiktoken_encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("ae n'stl1.\n\t\x1c\x85 é東")
)
def test_encoding_matches_tiktoken(text):
    encoder, reference_encoder = encoders()
    assert encoder(text.encode()).tolist() == reference_encoder(text)


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    rng.shuffle(tokens)
    vocabulary = bpe.Vocabulary(
        SINGLE_BYTE_VOCABULARY
        | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    encoder = bpe.Encoder(vocabulary)
    reference_encoder = make_tiktoken_encoder(vocabulary)
    for length in range(60):
        text = "".join(rng.choices("ab", k=length))
        assert encoder(text.encode()).tolist() == reference_encoder(text)


def test_pair_checks_scale_linearly_with_word_length():
    ranks = {
        token.decode("latin-1"): rank
        for token, rank in bpe.Vocabulary.load().ranks.items()
    }
    is_compatible = bpe.make_compatibility_check(ranks)

    class CompatibilitySpy(list):
        def __getitem__(self, pair):
            self.append(pair)
            return is_compatible(pair)

    def count_pair_checks(length):
        bpe.make_backtracking_encoder(ranks, spy := CompatibilitySpy())(
            "".join(random.Random(0).choices("aeinorst", k=length))
        )
        return len(spy)

    assert count_pair_checks(80_000) < 4.5 * count_pair_checks(20_000)


def test_memory_stays_bounded_for_long_words(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 1000)
    encoder = bpe.Encoder(bpe.Vocabulary(SINGLE_BYTE_VOCABULARY))
    tracemalloc.start()
    try:
        assert all(len(encoder(b"a" * length)) == length for length in range(500, 800))
        assert tracemalloc.get_traced_memory()[1] < 300_000
    finally:
        tracemalloc.stop()


def test_edge_case_rows_round_trip_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 20_000,
        "long text " * 100_000,
        "twice",
        "twice",
    ]
    docs = make_corpus_df(spark, [(None, text) for text in texts]).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(1)}
    )
    vocabulary = bpe.Vocabulary.load()
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns and "Exchange" not in get_executed_plan(
        result
    )
    expected = [(encoders()[1](text or ""), (text or "").encode()) for text in texts]
    assert [(row.token_ids, row.decoded) for row in result.collect()] == expected


def test_unknown_ids_decode_to_null(spark):
    cases = [[104, 105], None, [104, None], [-1], [999], []]
    token_ids_df = spark.createDataFrame(zip(cases), "token_ids array<int>")
    decoded_df = bpe.decode(token_ids_df, bpe.Vocabulary(SINGLE_BYTE_VOCABULARY))
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_sample_data_digests_match_reference(spark, sample_dir):
    def compute_digests(doc):
        token_ids = encoders()[1](doc["text"])
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc["doc_id"],
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed, doc["text"].encode())
            ),
        )

    expected = sorted(map(compute_digests, read_table(sample_dir, "documents")))
    assert (
        sorted(collect_sorted_tuples(queries.token_round_trip(spark, sample_dir)))
        == expected
    )
