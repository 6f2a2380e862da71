import base64
import hashlib
import random

import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import col

from tablevet.llm import queries
from tablevet.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    build_sentencepiece_model,
    pre_tokenize,
)
from tests.llm.corpora import (
    sort_rows,
    create_corpus_df,
    make_edge_case_rows,
    read_table_rows,
    make_tokenizer_edge_cases,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    if isinstance(ranks, str):
        lines = map(
            bytes.split, queries.get_tokenizer_path(ranks).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_round_trips(docs_df, tokenizer, reference_encoder):
    encoded_df = docs_df.select("text", tokenizer.encode(docs_df.text).alias("ids"))
    for text, ids, decoded in encoded_df.select(
        "*", tokenizer.decode(encoded_df.ids)
    ).collect():
        assert ids == reference_encoder(text or ""), text
        assert decoded == (text or "").encode()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    docs_df = create_corpus_df(
        spark,
        [*enumerate(make_tokenizer_edge_cases()), *make_edge_case_rows()],
        clashing=True,
    )
    tokenizer = ByteBpe.from_rank_file(queries.get_tokenizer_path(name))
    assert_round_trips(docs_df, tokenizer, make_reference_encoder(name))


def test_handles_custom_pattern_tied_merges_and_unreachable_token(spark):
    ranks = BYTE_RANKS | {
        b"aa": 300,
        b"ab": 299,
        b"aab": 310,
        b"b ": 320,
        b"cab c": 400,
        b"cbc": 500,
    }
    rng, pattern = random.Random(0), r"([^,]+|,)"
    texts = [
        "cbc,cab c,aaaaa",
        *("".join(rng.choices("aabc ,", k=30)) for _ in range(100)),
    ]
    docs_df = create_corpus_df(spark, enumerate(texts))
    assert_round_trips(
        docs_df, ByteBpe(ranks, pattern), make_reference_encoder(ranks, pattern)
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    (matches,) = pre_tokenize([all_chars], kind)
    assert not set(matches) ^ set(
        bytes(make_reference_encoder(BYTE_RANKS, kind)(all_chars)).decode()
    )


def test_recent_unicode_letters_and_digits_match_tiktoken(spark):
    name = "byte_bpe_50k.tiktoken"
    texts = [
        f"a{char}'s 1{char}'ll {char}." for char in "\u088f\ua7ce\U00011de0\U000323b0"
    ]
    tokenizer = ByteBpe.from_rank_file(queries.get_tokenizer_path(name))
    assert_round_trips(
        create_corpus_df(spark, enumerate(texts)),
        tokenizer,
        make_reference_encoder(name),
    )


def test_sentencepiece_model_scores_pieces_by_negative_rank():
    model = build_sentencepiece_model(BYTE_RANKS | {b" a": 256})
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert (processor.id_to_piece(256), processor.get_score(256)) == ("Ġš", -256)
    assert processor.encode("šĠš") == [ord("a"), 256]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([104, None, 999, -1, 105],)], "ids array<int>"
    )
    decoded = ids_df.select(ByteBpe(BYTE_RANKS).decode(ids_df.ids)).collect()
    assert [row[0] for row in decoded] == [b"", b"", b"hi"]
    assert (
        create_corpus_df(spark, [])
        .select(ByteBpe(BYTE_RANKS).round_trip(col("text")))
        .collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, data_dir):
    encode = make_reference_encoder("byte_bpe_50k.tiktoken")

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(encode(text)),
            hash_text(" ".join(map(str, encode(text)))),
            hash_text(text),
        )
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(queries.token_round_trips(spark, data_dir).collect()) == sort_rows(
        expected
    )
