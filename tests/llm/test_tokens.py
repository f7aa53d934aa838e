import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantroom.llm import bpe
from plantroom.llm.token_files import TokenShard, read_token_files, write_token_files
from plantroom.llm.vocabulary import WordEncoder, load_tokenizer_json
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aS.,' \n\x0b\x1c\x85 ́İΣ1😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "क़",
]


def rows():
    random_rows = [
        (doc_id, "".join(np.random.default_rng(doc_id).choice(TEXT_FRAGMENTS, 30)))
        for doc_id in range(200)
    ]
    return [
        *random_rows,
        *((doc_id, f"{generate_text(doc_id, 40)}.") for doc_id in range(200, 400)),
        (400, "x" * 9000),
        *make_edge_case_rows(),
    ]


def reference_token_ids(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(load_tokenizer_json(), memory_bytes=500)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    library, forgetful_encoder, texts
):
    actual = forgetful_encoder.encode_texts(pa.array(texts, pa.string())).to_pylist()
    assert list(map(tuple, actual)) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError):
        load_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


@pytest.mark.parametrize(("block_bytes", "waves"), [(1, 2), (64 << 20, 1)])
def test_encode_and_decode_match_reference_tokenizer(
    spark, library, block_bytes, waves
):
    docs_df = with_conflicting_columns(make_df(spark, rows()))
    encoded_df = bpe.encode(
        docs_df,
        keep=("doc_id", "row", "a.b", "ids"),
        block_bytes=block_bytes,
        waves=waves,
    )
    actual = bpe.decode(encoded_df.withColumn("id", encoded_df.ids)).collect()
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows()]
    assert to_multiset(
        (*row[:3], tuple(row.id), row.decoded) for row in actual
    ) == to_multiset(
        (doc_id, "mine", "mine", ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_tokenize_distinct_words_returns_one_row_per_word(spark, library):
    actual = bpe.tokenize_distinct_words(
        make_df(spark, [("the",)] * 300 + [("Theory",)], word=pa.string())
    ).collect()
    assert sorted((word, tuple(ids)) for word, ids in actual) == [
        (word, reference_token_ids(library, word)) for word in ("Theory", "the")
    ]


def test_decode_skips_unknown_ids_and_avoids_shuffle(spark):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array()), (array(0, NULL, 99999, -1, 1)), (array(99999)) AS t(ids)"
    )
    decoded_df = bpe.decode(encoded_df)
    assert [row.decoded for row in decoded_df.collect()] == ["", "", '! "', ""]
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded_df
    ) and "hashpartitioning" not in get_executed_plan(decoded_df)


def test_token_files_contain_all_documents_in_id_order(spark, library, tmp_path):
    output_dir = str(tmp_path / "a corpus")
    docs_df = with_conflicting_columns(make_df(spark, rows()))
    manifest = (
        write_token_files(docs_df, output_dir, 1, shard_tokens=6000)
        .sort("start")
        .collect()
    )
    Path(output_dir, "shards", "left-by-a-lost-executor.ids").write_bytes(b"\1\2")
    actual = read_token_files(spark, output_dir).sort("start").collect()
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        (doc_id, (*reference_token_ids(library, text), 1)) for doc_id, text in rows()
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows() if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    memmaps = [
        np.memmap(Path(output_dir, "shards", f"{shard.name}.ids"), "<u2", "r")
        for shard in manifest
    ]
    assert len(memmaps) > 3 and np.concatenate(memmaps).tolist() == [
        token for row in actual for token in row.ids
    ]
    assert (
        TokenShard(f"{output_dir}/shards/{manifest[0].name}").ids(5, 6).tolist()
        == actual[5].ids
    )
    packed_rows = (
        read_token_files(spark, output_dir, packed=True).sort("start").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows] == [
        row.ids for row in actual
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, []), output_dir, 1)


def test_eos_id_above_uint16_widens_token_dtype(spark, library, tmp_path):
    write_token_files(make_df(spark, [(None, "one")]), f"{tmp_path}/wide", 70_000)
    assert read_token_files(spark, f"{tmp_path}/wide").first().ids == [
        *reference_token_ids(library, "one"),
        70_000,
    ]


def test_handles_empty_input_and_null_text(spark, tmp_path):
    assert not bpe.decode(bpe.encode(make_df(spark, []))).collect()
    assert bpe.encode(make_df(spark, [(1, None)])).first().ids == []
    assert not write_token_files(make_df(spark, []), f"{tmp_path}/empty", 1).collect()
    assert not read_token_files(spark, f"{tmp_path}/empty").collect()
