"""Test that word-level BPE encoding matches the tokenizers library run on full texts."""

import hashlib
import json
import os
import random

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    runs_without_python,
    with_conflicting_columns,
)
from tests.support import (
    row_multiset,
    create_df,
    get_physical_plan,
    create_session_with_conf,
)
from wardflow.llm import bpe, jobs, tables


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def reference_tokenize(vocabulary, rows):
    tokenizer = vocabulary.tokenizer()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("sizes", [{}, {"block_words": 300, "table_blocks": 2}])
def test_edge_case_texts_match_reference_tokenizer(spark, vocabulary, sizes):
    rng = random.Random(3)
    fragments = ["<|endoftext|>", "<|ENDOFTEXT|>", "'s", *"' \ńeΣ　7"]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(200)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_prose(1, 70_000),
                generate_prose(2, 40),
            ]
        )
    )
    rows += [rows[-1], (3, "another text under the same id"), (None, "no id")]

    session = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )
    docs = with_conflicting_columns(
        create_df(session, DOCS_SCHEMA, rows), "words", "block", "ids"
    )
    decoded = bpe.decode(bpe.encode(docs, vocabulary, **sizes), vocabulary).collect()
    actual = [(row.doc_id, tuple(row.ids), row.decoded) for row in decoded]
    assert row_multiset(actual) == row_multiset(
        list(reference_tokenize(vocabulary, rows))
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_no_tokens(spark, vocabulary, texts):
    decoded = bpe.decode(
        bpe.encode(create_docs_df(spark, texts), vocabulary), vocabulary
    )
    assert sorted(map(tuple, decoded.collect())) == [
        (n, [], "") for n in range(len(texts))
    ]


def test_decode_skips_unknown_ids(strained, vocabulary):
    rows = [(1, [-1, 49407, None, *[10**6] * 40, 320]), (1, None)]
    decoded = bpe.decode(
        create_df(strained, "doc_id long, ids array<int>", rows), vocabulary
    )
    assert sorted(row.decoded for row in decoded.collect()) == [
        "",
        "<|endoftext|> a</w>",
    ]


def test_decode_within_blocks_avoids_python_udfs_and_extra_shuffle(
    strained, vocabulary
):
    encoded = bpe.encode(create_docs_df(strained, ["a b", None]), vocabulary)
    decoded = bpe.decode(encoded, vocabulary, within="block")
    assert runs_without_python(decoded)
    assert get_physical_plan(decoded).count("hashpartitioning") == get_physical_plan(
        encoded
    ).count("hashpartitioning")
    assert sorted(decoded.collect()) == [(0, [320, 321], "a</w> b</w>"), (1, [], "")]


def test_encodes_ids_in_and_above_surrogate_range(spark, vocabulary):
    definition = json.loads(vocabulary.definition)
    ids = [0xD7DE, 0xD7DF, 0xDFFF, 0xF6DE, 0xF7DE, 250_000]
    definition["model"]["vocab"] |= {
        f"{letter}</w>": n for letter, n in zip("abcdef", ids)
    }
    large_vocabulary = bpe.Vocabulary(json.dumps(definition))
    assert (
        bpe.encode(create_docs_df(spark, ["a b c d e f"]), large_vocabulary).first().ids
        == ids
    )


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="ends of words"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_job_matches_reference_tokenizer(spark, small_tables, vocabulary):
    rows = (
        tables.read(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in reference_tokenize(vocabulary, rows)
    ]
    assert row_multiset(jobs.encode_and_decode(spark, small_tables)) == row_multiset(
        expected
    )
