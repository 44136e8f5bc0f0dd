"""Tests for jobs that are thin wrappers around an operator. All texts and chats are synthetic."""

from tests.llm.support import write_corpus
from wardflow.llm import jobs


def test_format_chats(spark, tmp_path):
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    data_dir = write_corpus(spark, tmp_path, conversations=turns)
    [row] = jobs.format_chats(spark, data_dir, train_turn_end=True).collect()
    assert row.is_valid and [text for text, loss in row.segments if loss] == [
        "Hello",
        "</turn>",
    ]


def test_fingerprint_documents(spark, tmp_path):
    texts = enumerate(["a b c d e f", "A  b c d e f", None])
    data_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in texts]
    )
    original, reformatted, null_text = sorted(
        jobs.fingerprint_documents(spark, data_dir).collect()
    )
    assert original[1:] == reformatted[1:] and original.distinct_shingles == 2
    assert null_text[1:] == ("", 0)
