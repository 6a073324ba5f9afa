import numpy as np
import pytest

from riskloom.llm.token_counts import document_lengths

END_TOKEN_ID = 256


def write_tokens(path, lengths, dtype="<u2", terminated=True) -> list[tuple]:
    """Write a token file and return the expected row for each document.

    The separator's byte pattern deliberately also occurs across token boundaries.
    """
    ids = [token for length in lengths for token in (*[1] * length, END_TOKEN_ID)]
    path.parent.mkdir(parents=True, exist_ok=True)
    np.array(ids if terminated else ids[:-1], dtype).tofile(path)
    starts = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    return [
        (f"file:{path}", n, starts[n], length, terminated or n < len(lengths) - 1)
        for n, length in enumerate(lengths)
    ]


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 2**22)])
def test_computes_document_lengths_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    dtype = f"<u{token_bytes}"
    expected = [
        *write_tokens(tmp_path / "a.bin", [0, 6, 0, 0, 7, 500, 1, 6, 6], dtype),
        *write_tokens(tmp_path / "b 100%.bin", [3, 40], dtype, terminated=False),
        *write_tokens(tmp_path / "deeper" / "c.bin", [14], dtype, terminated=False),
        *write_tokens(tmp_path / "empty.bin", [], dtype),
    ]
    lengths_df = document_lengths(
        spark, str(tmp_path), END_TOKEN_ID, token_bytes, block_tokens
    )
    assert sorted(map(tuple, lengths_df.collect())) == expected


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), END_TOKEN_ID).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    # Deliberately corrupt file: the last token is truncated.
    (tmp_path / "torn.bin").write_bytes(b"\1\0\1")
    with pytest.raises(Exception, match="torn.bin ends inside a token"):
        document_lengths(spark, str(tmp_path), END_TOKEN_ID)
