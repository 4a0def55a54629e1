"""Flat token files: written, scanned in small blocks, and compared with a plain split."""

from __future__ import annotations

import random

import numpy as np
import pytest

from semlake.llm.token_files import document_token_counts, write_token_files
from semlake.session import session_conf

SEPARATOR = 50_256


@pytest.mark.parametrize("width", [2, 4])
def test_written_documents_are_found_again(spark, scratch_dir, width):
    rng = random.Random(width)
    # 0xC450 is the separator; 0x50C4 next to itself holds the same bytes across two tokens.
    docs = [[rng.choice([1, 0x50C4, 0xC4, 0x50, 13, 10]) for _ in range(rng.choice([0, 1, 5, 400]))] for _ in range(500)]
    rows = [(np.array(d, f"<u{width}").tobytes(),) for d in docs] + [(None,)]
    write_token_files(spark.createDataFrame(rows, "ids binary").coalesce(1), f"{scratch_dir}/tokens", SEPARATOR, width)
    found = sorted(document_token_counts(spark, f"{scratch_dir}/tokens", SEPARATOR, width).collect())
    assert [r["position"] for r in found] == list(range(500))
    assert [r["n_tokens"] for r in found] == [len(d) for d in docs]
    assert [r["first_token"] for r in found] == [sum(map(len, docs[:i])) + i for i in range(500)]


def test_documents_across_blocks_and_without_an_end(spark, scratch_dir):
    ids = np.ones(3_500_000, "<u2")
    ids[[0, 5, 2_500_000]] = SEPARATOR
    (path := f"{scratch_dir}/one.bin", open(path, "wb").write(ids.tobytes()), open(f"{scratch_dir}/empty.bin", "wb").close())
    found = sorted(document_token_counts(spark, scratch_dir, SEPARATOR).collect())
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0), (1, 1, 4), (2, 6, 2_499_994), (3, 2_500_001, 999_999)]


@pytest.mark.parametrize(("width", "separator"), [(2, SEPARATOR), (2, 0), (2, 0x0101), (2, 0xBBEF), (4, 0), (4, 0x50), (4, SEPARATOR), (1, 80)])
def test_one_file_is_read_by_several_tasks(spark, scratch_dir, width, separator):
    """Splits of a few bytes cut through tokens and separators; some files begin with a byte order mark."""
    rng = random.Random(separator)
    expected = set()
    for file in range(4):
        ids = [rng.choice([separator, separator, 0, 1, 0x50, 80, 0x7F, 0xC4]) for _ in range(rng.randint(1, 120))]
        content = np.array(ids, f"<u{width}").tobytes()
        if file % 2:
            content = b"\xef\xbb\xbf\0"[:4 if width > 1 else 3] + content
        with open(f"{scratch_dir}/{file}.bin", "wb") as out:
            out.write(content)
        start = number = 0
        tokens = np.frombuffer(content, f"<u{width}").tolist()
        for place, token in enumerate([*tokens, separator]):
            if token == separator and (place < len(tokens) or start < place):
                expected.add((f"{file}.bin", number, start, place - start))
                start, number = place + 1, number + 1
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "13", "spark.sql.files.openCostInBytes": "0",
                              "spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        found = document_token_counts(spark, scratch_dir, separator, width)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_half_a_token_is_an_error(spark, scratch_dir):
    with open(f"{scratch_dir}/odd.bin", "wb") as out:
        out.write(b"abc")
    with pytest.raises(Exception, match="within a token"):
        document_token_counts(spark, scratch_dir, SEPARATOR)
