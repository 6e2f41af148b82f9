import io
import shutil
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from flowwarden.llm.token_files import read_token_files, write_token_files
from tests.builders import table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

ROWS = [(doc_id, prose(doc_id, 40)) for doc_id in range(0, 600, 3)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_files(documents(spark, ROWS), str(store_dir), 2, file_bytes=2_000)
    return store_dir


def reference_token_records(rows: list[tuple]) -> list[tuple]:
    token_ids = [[*reference_token_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    records = zip(rows, offsets, token_ids, strict=False)
    return [
        (row[0], offset, len(ids), token_ids_to_bytes(ids))
        for row, offset, ids in records
    ]


def test_documents_round_trip_in_id_order_across_many_files(spark, store):
    assert len(list(store.glob("files/*.zst"))) > 20
    assert_same_rows(read_token_files(spark, str(store)), reference_token_records(ROWS))


def test_standard_zstd_reader_returns_raw_token_ids(store):
    content = b"".join(path.read_bytes() for path in sorted(store.glob("files/*.zst")))
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    expected = [id_ for _, text in ROWS for id_ in (*reference_token_ids(text), 2)]
    assert np.frombuffer(reader.read(), "<u2").tolist() == expected
    assert content.endswith(bytes.fromhex("80 b1ea928f"))


def test_corruption_raises_only_when_affected_frame_is_read(spark, store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "store")
    first_file = min(store_copy.glob("files/*.zst"))
    shutil.copy(first_file, store_copy / "files" / "tokens-left-by-a-lost-attempt.zst")
    content = bytearray(first_file.read_bytes())
    content[100] ^= 1
    first_file.write_bytes(content)
    doc_ids_df = table(spark, [(3,), (3,), (597,), (4,), (None,)], "doc_id bigint")
    expected = [row for row in reference_token_records(ROWS) if row[0] in (3, 597)]
    assert_same_rows(read_token_files(spark, str(store_copy), doc_ids_df), expected)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(store_copy)).collect()
    first_file.write_bytes(content[:-1])
    with pytest.raises(PythonException, match="seek table"):
        read_token_files(spark, str(store_copy), doc_ids_df).collect()


def test_write_raises_if_store_exists(spark, store):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(store), 2)


def test_handles_edge_case_rows_clashing_columns_and_ids_above_16_bits(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()), "tie")
    write_token_files(docs_df, str(tmp_path), 70_000)
    actual = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    expected = [
        (doc_id, token_ids_to_bytes([*reference_token_ids(text), 70_000]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows([(row[0], row[3]) for row in actual], expected)
    assert [row[1] for row in actual[1:]] == list(
        accumulate(row[2] for row in actual[:-1])
    )
    assert [row[0] for row in actual] == [
        *sorted(row[0] for row in actual[:-2]),
        None,
        None,
    ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
