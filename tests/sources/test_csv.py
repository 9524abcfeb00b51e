"""Test CSV file I/O and line parsing with exact round trips and against Python's csv module."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowsmith.errors import DataError
from rowsmith.sources.csv_cells import read_cells
from rowsmith.sources.csv_files import read_csv, save_csv, write_csv
from rowsmith.sources.csv_lines import parse_lines
from rowsmith.sources.csv_types import scan_csv, cast_columns
from rowsmith.sources.packed_files import unpack_files
from rowsmith.sources.tables import read_input
from tests.support import rows, session_settings

SPECIAL_CHAR_TEXT = st.text(st.sampled_from("ab ,\"\\\n\r\t#'é🚀"), max_size=6)
TEXT_PAIR_LISTS = st.lists(
    st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=150, max_size=200
)


@given(TEXT_PAIR_LISTS)
def test_round_trip_preserves_special_characters_and_nulls(
    table, tmp_path_factory, pairs
):
    df = table("a string, b string", [*pairs, (None, ""), ("NA", None), (None, None)])
    assert rows(save_csv(df, str(tmp_path_factory.mktemp("csv") / "out"))) == rows(df)


def test_output_is_readable_by_python_csv_module(table, output):
    values = ("007", ' a,"b"\\\nc ', 0.1 + 0.2, True, None)
    write_csv(
        table("id string, t string, v double, f boolean, n int", [values]), output
    )
    (part_file,) = Path(output).glob("*.csv")
    with part_file.open(newline="") as lines:
        header, fields = csv.reader(lines)
    assert header == ["id", "t", "v", "f", "n"]
    assert fields == [*values[:2], "0.30000000000000004", "true", ""]


def test_write_overwrites_existing_output(spark, output):
    write_csv(spark.range(50), output)
    assert rows(save_csv(spark.range(2), output)) == [(0,), (1,)]
    assert rows(save_csv(spark.range(0), output)) == []


def test_read_fails_when_header_does_not_match_schema(spark, table, output):
    write_csv(table("a int, b int", [(1, 2)]), output)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, output, "b int, a int").collect()


def test_scan_infers_schema_and_parses_null_markers(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(
        b"Group_ID,IsVIP,Count,Unit Price,Note,Blank\r\n"
        b'0001,True,0,NA,"x, y",\r\n0002,N/A,None,1.5e1,12,null\r\n0003,false,-4,2,nan,\r\n'
    )
    df = scan_csv(spark, str(path))
    assert dict(df.dtypes) == {
        **{"group_id": "string", "is_vip": "boolean", "count": "bigint"},
        **{"unit_price": "double", "note": "string", "blank": "string"},
    }
    assert rows(df) == [
        ("0001", True, 0, None, "x, y", None),
        ("0002", None, None, 15.0, "12", None),
        ("0003", False, -4, 2.0, None, None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_file_with_multiline_records_is_split_across_tasks(spark, tmp_path, quoting):
    rng = random.Random(3)
    path = tmp_path / "large.csv"
    notes = [
        "".join(rng.choices('ab ,""\\\n\n\ré', k=rng.randint(1, 9)))
        for _ in range(2000)
    ]
    records = [
        (notes[n], n, "\n" * 5000 if n == 777 else notes[-n]) for n in range(1000)
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting).writerows(
            [("first\nnote", "id", "last"), *records]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = scan_csv(spark, str(path))
    assert df.columns == ["first_note", "id", "last"]
    assert rows(df) == sorted(records)
    # Each task that reads an input split writes its own file, so this checks read parallelism.
    assert len(df.inputFiles()) > 10


def test_unions_files_by_header_and_rejects_malformed_records(spark, tmp_path):
    # The malformed records are synthetic test data.
    (tmp_path / "a.csv").write_bytes(b'\nx,y\n1,O"Neil\n\n2\n3,4,\n"5"5,6\n \n')
    (tmp_path / "b.csv").write_bytes(b'"z",x\r\n"<NA>",7\r\n\r\n8,"open\r\nto the end')
    (tmp_path / "c.csv").write_bytes(b"w")
    result = read_cells(spark, str(tmp_path))
    assert result.cells.columns == ["x", "y", "z", "w"]
    assert rows(result.cells, "x", "y") == [
        (" ", None),
        ("1", 'O"Neil'),
        ("2", None),
        ("7", None),
    ]
    assert [(file[-5:], *rest) for file, *rest, _ in rows(result.rejected)] == [
        ("a.csv", 6, "too_many_fields"),
        ("a.csv", 7, "broken_quoting"),
        ("b.csv", 4, "broken_quoting"),
    ]
    with pytest.raises(DataError, match="broken_quoting in line 4 of .*b.csv"):
        scan_csv(spark, str(tmp_path / "b.csv"))


@pytest.mark.parametrize(
    ("kind", "text"),
    [("double", "12d"), ("double", "5f"), ("boolean", "yes"), ("int", "3000000000")],
)
def test_invalid_cast_returns_null_if_lenient_and_raises_otherwise(table, kind, text):
    df = table("v string", [(text,)])
    assert rows(cast_columns(df, {"v": kind}, lenient=True)) == [(None,)]
    with pytest.raises(Exception, match=f"v should be {kind} but holds: {text}"):
        cast_columns(df, {"v": kind}).collect()


def test_round_trip_is_lossless_without_null_markers(spark, table, output):
    df = table("a string, b string", [("NA", ""), ("None", None), (None, "x\r")])
    write_csv(df, output)
    assert rows(read_input(spark, output, {}, "string", missing=[])) == rows(df)


def test_unpack_preserves_file_content_and_order(table, output):
    contents = {-3: "a\r\n", 9: 'b,"\n🚀', 10: "c\n"}
    packed = [(n, "a/b*", text) for n, text in contents.items()] + [
        (0, "", "x"),
        (1, "", ""),
    ]
    folders = unpack_files(
        table("file_id long, folder string, content string", packed), output
    )
    assert {
        name: [
            file.read_bytes().decode() for file in sorted(Path(path).rglob("part-*"))
        ]
        for name, path in folders.items()
    } == {"a/b*": list(contents.values()), "": ["x"]}


def test_unpack_reads_input_once_regardless_of_trailing_characters(
    spark, table, output
):
    contents = [
        f"name\nx{suffix}" for suffix in ("\n", "e", "E", "0", "/", " ", "é", "🚀")
    ]
    packed = [(n, "all", text) for n, text in enumerate(contents)]
    files_df = table("file_id long, folder string, content string", packed)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    folders = unpack_files(files_df.mapInArrow(count_rows, files_df.schema), output)
    part_files = sorted(Path(folders["all"]).rglob("part-*"))
    assert [file.read_bytes().decode() for file in part_files] == contents
    assert rows_read.value == len(contents)
    assert unpack_files(files_df.limit(0), f"{output}-none") == {}


def test_int_columns_accept_whole_decimals_and_reject_fractions(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("flag\n1.0\n0\n")
    (tmp_path / "broken.csv").write_text("flag\n0.5\n")
    assert rows(scan_csv(spark, str(tmp_path / "whole.csv"), {"flag": "int"})) == [
        (0,),
        (1,),
    ]
    with pytest.raises(Exception, match="flag should be int but holds: 0.5"):
        scan_csv(spark, str(tmp_path / "broken.csv"), {"flag": "int"}).collect()


def test_read_input_supports_csv_and_parquet(spark, table, output):
    df = table("id string, v double", [("01", 1.5), ("02", float("nan"))])
    write_csv(df, f"{output}/as_text")
    df.write.parquet(f"{output}/as_table")
    for name in ("as_text", "as_table"):
        loaded_df = read_input(
            spark, f"{output}/{name}", {"id": "string", "v": "double"}
        )
        assert rows(loaded_df) == [("01", 1.5), ("02", None)]


@given(TEXT_PAIR_LISTS, st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
def test_parse_lines_round_trips_fields(table, pairs, quoting):
    lines = []
    for row_id, (first, last) in enumerate(pairs):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow([first, row_id, last])
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    dtypes = {"a": "string", "id": "bigint", "b": "string"}
    parsed_df = parse_lines(table("line string", lines), "line", dtypes, key="id")
    expected = [(row_id, a or None, b or None) for row_id, (a, b) in enumerate(pairs)]
    assert rows(parsed_df, "id", "a", "b") == expected


def test_parse_lines_assigns_first_matching_status(table):
    # The invalid lines are synthetic test data.
    cases = {
        '007," TRUE ", 1e1 ': ("ok", "007", True, 10.0),
        'O"Neil,"NA",None': ("ok", 'O"Neil', None, None),
        "1,true": ("malformed", None, None, None),
        "1,true,1,": ("malformed", None, None, None),
        '1,true,"1': ("malformed", None, None, None),
        '"1"x,true,1': ("malformed", None, None, None),
        ",maybe,1": ("bad_value", None, None, None),
        "1,true,12d": ("bad_value", None, None, None),
        "1,true, NA": ("bad_value", None, None, None),
        "NULL,true,1": ("missing_id", None, None, None),
        '"' + 'x""' * 20_000 + '",,': ("ok", 'x"' * 20_000, None, None),
    }
    dtypes = {"id": "string", "flag": "boolean", "amount": "double"}
    parsed_df = parse_lines(table("line string", zip(cases)), "line", dtypes, key="id")
    assert {
        row[0]: row[1:] for row in rows(parsed_df, "line", "status", *dtypes)
    } == cases
