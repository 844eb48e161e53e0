"""Test CSV reading and writing. The edge-case strings are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from ledgerlens.sources.csv_files import read_csv_table
from ledgerlens.sources.files import read_first_lines
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import Field, MissingColumnError, TableSchema
from tests.comparison import assert_same_rows
from tests.measuring import measured

NOTES_SCHEMA = TableSchema(
    "notes",
    (
        Field("code", "STRING", "Vendor/Code"),
        Field("price", "DECIMAL(12,4)", "Price (USD)"),
        Field("moment", "TIMESTAMP_NTZ", "Date, local"),
        Field("remark", "STRING", "remark", required=False),
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " 007 ",
    '"',
    '""',
    'a "b", c',
    "\\",
    '\\"',
    "#first",
    "null",
    "\\N",
    "é😀",
]
EDGE_CASE_TEXTS += [
    "\t",
    "\0",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "x" * 100_000,
    "\nVendor/Code,x\n",
    "\ufeffmark",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamps = [
        datetime(2016, 10, 16, 0, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
        None,
    ]
    rows = [
        (text, Decimal("-0.0001"), timestamps[i % 4], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 4]
    notes_df = spark.createDataFrame(rows, NOTES_SCHEMA.ddl).toDF(
        *(field.header for field in NOTES_SCHEMA.fields)
    )
    assert_same_rows(
        Outputs(spark, str(tmp_path), "csv").write("notes", notes_df), rows
    )
    assert_same_rows(read_csv_table(spark, str(tmp_path / "notes"), NOTES_SCHEMA), rows)


def test_single_column_report_preserves_nulls(spark, tmp_path):
    rows = [(text,) for text in EDGE_CASE_TEXTS]
    report_df = Outputs(spark, str(tmp_path), "csv").write(
        "ids", spark.createDataFrame(rows, "code STRING")
    )
    assert_same_rows(report_df, rows)


@pytest.mark.parametrize("store", ["tmp_path", "mounted"])
def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, request, store):
    files = {
        "plain.csv": 'Vendor/Code,Price (USD),"Date, local",remark\n01,1.5,2016-01-01 10:00:00,""\n',
        "copy [2] é%20.csv": '\ufeff"Date, local",extra,Price (USD),Vendor/Code\r\n2016-01-02,x,2,02\r\n',
        "windows.csv": 'remark,Price (USD),"Date, local",Vendor/Code\r\n"a\r\nb\nc",,,04\r\n',
        "twice.csv": 'Price (USD),Vendor/Code,Vendor/Code,"Date, local"\n,03,ignored,\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        read_csv_table(spark, request.getfixturevalue(store), NOTES_SCHEMA),
        [
            ("01", Decimal("1.5"), datetime(2016, 1, 1, 10), ""),
            ("02", 2, datetime(2016, 1, 2), None),
            ("03", None, None, None),
            ("04", None, None, "a\r\nb\nc"),
        ],
    )


@pytest.mark.parametrize(
    ("text", "missing"),
    [
        ('Vendor/Code,price (usd),"Date, local"\n', "Price"),
        ("Price (USD)\n1\n", "Vendor"),
        ("", "Vendor"),
    ],
)
def test_missing_header_in_any_file_raises(spark, tmp_path, text, missing):
    (tmp_path / "good.csv").write_text('Vendor/Code,Price (USD),"Date, local"\n')
    (tmp_path / "poor.csv").write_text(text)
    with pytest.raises(MissingColumnError, match=f"poor.csv.*{missing}"):
        read_csv_table(spark, str(tmp_path), NOTES_SCHEMA)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("01,one,", "valid Price.*one"),
        ('01,"1,5",', "valid Price.*1,5"),
        ("01,1,soon", "MALFORMED"),
    ],
)
def test_type_mismatch_raises(spark, tmp_path, line, complaint):
    (tmp_path / "typo.csv").write_text(
        f'Vendor/Code,Price (USD),"Date, local"\n{line}\n'
    )
    with pytest.raises((Py4JJavaError, PySparkException), match=complaint):
        read_csv_table(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_compressed_file_is_parsed_using_its_own_header(spark, tmp_path, mounted):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'Price (USD),"Date, local",Vendor/Code\n1,,01\n')
    )
    (tmp_path / "b.csv").write_text('Vendor/Code,Price (USD),"Date, local"\n02,2,\n')
    assert_same_rows(
        read_csv_table(spark, mounted, NOTES_SCHEMA).select("code", "price"),
        [("01", 1), ("02", 2)],
    )


def test_reading_headers_avoids_full_file_scans(spark, settings, tmp_path, mounted):
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text(
            f"header {i}\n" + "a,line,of,values\n" * 500_000 * (i < 3)
        )
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(partition_conf), measured(spark) as metrics:
        headers_df = read_first_lines(spark, mounted)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"
    assert_same_rows(
        headers_df.select("path", "line"),
        [(f"/data/{n}.csv", f"header {n}") for n in range(12)],
    )
    assert 0 < metrics.bytes_read < 1 << 20


def test_each_row_is_read_once_with_mixed_column_orders(spark, tmp_path):
    headers = ["Vendor/Code", "Price (USD)", '"Date, local"']
    for i in range(7):
        (tmp_path / f"{i}.csv").write_text(
            ",".join(headers[i % 3 :] + headers[: i % 3]) + "\n,,\n"
        )
    notes_df = read_csv_table(spark, str(tmp_path), NOTES_SCHEMA)
    with measured(spark) as metrics:
        assert len(notes_df.collect()) == 7
    assert metrics.rows_read == 7


def test_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        read_csv_table(spark, str(tmp_path), NOTES_SCHEMA)


def test_compressed_csv_and_staged_parquet_preserve_values(spark, tmp_path):
    rows = [(text, Decimal("1.5"), None, text) for text in EDGE_CASE_TEXTS]
    notes_df = spark.createDataFrame(rows, NOTES_SCHEMA.ddl).toDF(
        *(field.header for field in NOTES_SCHEMA.fields)
    )
    outputs = Outputs(spark, str(tmp_path), "csv", compression="gzip")
    outputs.write("notes", notes_df)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("notes/*.csv.gz"))
        < 10_000
    )
    assert_same_rows(
        outputs.stage(
            "staged", lambda: read_csv_table(spark, outputs.path("notes"), NOTES_SCHEMA)
        ),
        rows,
    )
    footers = (pq.read_metadata(file) for file in tmp_path.glob("staged/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_large_single_partition_output_is_read_as_multiple_partitions(spark, tmp_path):
    input_df = spark.range(600_000, numPartitions=1).selectExpr("id", "'x' AS text")
    output_df = Outputs(spark, str(tmp_path), "csv").write("long", input_df)
    assert_same_rows(
        output_df.groupBy(spark_partition_id()).count().select("count"),
        [(500_000,), (100_000,)],
    )
