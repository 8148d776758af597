"""Tests for reading and writing unquoted TSV. The malformed lines are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.sources.tsv import (
    HeaderError,
    load_typed_tsv,
    read_text_tsv,
    validate_for_tsv,
    write_tsv,
)
from tests.awkward_tables import TEXTS
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plans import measured_work
from tests.tables import frame


def test_writable_text_round_trips(spark, tmp_path):
    df = frame(
        spark,
        [(text, text, True) for text in TEXTS],
        "a string, b string, flag boolean",
    )
    validated = validate_for_tsv(df.repartition(3))
    write_tsv(validated.accepted, str(tmp_path / "out"))

    invalid_texts = [text for text in TEXTS if set(text) & set("\t\r\n")]
    expected_texts = [
        None if text == "\\N" else text for text in TEXTS if text not in invalid_texts
    ]
    loaded_df = load_typed_tsv(spark, str(tmp_path / "out"), df.schema)
    assert_same_rows(
        loaded_df.collect(), [(text, text, True) for text in expected_texts]
    )
    assert_same_rows(
        validated.rejected.select("a", "reasons").collect(),
        [(text, ["separator:a", "separator:b"]) for text in invalid_texts],
    )


def test_read_succeeds_when_session_has_non_modifiable_config(spark, tmp_path):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its config to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    (tmp_path / "names.tsv").write_text("name\nAda\n")
    assert collect_sorted_rows(
        read_text_tsv(session, str(tmp_path / "names.tsv"), ["name"])
    ) == [("Ada",)]


def test_write_rejects_text_containing_separator(spark, tmp_path):
    df = frame(spark, [("two\tcells",)], "name string").repartition(1)
    with pytest.raises(PySparkException, match="Cannot write name"):
        write_tsv(df, str(tmp_path / "out"))


def test_raw_fields_are_read_verbatim(spark, tmp_path):
    path = tmp_path / "raw.tsv"
    path.write_bytes(
        b'a\tb\n"Open\t"Open\n\\N\tNA\n#x\t y \textra\nalone\n\tlast\r\na\tb\n'
    )
    assert_same_rows(
        read_text_tsv(spark, str(path), ["a", "b"]).collect(),
        [
            ('"Open', '"Open'),
            ("\\N", "NA"),
            ("#x", " y "),
            ("alone", None),
            (None, "last"),
            ("a", "b"),
        ],
    )


def test_header_is_skipped_only_in_first_file_split(spark, tmp_path):
    path = tmp_path / "long.tsv"
    path.write_text("whatever\n" + "".join(f"{number}\n" for number in range(2_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = load_typed_tsv(session, str(path), StructType.fromDDL("n int"))
    assert collect_sorted_rows(df) == [(number,) for number in range(2_000)]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("x", "2 fields expected"),
        ("x\t1\t2", "2 fields expected"),
        ("x\tone", "n is no int"),
        ("x\t", "n is no int"),
        ("x\t2147483648", "n is no int"),
        ("\t", "n is no int"),
        ("", "2 fields expected"),
        (" ", "2 fields expected"),
        ("\t\t\t", "2 fields expected"),
    ],
)
def test_malformed_line_fails_load_despite_column_pruning(
    spark, tmp_path, line, complaint
):
    path = tmp_path / "bad.tsv"
    path.write_text(f"name\tn\nfine\t1\n{line}\n")
    with pytest.raises(PySparkException, match=complaint):
        load_typed_tsv(
            spark, str(path), StructType.fromDDL("name string, n int")
        ).count()


def test_whitespace_only_lines_are_read_as_rows(spark, tmp_path):
    (tmp_path / "raw.tsv").write_text("a\tb\n\t\n \t \n\nx\ty\n")
    rows = collect_sorted_rows(
        read_text_tsv(spark, str(tmp_path / "raw.tsv"), ["a", "b"])
    )
    assert rows == [(None, None), (None, None), (" ", " "), ("x", "y")]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "in order.tsv").write_text(
        "\ufeffid\tfirstName\n1\tAda\n", encoding="utf-8"
    )
    (tmp_path / "100%.tsv.gz").write_bytes(
        gzip.compress(b"note\tfirst_name\tid\r\nx\tBo\t2\r\n")
    )
    (tmp_path / "header only.tsv").write_text("first_name\tid")
    (tmp_path / "empty.tsv").touch()
    df = read_text_tsv(spark, str(tmp_path), ["id", "first_name"])
    assert df.sparkSession is spark
    assert collect_sorted_rows(df) == [("1", "Ada"), ("2", "Bo")]
    assert collect_sorted_rows(df.coalesce(1).filter("id > '1'")) == [("2", "Bo")]


@pytest.mark.parametrize(
    "header", ["id", "id\tFirstName", "id\tfirst_name\tfirstName", ""]
)
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "good.tsv").write_text("id\tfirst_name\n1\tAda\n")
    (tmp_path / "bad.tsv").write_text(f"{header}\n")
    with pytest.raises(HeaderError, match="bad.tsv"):
        read_text_tsv(spark, str(tmp_path), ["id", "first_name"])


def write_gzip_file(path, numbers, step=1):
    """Write (number, digest) rows as gzipped TSV and return them.

    ``step=-1`` reverses the column order in the file.
    """
    rows = [(str(number), sha256(b"%d" % number).hexdigest()) for number in numbers]
    lines = ("\t".join(row[::step]) + "\n" for row in [("n", "digest"), *rows])
    path.write_bytes(gzip.compress("".join(lines).encode(), compresslevel=1))
    return rows


def test_large_gzip_file_is_repartitioned_before_parsing(spark, tmp_path):
    rows = write_gzip_file(tmp_path / "large.tsv.gz", range(40_000))
    rows += write_gzip_file(tmp_path / "small.tsv.gz", range(-100, 0), step=-1)
    (tmp_path / "plain.tsv").write_text("n\tdigest\nn\tdigest\n")
    df = read_text_tsv(spark, str(tmp_path), ["n", "digest"])
    with measured_work(spark) as metrics:
        actual = df.select("*", F.spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], [*rows, ("n", "digest")])
    assert metrics.rows_shuffled == 40_000
    assert len({row[2] for row in actual}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )

    plan = df.filter("digest LIKE 'a%'")._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in plan.partition("Exchange")[2]


def test_typed_load_repartitions_large_gzip_file(spark, tmp_path):
    rows = write_gzip_file(tmp_path / "large.tsv.gz", range(20_000))
    df = load_typed_tsv(
        spark, str(tmp_path), StructType.fromDDL("n int, digest string")
    )
    assert collect_sorted_rows(df) == [(int(number), digest) for number, digest in rows]
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_similarly_sized_gzip_files_are_not_shuffled(spark, tmp_path):
    n_files = spark.sparkContext.defaultParallelism
    for number in range(n_files):
        write_gzip_file(tmp_path / f"{number}.tsv.gz", range(4_000))
    df = read_text_tsv(spark, str(tmp_path), ["n"])
    with measured_work(spark) as metrics:
        assert len(df.collect()) == 4_000 * n_files
    assert metrics.rows_shuffled == 0
