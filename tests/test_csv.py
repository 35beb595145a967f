"""Tests for CSV sources, the landing table and the sink. The malformed files are synthetic."""

import csv
import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meristem.functions.csv_text import NULL_MARKERS
from meristem.models.staging import stage, unreadable_rows
from meristem.models.star import customer_dimension
from meristem.sources import landing, queries
from meristem.sources.csv_files import (
    CsvOptions,
    HeaderMismatch,
    publish,
    read_csv_source,
)
from meristem.sources.datasets import (
    CUSTOMERS,
    DATASET_BY_NAME,
    ORDERS,
    MissingColumnsError,
)
from meristem.sources.tables import read_table
from tests.building import arrow_table
from tests.comparing import rows, sorted_rows

HEADER = ",".join(CUSTOMERS.required)
special_char_text = st.text(alphabet='ab,"\\\n\r #\té\U0001f600', max_size=6)
fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def create_landing_df(spark, texts, dataset="customers"):
    files = [
        {"file_id": n, "dataset": dataset, "csv_text": text}
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(arrow_table("landing_files", files))


def load_with_python(files) -> list[tuple]:
    loaded = []
    for file in files.collect():
        text = io.StringIO(file.csv_text.removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(text) if record] or [[]]
        required = getattr(DATASET_BY_NAME.get(file.dataset), "required", None)
        if not required or not set(required) <= set(header):
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) <= len(header):
                padded = [None if v in NULL_MARKERS else v for v in record] + [
                    None
                ] * len(header)
                values = {name: padded[header.index(name)] for name in required}
                columns = map(values.get, landing.SOURCE_COLUMNS)
                loaded.append((file.file_id, record_no, file.dataset, *columns))
    return sorted(loaded)


def test_landing_file_parsing_matches_python_csv_reader(spark, sample_dir, tmp_path):
    loaded = queries.csv_source_load(spark, sample_dir, str(tmp_path))
    assert sorted_rows(loaded) == load_with_python(
        read_table(spark, sample_dir, "landing_files")
    )
    reasons = (
        spark.read.parquet(str(tmp_path / "landing_files")).select("reason").distinct()
    )
    actual_reasons = {row.reason for row in reasons.collect()}
    assert actual_reasons == {"missing_columns", "overlong_record", "unknown_dataset"}


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(special_char_text, min_size=1, max_size=7), min_size=20, max_size=40
    )
)
def test_quoted_file_parsing_matches_python_csv_reader(spark, records):
    texts = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for line_end in ("\n", "\r\n"):
            text = io.StringIO()
            writer = csv.writer(text, quoting=quoting, lineterminator=line_end)
            writer.writerows([["plan", *CUSTOMERS.required], *records])
            texts += [
                text.getvalue(),
                "\ufeff" + line_end + text.getvalue().removesuffix(line_end),
            ]
    files = create_landing_df(spark, texts)
    assert sorted_rows(landing.load_records(files)) == load_with_python(files)


def test_record_with_extra_fields_is_quarantined_with_its_record_number(spark):
    files = create_landing_df(spark, [f"{HEADER}\n\na,,,,,\n\nb\n"])
    assert rows(landing.load_records(files), "record_no", "customer_id") == [(2, "b")]
    assert rows(
        landing.get_rejected_records(files), "record_no", "reason", "content"
    ) == [(1, "overlong_record", "a,,,,,")]


def test_large_fields_and_files_do_not_cause_stack_overflow(spark):
    field = 'say "hi",\n' * 100_000
    quoted = '"' + field.replace('"', '""') + '"'
    files = create_landing_df(spark, [f"{HEADER}\n{quoted}\n" + "c,,,,\n" * 200_000])
    loaded = landing.load_records(files)
    assert loaded.count() == 200_001
    assert loaded.where("record_no = 1").first().customer_id == field


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_source_columns_are_resolved_by_name(
    spark, tmp_path, line_end, quoted_line_breaks
):
    lines = [
        '\ufeff"amount",order_id,why,order_status,order_date,customer_id',
        '1.5, o1 ,"a ""b"", c\\",NA,"",c1',
        "",
        "2,o2",
        '3,o3,"x,y",completed,2024-01-01,c3,surplus',
    ]
    (tmp_path / "orders.csv").write_bytes(line_end.join(lines).encode())
    options = CsvOptions(quoted_line_breaks)
    source = read_csv_source(spark, str(tmp_path / "orders.csv"), ORDERS, options)
    assert rows(stage(source, ORDERS), *ORDERS.required, "why") == [
        (" o1 ", "c1", None, None, Decimal("1.5"), 'a "b", c\\'),
        ("o2", None, None, None, 2, None),
    ]
    assert rows(stage(source, ORDERS), "order_id") == [(" o1 ",), ("o2",)]
    rejected = unreadable_rows(source, ORDERS)
    assert rows(rejected, "order_id", "reason") == [("o3", "overlong_record")]


@pytest.mark.parametrize(
    ("plan", "is_split"),
    [
        ("pro", True),
        ('"say ""hi"", then"', True),
        ('5" disk', True),
        ('"two\nlines"', False),
    ],
)
def test_file_is_splittable_unless_it_contains_multiline_fields(
    spark, configure, tmp_path, plan, is_split
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    text = "\n".join(
        [HEADER, *(f"c{n},,,,basic" for n in range(200)), f"last,,,,{plan}"]
    )
    (tmp_path / "customers.csv").write_text(text)
    (tmp_path / "other.csv").write_text(f'{HEADER}\nother,,,,"two\nlines"')
    source = read_csv_source(spark, str(tmp_path), CUSTOMERS).where(
        "customer_id != 'other'"
    )
    loaded = rows(source.withColumn("task", F.spark_partition_id()), "plan", "task")
    expected = [record["plan"] for record in csv.DictReader(io.StringIO(text))]
    assert sorted(value for value, _ in loaded) == sorted(expected)
    assert (len({partition_id for _, partition_id in loaded}) > 1) == is_split


@pytest.mark.parametrize("line_ends", [("\r\n", "\n"), ("\n", "\r\n")])
@pytest.mark.parametrize("quoted_line_breaks", [True, False, None])
def test_mixed_line_endings_preserve_all_records(
    spark, tmp_path, line_ends, quoted_line_breaks
):
    lines = [
        "a,,,,pro",
        "",
        'b,,,,"x,y"',
        "  ",
        "bare\rreturn,,,,",
        "short",
        ",",
        HEADER,
    ]
    text = "".join(line + end for end in line_ends for line in lines)
    (tmp_path / "a.csv").write_bytes(
        f"{line_ends[0]}{HEADER}{line_ends[0]}{text}".encode()
    )
    (tmp_path / "b.csv").write_bytes(f"{HEADER}{line_ends[1]}".encode())
    source = read_csv_source(
        spark, str(tmp_path), CUSTOMERS, CsvOptions(quoted_line_breaks)
    )
    expected = [
        ("a", "pro"),
        ("b", "x,y"),
        ("bare\rreturn", None),
        ("short", None),
        (None, None),
    ]
    assert rows(source, "customer_id", "plan") == expected * 2
    assert unreadable_rows(source, CUSTOMERS).isEmpty()


def test_file_with_cr_only_line_endings_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER},note\ra,,,,,\r".encode())
    with pytest.raises(HeaderMismatch, match="line feed"):
        read_csv_source(spark, str(tmp_path), CUSTOMERS)


def test_row_with_malformed_row_no_or_received_at_is_quarantined(spark, tmp_path):
    lines = [
        f"row_no,received_at,{HEADER}",
        "1,2024-01-01,a",
        ",,b",
        "x,,c",
        "4,noon,d",
    ]
    (tmp_path / "customers.csv").write_text("\n".join(lines))
    source = read_csv_source(spark, str(tmp_path), CUSTOMERS)
    assert rows(stage(source, CUSTOMERS), "customer_id") == [("a",), ("b",)]
    reasons = rows(unreadable_rows(source, CUSTOMERS), "reason")
    assert reasons == [("unreadable_row_no",), ("unreadable_received_at",)]


@pytest.mark.parametrize(
    ("first", "days", "misfits"),
    [
        ("01/02/2024", [(1, 2), (3, 4)], ["2024-05-06"]),
        ("13/02/2024", [(2, 13), (4, 3)], ["2024-05-06"]),
        ("2024/01/02", [(1, 2)], ["03/04/2024", "2024-05-06"]),
        ("2024-01-02 10:00:00", [(1, 2), (5, 6)], ["03/04/2024"]),
    ],
)
def test_date_format_is_inferred_from_first_parseable_date(
    spark, tmp_path, first, days, misfits
):
    records = [
        f"c,{text}" for text in ("31/02/2024", first, "03/04/2024", "2024-05-06")
    ]
    (tmp_path / "customers.csv").write_text("\n".join([HEADER, *records]))
    source = read_csv_source(
        spark, str(tmp_path), CUSTOMERS, CsvOptions(date_format="infer")
    )
    assert rows(stage(source, CUSTOMERS), "signup_date") == [
        (date(2024, *day),) for day in days
    ]
    rejected = rows(unreadable_rows(source, CUSTOMERS), "signup_date")
    assert rejected == [(text,) for text in ("31/02/2024", *misfits)]


def test_null_markers_can_be_overridden(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(f"{HEADER}\nc,,,NA,\n")
    source = read_csv_source(
        spark, str(tmp_path), CUSTOMERS, CsvOptions(null_words=("",))
    )
    assert source.first().country == "NA"


def test_explicit_date_format_is_applied_and_invalid_dates_are_quarantined(
    spark, tmp_path
):
    (tmp_path / "customers.csv").write_text(
        f"{HEADER}\na,03/02/2024\nb,02/30/2024\nc,3 Feb\nd,\n"
    )
    source = read_csv_source(
        spark, str(tmp_path), CUSTOMERS, CsvOptions(date_format="MM/dd/yyyy")
    )
    assert rows(stage(source, CUSTOMERS), "signup_date") == [
        (date(2024, 3, 2),),
        (None,),
    ]
    assert rows(unreadable_rows(source, CUSTOMERS), "signup_date") == [
        ("02/30/2024",),
        ("3 Feb",),
    ]


@pytest.mark.parametrize(
    "content", ["", "customer_id,Plan,signup_date,acquisition_channel\n"]
)
def test_source_missing_required_columns_is_rejected(spark, tmp_path, content):
    (tmp_path / "customers.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="country.*plan"):
        read_csv_source(spark, str(tmp_path / "customers.csv"), CUSTOMERS)


def test_source_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\na,,,,\n")
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(CUSTOMERS.required)) + "\n,,,,b\n"
    )
    with pytest.raises(HeaderMismatch, match="b.csv"):
        read_csv_source(spark, str(tmp_path), CUSTOMERS).collect()


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_deduplication_follows_file_order(
    spark, configure, tmp_path, quoted_line_breaks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, versions in (
        ("a.csv", ["z_first", "second"]),
        ("b.csv", ["a", "b", "c"]),
    ):
        records = [f"c{n},,,,{plan}" for plan in versions for n in range(150)]
        (tmp_path / name).write_text("\n".join([HEADER, *records]))
    source = read_csv_source(
        spark, str(tmp_path), CUSTOMERS, CsvOptions(quoted_line_breaks)
    )
    assert (
        rows(customer_dimension(stage(source, CUSTOMERS)), "plan")
        == [("z_first",)] * 150
    )


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(special_char_text, special_char_text), min_size=40, max_size=80)
)
def test_published_text_round_trips(spark, tmp_path_factory, pairs):
    pairs = [*pairs, ("NA", '""'), (None, None), ("x" * 100_000, " ")]
    table = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), names=["a", "b"])
    )
    published_df = publish(table, str(tmp_path_factory.mktemp("sink")))
    assert Counter(rows(published_df)) == Counter(
        (a or None, b or None) for a, b in pairs
    )


def test_publish_overwrites_existing_output_and_writes_header_to_each_file(
    spark, tmp_path
):
    folder = tmp_path / "new" / "table"
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    values = [(Decimal("0.10"), timestamp)] * 6
    table = spark.createDataFrame(values, "a DECIMAL(18,2), b TIMESTAMP_NTZ")
    publish(spark.range(100), str(folder))
    assert rows(publish(table.repartition(3), str(folder))) == rows(table)
    assert {file.read_text().splitlines()[0] for file in folder.glob("part-*")} == {
        "a,b"
    }


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
