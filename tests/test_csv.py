"""Landing-line parsing against a plain Python re-implementation on lines built here."""

import csv
import io

from tidemark.schemas import RAW_BUSINESS_FIELDS, RAW_TEXT_WIDTHS
from tidemark.sources.csv import parse_csv_lines

GOOD = ("L1,C1,Fully Paid,1000,Short Term,700,50000,2 years,Rent,Other,10.5,7.0,NA,3,0,500,2000,0,0")

# Made-up landing lines: clean, quoted, padded, short, long, mistyped, too long, blank, CR-terminated.
LINES = [
    ("f.csv", 1, ",".join(n for n, _ in RAW_BUSINESS_FIELDS)),
    ("f.csv", 2, GOOD),
    ("f.csv", 3, GOOD.replace("Other", '"Buy a Car, used"')),
    ("f.csv", 4, " L2 , C2 ,Fully Paid, 1000 ,Short Term,700,50000,n/a,Rent,Other,10.5,7.0,NA,3,0,500,2000,0,0"),
    ("f.csv", 5, GOOD.rsplit(",", 1)[0]),
    ("f.csv", 6, GOOD + ",0"),
    ("f.csv", 7, GOOD.replace("1000", "1000.5")),
    ("f.csv", 8, GOOD.replace("10.5", "n/a")),
    ("f.csv", 9, GOOD.replace("L1", "L" * 51)),
    ("f.csv", 10, ""),
    ("f.csv", 11, GOOD + "\r"),
    ("f.csv", 12, GOOD.replace(",700,", ",,")),
    ("f.csv", 13, GOOD.replace("Short Term", "Short Term Loan!")),
    ("f.csv", 14, GOOD),
    ("g.csv", 1, "\ufeffheader"),
]


def expected(line_number, text):
    """Straightforward reading of one line by the loading rules."""
    text = text[:-1] if text.endswith("\r") else text
    if line_number == 1 or text.strip() == "":
        return None
    fields = next(csv.reader(io.StringIO(text), skipinitialspace=True))
    fields = [f.strip() for f in fields]
    if len(fields) != len(RAW_BUSINESS_FIELDS):
        return ("field_count", None)
    values = []
    for (name, type_name), f in zip(RAW_BUSINESS_FIELDS, fields):
        if f == "":
            values.append(None)
            continue
        if type_name == "bigint":
            if not f.lstrip("+-").isdigit():
                return ("type", None)
            values.append(int(f))
        elif type_name == "double":
            try:
                values.append(float(f))
            except ValueError:
                return ("type", None)
        else:
            values.append(f)
    for (name, type_name), v in zip(RAW_BUSINESS_FIELDS, values):
        if type_name == "string" and v is not None and name in RAW_TEXT_WIDTHS and len(v) > RAW_TEXT_WIDTHS[name]:
            return ("too_long", None)
    return (None, tuple(values))


def test_parse_matches_plain_reading(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_number long, line string")
    got = {(r.source_file, r.line_number): r for r in parse_csv_lines(lines, RAW_BUSINESS_FIELDS, RAW_TEXT_WIDTHS).collect()}
    names = [n for n, _ in RAW_BUSINESS_FIELDS]
    for source, number, text in LINES:
        want = expected(number, text)
        if want is None:
            assert (source, number) not in got
            continue
        row = got[(source, number)]
        reason, values = want
        assert row.reason == reason, (number, row.reason, reason)
        if reason is None:
            assert tuple(row[n] for n in names) == values and row.line is None
        else:
            assert row.line == text


def test_quarantine_and_loads_partition_every_data_line(spark, sf001):
    from tidemark.plans.landing import parse_loan_lines
    from tidemark.sources.csv import utc_now
    from tidemark.sources.tables import read_table

    lines = read_table(spark, sf001, "loan_csv_lines")
    parsed = parse_loan_lines(lines, utc_now())
    data_lines = lines.where("line_number != 1").where("trim(regexp_replace(line, '\\r$', '')) != ''").count()
    assert parsed.count() == data_lines
    assert parsed.where("reason is null").count() > 0 and parsed.where("reason is not null").count() > 0


def test_landing_lines_match_plain_reading(spark, data_root):
    """Every landing line of the sample tables, parsed by Spark and by the plain reader."""
    from tidemark.sources.tables import read_table

    from conftest import sample_sets

    names = [n for n, _ in RAW_BUSINESS_FIELDS]
    for dataset in sample_sets(data_root):
        lines = read_table(spark, f"{data_root}/{dataset}", "loan_csv_lines")
        parsed = parse_csv_lines(lines, RAW_BUSINESS_FIELDS, RAW_TEXT_WIDTHS).collect()
        got = sorted(((r.source_file, r.line_number, r.reason, tuple(r[n] for n in names) if r.reason is None else None)
                      for r in parsed), key=str)
        want = []
        for r in lines.distinct().collect():  # a line delivered twice counts once
            e = expected(r.line_number, r.line)
            if e is not None:
                want.append((r.source_file, r.line_number, e[0], e[1]))
        assert got == sorted(want, key=str), dataset


def test_copies_long_fields_and_stray_quotes(spark):
    """Made-up lines: a delivered copy, a very long quoted field and quotes inside fields."""
    fields = [("a", "string"), ("b", "string"), ("c", "bigint")]
    rows = [("f", 2, 'x,"%s",1' % ("q," * 25_000)), ("f", 3, '5" nail,6" nail,2'), ("f", 3, '5" nail,6" nail,2'),
            ("f", 4, "x,y"), ("f", 5, "x,y,1,2")]
    lines = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    got = {r.line_number: r for r in parse_csv_lines(lines, fields, {}).collect()}
    assert len(got) == 4 and len(got[2].b) == 50_000 and got[3].b == '6" nail' and got[3].c == 2
    assert {n: r.reason for n, r in got.items()} == {2: None, 3: None, 4: "field_count", 5: "field_count"}


def test_every_file_is_read_by_its_own_header(spark):
    from tidemark.plans.landing import read_inferred_csv_lines

    rows = [("a", 1, "x,y"), ("a", 2, "1,2"), ("a", 2, "1,2"), ("b", 1, "y,x"), ("b", 2, "3,4"), ("b", 3, "5,6,7")]
    df = read_inferred_csv_lines(spark.createDataFrame(rows, "source_file string, line_number long, line string"))
    assert sorted((r.x, r.y, r._unread) for r in df.collect() if r._unread is None) == [(1, 2, None), (4, 3, None)]
    assert [r._unread for r in df.collect() if r._unread] == ["5,6,7"]
