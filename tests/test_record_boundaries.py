"""Export records against Python's csv module, on made-up lines with stray and unbalanced quotes."""

import csv
import random

import pytest

from covertone.sources import export_files as ex

SCHEMA = "file_name string, line_no bigint, line string"


def csv_records(lines: list[str]) -> list[tuple[int, list[str]]]:
    reader = csv.reader([line + "\n" for line in lines])
    found, first = [], 1
    for fields in reader:
        found.append((first, fields))
        first = reader.line_num + 1
    return found


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_records_are_those_of_the_csv_module(spark, monkeypatch, chunk):
    monkeypatch.setattr(ex, "CHUNK_LINES", chunk)
    pick = random.Random(5)
    files = {f"f{n}": ["".join(pick.choices('"",,ab\'', k=pick.randint(0, 9))) for _ in range(pick.randint(1, 12))]
             for n in range(1_500)}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    parsed = ex.parsed_records(spark.createDataFrame(rows, SCHEMA))
    plain = parsed.withColumn("fields", ex.F.transform("fields", ex.unquote))
    found = {(r.file_name, r.line_no): r.fields for r in plain.collect()}
    for name, lines in files.items():
        for first, fields in csv_records(lines):
            got = found.pop((name, first))
            # An open field at the end of a file also gets the last line feed from the csv module.
            assert got == (fields or [""]) or [*got[:-1], got[-1] + "\n"] == fields, (name, first, lines)
    assert not found


def test_a_stray_quote_costs_no_other_record(spark):
    line = lambda i, text: f'"""{i}""",7,"Demo",{text},"d",x,link,s,1,2,3,0,0,0,0,0,0,http://a.example.com,p,2015-01-02 03:04:05'
    lines = spark.range(1, 100_002).selectExpr("'demo.csv' file_name", "id line_no", f"""case
        when id = 1 then '{line(1, 'a 5" nail')}' when id = 50000 then '{line(2, '"never closed')}'
        else '{line(3, '"fine"')}' end line""")
    reasons = ex.parsed_records(lines).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {None: 100_000, "width": 1}
