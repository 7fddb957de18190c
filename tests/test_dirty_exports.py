"""Hand-made dirty export lines through the ingest, quarantine and literal split."""

import pytest
from pyspark.sql import functions as F

from covertone.sources import export_files as ex

# Made-up export lines for these tests: 20 fields each unless stated.
FILE = "dumps/2016-12-01/batch-00000/demo_1.csv"
UNLISTED = "dumps/2016-12-02/batch-00000/other.csv"


def record(pid, message='"hello"', description='"desc"', likes="1", comments="2", shares="3",
           posted="2015-01-02 03:04:05", first=False, unused="x"):
    pid_field = f'"\ufeff""{pid}"""' if first else f'"""{pid}"""'
    fields = [pid_field, "7", '"Demo"', message, description, unused, "link", "shared_story",
              likes, comments, shares, "0", "0", "0", "0", "0", "0", "http://demo.example.com/a", "pic", posted]
    return ",".join(fields)


LINES = [
    (FILE, 1, record("7_1", first=True)),                                   # BOM id: kept
    (FILE, 2, record("7_2", unused="NULL")),                                # NULL unused field: null
    (FILE, 3, record("7_3", message='"NULLIFY"', description='""')),        # kept
    (FILE, 4, record("7_4", message='"NULL"')),                             # quoted NULL: null
    (FILE, 5, record("7_5", message='"a, b"')),                             # comma in quotes: kept
    (FILE, 6, '"""7_6""",7,"Demo","line one'),                              # quoted line feed ...
    (FILE, 7, 'line two"' + record("x")[len('"""x""",7,"Demo","hello"'):]),  # ... continues here
    (FILE, 8, '"""7_8""",7,"Demo","short"'),                                # 4 fields: width
    (FILE, 9, record("7_9", comments="abc", posted="2015-01-02T03:04:05+0000") + "\r"),  # junk count, CR
    (FILE, 10, ""),                                                         # empty line
    (FILE, 11, "\ufeffid,page_id,name"),                                    # header
    (UNLISTED, 1, record("9_1")),                                           # unlisted file
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def outlets(spark):
    return spark.createDataFrame([(7, "Demo", "Demo", "demo_1.csv", "demo.example.com", "US")],
                                 "page_id bigint, outlet string, display_name string, export_file string, "
                                 "home_host string, country string")


def test_kept_and_quarantined(lines, outlets):
    kept = {r["line_no"]: r for r in ex.export_ingest(lines, outlets).where(F.col("file_name") == FILE).collect()}
    assert sorted(kept) == [1, 3, 5, 6, 9]
    assert kept[1]["post_id"] == "7_1" and kept[1]["outlet"] == "Demo"
    assert (kept[3]["message"], kept[3]["description"]) == ("NULLIFY", "")
    assert kept[5]["message"] == "a, b"
    assert kept[6]["message"] == "line one\nline two"
    assert kept[9]["comments"] is None and kept[9]["likes"] == 1
    assert str(kept[9]["posted_at"]) == "2015-01-02 03:04:05"
    bad = {r["line_no"]: (r["reason"], r["n_fields"]) for r in
           ex.export_quarantine(lines).where(F.col("file_name") == FILE).collect()}
    assert bad == {2: ("null", 20), 4: ("null", 20), 8: ("width", 4)}
    other = ex.export_ingest(lines, outlets).where(F.col("file_name") == UNLISTED).first()
    assert other["outlet"] is None and other["post_id"] == "9_1"


def test_summary(lines):
    s = {r["file_name"]: r for r in ex.validation_summary(lines).collect()}[FILE]
    assert (s["lines"], s["empty_lines"], s["header_lines"], s["records"]) == (11, 1, 1, 8)
    assert (s["kept"], s["rejected_width"], s["rejected_null"], s["junk_counts"]) == (5, 1, 2, 1)


def test_literal_split(lines):
    got = {r["line_no"]: r for r in ex.export_fields_literal(lines).where(F.col("file_name") == FILE).collect()}
    # Line 2 has a bare NULL piece, lines 6-8 are short after the plain split,
    # lines 10-11 are too short; the quoted "NULL" of line 4 is not a bare piece.
    assert sorted(got) == [1, 3, 4, 5, 9]
    assert got[1]["post_id"] == "7_1"
    assert got[5]["message"] == '"a' and got[5]["description"] == ' b"'
    assert got[9]["link"] == "http://demo.example.com/a" and got[9]["comments"] is None
