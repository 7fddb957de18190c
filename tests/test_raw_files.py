"""Raw export files read back as numbered lines."""

import os
import tempfile

from covertone.plans import ingest
from covertone.sources import export_files as ex
from covertone.sources.raw_files import read_export_lines


def test_lines_numbered_per_file_with_carriage_returns(spark):
    root = tempfile.mkdtemp(prefix="covertone-raw-")
    os.makedirs(os.path.join(root, "dumps", "2016-11-12", "batch-00000"))
    # Made-up export lines: a header, a CRLF line, an empty line and a quoted line feed.
    files = {
        "dumps/2016-11-12/batch-00000/a.csv": 'id,x\r\n"1","a, b"\n\n"2","c\nd"\n',
        "dumps/2016-11-12/batch-00000/b.csv": "".join(f"line {i}\n" for i in range(1, 2001)),
    }
    for name, body in files.items():
        with open(os.path.join(root, name), "w", newline="") as f:
            f.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_export_lines(spark, os.path.join(root, "dumps", "*", "*", "*.csv"), root=root)
        rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {}
    for name, body in files.items():
        for i, line in enumerate(body.split("\n")[:-1], start=1):
            expected[(name, i)] = line
    assert rows == expected


def test_raw_lines_feed_ingest(spark, sf001):
    import pyarrow.parquet as pq
    lines = pq.read_table(os.path.join(sf001, "export_lines.parquet")).to_pandas()
    root = tempfile.mkdtemp(prefix="covertone-raw-ingest-")
    for name, g in lines.groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in g.sort_values("line_no").line))
    raw = read_export_lines(spark, os.path.join(root, "dumps", "*", "*", "*.csv"), root=root)
    from pyspark.sql import functions as F
    # The text reader drops a byte-order mark at the very start of a file.
    stored = spark.read.parquet(os.path.join(sf001, "export_lines.parquet")).withColumn(
        "line", F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")))
    assert raw.exceptAll(stored).count() == 0 and stored.exceptAll(raw).count() == 0
    outlets = spark.read.parquet(os.path.join(sf001, "outlets.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "export_lines.parquet"))
    assert ex.export_ingest(raw, outlets).count() == ex.export_ingest(stored, outlets).count()


def test_csv_reader_path_agrees_on_clean_records(spark, sf001):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F
    from covertone.sources.raw_files import read_export_csv
    lines = pq.read_table(os.path.join(sf001, "export_lines.parquet")).to_pandas()
    root = tempfile.mkdtemp(prefix="covertone-csv-")
    for name, g in lines.groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in g.sort_values("line_no").line))
    rows = read_export_csv(spark, os.path.join(root, "dumps", "*", "*", "*.csv"))
    fields = [F.col(f"f{i}") for i in range(1, 21)]
    clean = rows.where(F.col("_corrupt").isNull() & F.col("f20").isNotNull()
                       & ~F.exists(F.array(*fields), lambda x: F.coalesce(x == "NULL", F.lit(False)))
                       & (F.translate("f1", "\ufeff\"", "") != "id"))
    got = sorted(r[0] for r in clean.select(F.translate("f1", "\ufeff\"", "")).collect())
    stored = spark.read.parquet(os.path.join(sf001, "export_lines.parquet"))
    outlets = spark.read.parquet(os.path.join(sf001, "outlets.parquet"))
    want = sorted(r[0] for r in ex.export_ingest(stored, outlets).select("post_id").collect())
    # The CSV reader cannot tell a quoted "NULL" from a bare one, so it keeps a
    # few more records; every record the line-based ingest keeps is among them.
    assert not (set(want) - set(got))
    read = ingest.csv_reader_posts(spark, sf001, root)
    ingested = ex.export_ingest(stored, outlets).select(read.columns[1:])
    assert read.count() > 0 and read.drop("file_name").exceptAll(ingested).count() == 0
    assert ingested.exceptAll(read.drop("file_name")).count() == 0
