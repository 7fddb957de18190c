"""Cases beyond the given tables: alias chains, odd records, replaced dictionaries, empty results."""

import html

import pytest
from pyspark.sql import functions as F
from covertone.operators import entities, network
from covertone.plans import outputs
from covertone.plans.corpus import Corpus
from covertone.plans.report import enriched_posts
from covertone.sources import export_files
from covertone.sources.tables import read_table


def test_long_alias_chain_is_one_cluster(spark):
    names = [f"n{i:03}" for i in range(130)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    nodes = spark.createDataFrame([("alone",)], "name string")
    found = {r["name"]: r["cluster"] for r in network.connected_components(nodes, links).collect()}
    assert found == {n: "n000" for n in names} | {"alone": "alone"}


def test_records_with_empty_first_field_and_inner_quotes(spark):
    # Made-up export records.
    lines = ["," * 19, "," * 20, "1,a \"b,c\" d" + "," * 18, "2,\"x\"\"y,z\"" + "," * 18]
    table = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    found = {r["line_no"]: r for r in export_files.parsed_records(table).collect()}
    # As in the csv module, a quote inside an unquoted field is text and protects no comma.
    assert [found[i]["n_fields"] for i in (1, 2, 3, 4)] == [20, 21, 21, 20]
    assert [found[i]["reason"] for i in (1, 2, 3, 4)] == [None, "width", "width", None]
    assert found[3]["fields"][1:3] == ['a "b', 'c" d']


def test_replaced_gazetteer_is_measured_again(spark, tmp_path):
    text = spark.createDataFrame([("p", "o", "Ann May Lee spoke")], "post_id string, outlet string, text string")
    path, found = str(tmp_path / "names"), []
    for names in (["Lee"], ["Lee", "Ann May Lee"]):
        spark.createDataFrame([(n, "PERSON") for n in names], "surface string, label string").write.mode("overwrite").parquet(path)
        found += [r["raw_name"] for r in entities.person_mentions(text, spark.read.parquet(path)).collect()]
    assert found == ["Lee", "Ann May Lee"]


def test_empty_report_reads_back(spark, tmp_path):
    empty = spark.createDataFrame([], "outlet string, rank long")
    stored = outputs.write_by_outlet(empty, str(tmp_path / "report"))
    assert stored.count() == 0 and dict(stored.dtypes)["outlet"] == "string"


def test_reports_start_from_stored_enriched_posts(spark, sf001):
    direct = Corpus(spark, sf001).report(10)
    stored = Corpus.from_enriched(spark, sf001, enriched_posts(spark, sf001)).report(10)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, stored.collect()))


@pytest.mark.parametrize("merge", [False, True])
def test_report_with_aliases(spark, sf001, merge):
    rows = outputs.outlet_report_run(spark, sf001, merge_aliases=merge).collect()
    assert len({(r["outlet"], r["person"]) for r in rows}) == len(rows) > 0
    aliases = {r["alias"] for r in read_table(spark, sf001, "name_aliases").filter("alias != canonical").collect()}
    canonical = {r["canonical"] for r in read_table(spark, sf001, "name_aliases").collect()}
    assert not merge or not {r["person"] for r in rows} & (aliases - canonical)
