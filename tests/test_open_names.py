"""People learnt from texts, on the tables and on made-up ones."""

import os

from covertone.operators import unlisted_names
from covertone.plans import open_names, report


def test_withheld_people_are_learnt(spark, sf001, tmp_path):
    found = open_names.open_person_report(spark, sf001, str(tmp_path)).toPandas()
    quality = {r.person: r.learned / r.withheld for r in spark.read.parquet(os.path.join(tmp_path, "withheld_quality")).collect()}
    assert quality[True] >= 0.7 and quality.get(False, 0) <= 1 / 3
    learned = {r.surface for r in spark.read.parquet(os.path.join(tmp_path, "learned_names")).collect()}
    given = {r.surface for r in spark.read.parquet(os.path.join(sf001, "entity_gazetteer.parquet")).collect()}
    text = "\n".join(r.text for r in report.post_text(spark, sf001).collect())
    assert learned and not learned & given and all(name in text for name in learned)
    assert not found.duplicated(["outlet", "person"]).any() and set(found[~found.listed].person) & learned


def test_contexts_tell_people_from_places(spark):
    """Made-up names and sentences."""
    people, places = ["Ann Bo", "Cid", "Eve Fay", "Gus"], ["Harbor Bay", "Iceland", "Jura", "Kent Hill"]
    lines = [f"The mayor met {p} who smiled. {p}'s plan works." for p in people + ["Lou May", "Ned"]]
    lines += [f"A storm came to {p} yesterday. Rain fell in {p} again." for p in places + ["Oslo Bay", "Peru"]]
    lines += ["Rain and plan and storm by the sea. The rain fell, the storm too.", None, ""]
    texts = spark.createDataFrame([(t,) for t in lines * 3], "text string")
    listed = spark.createDataFrame([(p, "PERSON") for p in people] + [(p, "GPE") for p in places], "surface string, label string")
    contexts = unlisted_names.name_contexts(texts)
    assert {r.surface for r in unlisted_names.learn_people(contexts, listed).collect()} == {"Lou May", "Ned"}
    assert unlisted_names.learn_people(contexts, listed.limit(0)).count() == 0
    assert unlisted_names.learn_people(unlisted_names.name_contexts(texts.limit(0)), listed).count() == 0
