"""Comparisons of outlets by people, words and days, against plain-Python counts over the same posts."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from covertone.operators.sentiment import lower_tokens
from covertone.plans import people
from covertone.plans.corpus import Corpus


@pytest.fixture(scope="module")
def facts(spark, sf001):
    """Posts with time and text, mentions under canonical names, and tone per post."""
    c = Corpus(spark, sf001)
    canonical = {r.alias: r.canonical for r in c.tables.name_aliases.collect()}
    posts = {r.post_id: r for r in c.posts.join(c.texts.select("post_id", "text"), "post_id").collect()}
    mentions = [(r.post_id, r.outlet, canonical.get(r.person, r.person)) for r in c.mentions.collect()]
    tone = {r.post_id: r.polarity for r in c.sentiment.collect()}
    return c, canonical, posts, mentions, tone


def leads(found: set, named: set) -> dict:
    """{(group, outlet, item): (posts, share, other_share)} from (group, outlet, item, post) and (group, outlet, post)."""
    with_item, totals = Counter(f[:3] for f in found), Counter(n[:2] for n in named)
    everywhere, item_everywhere = Counter(n[0] for n in named), Counter((f[0], f[2]) for f in found)
    out = {}
    for (group, outlet, item), n in with_item.items():
        others = everywhere[group] - totals[group, outlet]
        out[group, outlet, item] = (n, n / totals[group, outlet],
                                    (item_everywhere[group, item] - n) / others if others else None)
    return out


def check_leads(rows, group: str, item: str, expected: dict) -> None:
    assert len(rows) == len(expected) > 0
    for r in rows:
        posts, share, other = expected[r[group], r.outlet, r[item]]
        assert (r.posts, r.share, r.other_share) == (posts, pytest.approx(share), other if other is None else pytest.approx(other))
        assert r.lead == (None if other is None else pytest.approx(share - other))


def test_words_before_elections(spark, sf001, facts):
    c, _, posts, _, _ = facts
    stop = {r.word for r in c.tables.stop_words.collect()}
    found, named = set(), set()
    for p in posts.values():
        for year, last in ((2012, dt.date(2012, 11, 6)), (2016, dt.date(2016, 11, 8))):
            if 0 <= (last - p.posted_at.date()).days < 60:
                named.add((year, p.outlet, p.post_id))
                words = re.findall(r"[^\W\d_]+(?:['’][^\W\d_]+)*", p.text.lower())
                words = {re.sub("['’]s$", "", w) for w in words}
                found |= {(year, p.outlet, w, p.post_id) for w in words if len(w) > 1 and w not in stop}
    check_leads(people.election_keywords(spark, sf001).collect(), "election_year", "term", leads(found, named))


def test_emotive_words_around_people(spark, sf001, facts):
    c, _, _, mentions, _ = facts
    scored = {r.word for r in c.tables.sentiment_lexicon.where("kind = 'word'").collect()}
    words = {r.post_id: scored & set(r.t) for r in c.texts.select("post_id", lower_tokens("text").alias("t")).collect()}
    named = {(person, outlet, post) for post, outlet, person in mentions}
    found = {(person, outlet, w, post) for person, outlet, post in named for w in words[post]}
    check_leads(people.person_tone_words(spark, sf001).collect(), "person", "word", leads(found, named))


def test_days_in_the_news(spark, sf001, facts):
    _, _, posts, mentions, _ = facts
    days = defaultdict(set)
    for post, outlet, person in mentions:
        days[person, posts[post].posted_at.date()].add((posts[post].posted_at, outlet, post))
    expected = {}
    for (person, day), found in days.items():
        usual = sum(len(days.get((person, day - dt.timedelta(n)), ())) for n in range(1, 29)) / 28
        if len(found) >= 2 and len(found) >= 3 * usual:
            expected[person, day] = (len(found), pytest.approx(usual), len({o for _, o, _ in found}), min(found)[1])
    rows = people.person_news_days(spark, sf001, least_posts=2).collect()
    assert {(r.person, r.day): tuple(r)[2:] for r in rows} == expected and expected


def test_similar_outlets(spark, sf001, facts):
    _, _, _, mentions, tone = facts
    counts, tones = defaultdict(Counter), defaultdict(float)
    for post, outlet, person in mentions:
        counts[outlet][person] += 1
        tones[outlet, person] += tone[post]
    rows = people.outlet_similarity(spark, sf001).collect()
    assert {(r.outlet_a, r.outlet_b) for r in rows} == {(a, b) for a in counts for b in counts if a < b}
    for r in rows:
        a, b = counts[r.outlet_a], counts[r.outlet_b]
        shared = a.keys() & b.keys()
        length = math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))
        assert r.shared_people == len(shared)
        assert r.similarity == pytest.approx(sum(a[p] * b[p] for p in shared) / length)
        weights = {p: min(a[p], b[p]) for p in shared}
        gap = sum(w * abs(tones[r.outlet_a, p] / a[p] - tones[r.outlet_b, p] / b[p]) for p, w in weights.items())
        assert r.tone_gap == (pytest.approx(gap / sum(weights.values())) if shared else None)
