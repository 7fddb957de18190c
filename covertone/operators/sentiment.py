"""Lexicon-based polarity and subjectivity of texts.

Rules: lower-cased text, tokens as for entity spans. A hit is a token that is a
lexicon word (scores = means over the word's senses). An intensifier just
before a hit multiplies both scores (clamped to [-1, 1] and [0, 1]); a negator
just before the hit, or just before that intensifier, multiplies polarity by
-0.5. A text's scores are the means over its hits, (0.0, 0.0) without hits.

Tokens are exploded with their two predecessors and looked up in the
(size-checked, broadcast) lexicon; the per-text means are an aggregation on the
text's own columns, which texts keyed by ``post_id`` are already partitioned
by, so scoring adds no shuffle and needs no join back to the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertone.functions.text import indices, tokens
from covertone.sources.tables import broadcast_if_small


def lexicon_entries(lexicon: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(words, intensifiers, negators), each unique on ``word``."""
    words = (lexicon.where(F.col("kind") == "word").groupBy("word")
             .agg(F.avg("polarity").alias("w_pol"), F.avg("subjectivity").alias("w_subj")))
    boosts = (lexicon.where(F.col("kind") == "intensifier").groupBy("word")
              .agg(F.avg("intensity").alias("factor")))
    negators = lexicon.where(F.col("kind") == "negator").select("word").distinct()
    return words, boosts, negators


def lower_tokens(text) -> "F.Column":
    return tokens(F.lower(text))


def _scored_tokens(texts: DataFrame, lexicon: DataFrame, keys: list[str],
                   text_col: str = "text") -> DataFrame:
    """Hit tokens with their adjusted ``pol``/``subj``, plus one placeholder row
    (``hit`` false) per text, so every text keeps a row."""
    words, boosts, negators = lexicon_entries(lexicon)
    words = broadcast_if_small(words, bounded_by=lexicon)
    boosts = broadcast_if_small(boosts, bounded_by=lexicon)
    negators = broadcast_if_small(negators, bounded_by=lexicon)

    toks = F.col("_t")
    neighbours = F.transform(
        indices(toks),
        lambda i: F.struct(i.alias("pos"), toks[i].alias("tok"),
                           F.get(toks, i - 1).alias("prev1"),
                           F.get(toks, i - 2).alias("prev2")))
    exploded = (texts.select(*keys, lower_tokens(F.col(text_col)).alias("_t"))
                .select(*keys, F.explode_outer(neighbours).alias("_x"))
                .select(*keys, "_x.pos", "_x.tok", "_x.prev1", "_x.prev2"))
    hits = exploded.join(words.withColumnRenamed("word", "tok"), "tok", "left")
    is_hit = F.col("w_pol").isNotNull() | F.col("w_subj").isNotNull()
    # Keep hits, plus one placeholder row per text so texts without hits still
    # get their (0, 0) scores; the neighbour lookups below then run on few rows.
    hits = hits.where(is_hit | F.col("pos").isNull() | (F.col("pos") == 0))
    hits = hits.select(*keys, "w_pol", "w_subj", is_hit.alias("hit"),
                       F.when(is_hit, F.col("prev1")).alias("prev1"),
                       F.when(is_hit, F.col("prev2")).alias("prev2"))
    hits = hits.join(boosts.withColumnRenamed("word", "prev1"), "prev1", "left")
    hits = hits.join(negators.select(F.col("word").alias("prev1"), F.lit(True).alias("neg1")),
                     "prev1", "left")
    hits = hits.join(negators.select(F.col("word").alias("prev2"), F.lit(True).alias("neg2")),
                     "prev2", "left")

    boosted = F.col("factor").isNotNull()
    pol = F.when(boosted, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("w_pol") * F.col("factor")))) \
        .otherwise(F.col("w_pol"))
    subj = F.when(boosted, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("w_subj") * F.col("factor")))) \
        .otherwise(F.col("w_subj"))
    negated = F.coalesce(F.col("neg1"), F.lit(False)) | (boosted & F.coalesce(F.col("neg2"), F.lit(False)))
    pol = F.when(negated, pol * F.lit(-0.5)).otherwise(pol)
    return hits.select(*keys, "hit", F.when(F.col("hit"), pol).alias("pol"),
                       F.when(F.col("hit"), subj).alias("subj"))


def score_texts(texts: DataFrame, lexicon: DataFrame, keys: list[str],
                text_col: str = "text") -> DataFrame:
    """Each text's carried columns with ``polarity``, ``subjectivity`` and ``hits``.

    ``texts`` must be unique on ``keys``; every other column but the text is
    carried. Tokens are aggregated back per text without a join to the texts,
    and texts keyed by ``post_id`` are already partitioned by it.
    """
    carried = [c for c in texts.columns if c != text_col]
    scored = _scored_tokens(texts, lexicon, carried, text_col)
    return scored.groupBy(*carried).agg(
        F.coalesce(F.avg("pol"), F.lit(0.0)).alias("polarity"),
        F.coalesce(F.avg("subj"), F.lit(0.0)).alias("subjectivity"),
        F.count_if(F.col("hit")).cast("long").alias("hits"))


def lexicon_coverage(texts: DataFrame, scores: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per outlet: posts, posts without hits, letter tokens, lexicon-word tokens, their share."""
    words, _, _ = lexicon_entries(lexicon)
    words = broadcast_if_small(words.select("word"), bounded_by=lexicon)
    toks = (texts.select("outlet", "post_id", F.explode(lower_tokens(F.col("text"))).alias("word"))
            .where(F.col("word").rlike(r"\p{L}")))
    tok_counts = toks.join(words.select("word", F.lit(1).alias("is_word")), "word", "left") \
        .groupBy("outlet").agg(F.count(F.lit(1)).alias("tokens"),
                               F.count("is_word").alias("hit_tokens"))
    post_counts = scores.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("hits") == 0).alias("no_hit_posts"))
    out = post_counts.join(tok_counts, "outlet", "left")
    return out.select(
        "outlet", "posts", "no_hit_posts",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("hit_tokens", F.lit(0)).cast("long").alias("hit_tokens"),
        F.try_divide(F.col("hit_tokens").cast("double"), F.col("tokens")).alias("hit_share"))
