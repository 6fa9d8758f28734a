"""Game enrichment from stored search-service answers.

The search service is never called from a job: its answers are stored as rows
(title, status, body, fetched_at) and read here like any other table. For each
title only its latest answer counts. An answer yields a game only when the
status is 200, the body is a JSON object with a numeric count above zero and a
non-empty results array, and the first result has both an id and a slug; the
service's order is trusted, with no similarity check and no fallback to a
later result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions.json_hits import parse_answer, parse_hit
from streamstar.operators import best_row
from streamstar.plans.enrichment import games_from_title_pairs, usable_titles


def _answers(responses: DataFrame) -> DataFrame:
    parsed = responses.withColumn("_answer", parse_answer(F.col("body")))
    count = F.col("_answer.count")
    results = F.col("_answer.results")
    usable = count.isNotNull() & results.isNotNull()
    outcome = (F.when(F.col("status") != 200, "http_error")
               .when(F.col("body").isNull() | ~usable, "unparsable")
               .when((count == 0) | (F.size(results) == 0), "empty")
               .otherwise("ok"))
    return parsed.withColumn("outcome", outcome)


def scan_search_responses(responses: DataFrame) -> DataFrame:
    """(title, fetched_at, status, outcome, hit_count) per stored answer."""
    answers = _answers(responses)
    return answers.select(
        "title", "fetched_at", "status", "outcome",
        F.when(F.col("outcome").isin("ok", "empty"), F.size("_answer.results"))
        .cast("int").alias("hit_count"))


def search_response_hits(responses: DataFrame) -> DataFrame:
    """Every hit of every readable 200 answer, typed, with its 1-based position."""
    answers = _answers(responses).where(
        (F.col("status") == 200) & F.col("_answer.results").isNotNull())
    hits = answers.select("title", "fetched_at",
                          F.posexplode("_answer.results").alias("_pos", "_hit"))
    return hits.select("title", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"),
                       parse_hit(F.col("_hit")).alias("h")).select(
        "title", "fetched_at", "position", "h.id", "h.slug", "h.name", "h.released",
        "h.rating", "h.ratings_count")


def latest_answers(responses: DataFrame) -> DataFrame:
    """The latest stored answer of every title."""
    return best_row(responses, ["title"], [F.desc("fetched_at")])


def first_hits(responses: DataFrame) -> DataFrame:
    """Per title of the answers: its hit fields (NULL without a usable hit)."""
    latest = _answers(latest_answers(responses))
    results = F.col("_answer.results")
    gives_hit = ((F.col("status") == 200) & (F.col("_answer.count") > 0)
                 & results.isNotNull() & (F.size(results) > 0))
    first = F.when(gives_hit, parse_hit(F.element_at(results, 1)))
    rows = latest.select("title", first.alias("h"))
    valid = F.col("h.id").isNotNull() & F.col("h.slug").isNotNull()
    return rows.select("title", *[F.when(valid, F.col(f"h.{f}")).alias(f) for f in
                                  ["id", "slug", "name", "released", "rating", "ratings_count"]])


def first_hit_per_title(responses: DataFrame) -> DataFrame:
    """(title, game_id, game_slug) per distinct searched title."""
    return first_hits(responses).select(
        "title", F.col("id").cast("string").alias("game_id"), F.col("slug").alias("game_slug"))


def title_answers(staging: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct usable staging titles with their first-hit fields (left join)."""
    return (usable_titles(staging)
            .join(first_hits(responses).withColumnRenamed("title", "game_title"),
                  "game_title", "left"))


def build_games_from_responses(staging: DataFrame, responses: DataFrame) -> DataFrame:
    """The games dimension from each usable title's latest stored answer."""
    hits = title_answers(staging, responses).where(F.col("id").isNotNull())
    return games_from_title_pairs(hits)
