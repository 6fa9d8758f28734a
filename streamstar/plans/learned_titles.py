"""Matching titles to catalog games by a model learned from stored search answers.

A search service has already said which game many titles mean. From these
answers a logistic regression learns how a title and the name of its game
differ: edits, missing and added words, numerals. It then judges titles that
were never searched, so they need no request.

Some answers are wrong; a wrong answer makes the true game a counterexample,
which lowers the probabilities a little and is outweighed by the right ones.
Titles whose search found some unrelated game teach what no match looks like.
Most searched titles have an equally spelled game: their other candidates teach
which small differences, like another numeral, mean another game. The model is
measured on the other titles alone, because only such titles are judged.

Candidates come from two joins, never from comparing all pairs: names within
two edits, and names that hold at least half of the title's words. For the
latter a title is looked up by its rarest words alone: one of the first
``n // 2 + 1`` of its ``n`` words must be in every such name.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstar.functions import match_key
from streamstar.operators import TableStore, best_row, edit_distance_join

MAX_EDITS = 2
#: One in so many example titles is kept out of training to measure the model.
HELD_OUT_FOLD = 5
MODEL = "title_model"
QUALITY = "title_model_quality"
FEATURES = ["edits", "edit_share", "missing_words", "added_words", "common_share", "other_numerals", "popularity"]
_NUMERAL = r"^([0-9]+|[ivx]+)s?$"


def _words(key: Column | str) -> Column:
    return F.array_distinct(F.filter(F.split(key, r"\+"), lambda word: word != ""))


def _numerals(words: Column) -> Column:
    return F.transform(F.filter(words, lambda word: word.rlike(_NUMERAL)), lambda word: F.regexp_replace(word, "s$", ""))


def games_by_name(catalog: DataFrame) -> DataFrame:
    """One game for each catalog key among those with a slug: most ratings, then smallest id."""
    games = (catalog.where("slug IS NOT NULL AND name IS NOT NULL")
             .select(match_key("name").alias("name_key"), "id", "ratings_count"))
    return best_row(games, ["name_key"], [F.desc_nulls_last("ratings_count"), F.asc_nulls_last("id")])


def candidate_pairs(title_keys: DataFrame, games: DataFrame) -> DataFrame:
    """``title_key`` with every ``name_key`` within ``MAX_EDITS`` or holding half of its words."""
    names = games.select("name_key")
    near = edit_distance_join(title_keys, [], "title_key", names, [], "name_key", MAX_EDITS).select("title_key", "name_key")
    name_words = names.select("name_key", F.explode(_words("name_key")).alias("word"))
    frequency = name_words.groupBy("word").agg(F.count("*").alias("n"))
    title_words = title_keys.select("title_key", F.explode(_words("title_key")).alias("word"))
    rarest = (title_words.join(frequency, "word", "left").groupBy("title_key")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("words"))
              .select("title_key", F.explode(F.slice("words", F.lit(1), F.floor(F.size("words") / 2).cast("int") + 1)).alias("rare"))
              .select("title_key", "rare.word"))
    common = F.size(F.array_intersect(_words("title_key"), _words("name_key")))
    half = rarest.join(name_words, "word").select("title_key", "name_key").where(common * 2 >= F.size(_words("title_key")))
    return near.unionByName(half).distinct()


def with_features(pairs: DataFrame, games: DataFrame) -> DataFrame:
    """Candidate pairs with their game and the numbers that the model reads."""
    title, name = _words("title_key"), _words("name_key")
    edits = F.levenshtein("title_key", "name_key")
    common = F.size(F.array_intersect(title, name))
    rows = pairs.join(games, "name_key").select(
        "title_key", "name_key", "id", "ratings_count",
        F.least(edits, F.lit(10)).cast("double").alias("edits"),
        (edits / F.greatest(F.char_length("title_key"), F.char_length("name_key"))).alias("edit_share"),
        (F.size(title) - common).cast("double").alias("missing_words"), (F.size(name) - common).cast("double").alias("added_words"),
        F.coalesce(F.try_divide(common, F.size(F.array_union(title, name))), F.lit(0.0)).alias("common_share"),
        (~_numerals(title).eqNullSafe(_numerals(name))).cast("double").alias("other_numerals"),
        F.log1p(F.greatest(F.coalesce("ratings_count", F.lit(0)), F.lit(0))).alias("popularity"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _judged(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """The likeliest game of each title key, if it is likelier right than wrong."""
    scored = model.transform(pairs).withColumn("score", vector_to_array("probability")[1]).where("score >= 0.5")
    order = [F.desc("score"), F.desc_nulls_last("ratings_count"), F.asc_nulls_last("id")]
    return best_row(scored.select("title_key", "name_key", "id", "ratings_count", "score"), ["title_key"], order)


def example_titles(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Searched titles with the name of the game that was found and whether a game is spelled alike.

    ``answers`` holds ``title`` and ``game_id``. Titles that share a key count once.
    """
    known = catalog.where("name IS NOT NULL").select(F.col("id").cast("string").alias("game_id"), match_key("name").alias("found_key"))
    examples = (answers.join(known, "game_id").groupBy(match_key("title").alias("title_key"))
                .agg(F.min("found_key").alias("found_key")))
    alike = games_by_name(catalog).select(F.col("name_key").alias("title_key"), F.lit(True).alias("alike"))
    return examples.join(alike, "title_key", "left").withColumn("alike", F.coalesce("alike", F.lit(False)))


def learn_title_model(store: TableStore, answers: DataFrame, catalog: DataFrame) -> str | None:
    """Train the model on most examples, measure it on the others, and store it.

    The quality table holds the number of held-out examples with a game among
    their candidates, the titles matched, those matched as the service did, and
    ``precision`` and ``recall``. Without examples both of matches and of others
    nothing can be learned; then no model is published and None is returned.
    """
    games = games_by_name(catalog)
    examples = example_titles(answers, catalog)
    pairs = (with_features(candidate_pairs(examples.select("title_key"), games), games).join(examples, "title_key")
             .withColumn("label", (F.col("name_key") == F.col("found_key")).cast("double"))
             .withColumn("held_out", ~F.col("alike") & (F.crc32(F.col("title_key").cast("binary")) % HELD_OUT_FOLD == 0)))
    pairs = store.read("title_examples", store.write("title_examples", pairs, publish=False))
    train = pairs.where("NOT held_out")
    if train.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(train)
    held_out = pairs.where("held_out")
    judged = _judged(model, held_out).join(examples, "title_key")
    right = held_out.where("label = 1").select("title_key").distinct()
    quality = (judged.agg(F.count("*").alias("n_matched"), F.count_if(F.col("name_key") == F.col("found_key")).alias("n_right"))
               .crossJoin(right.agg(F.count("*").alias("n_examples")))
               .select("n_examples", "n_matched", "n_right", F.try_divide("n_right", "n_matched").alias("precision"),
                       F.try_divide("n_right", "n_examples").alias("recall")))
    versions = {QUALITY: store.write(QUALITY, quality, publish=False), MODEL: store.new_version()}
    model.write().save(store.path(MODEL, versions[MODEL]))
    store.publish_many(versions)
    return versions[MODEL]


def match_titles(store: TableStore, titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(game_title, game_id, score) for titles of which the stored model finds a likely game."""
    if not store.exists(MODEL):
        return store.spark.createDataFrame([], "game_title string, game_id string, score double")
    games = games_by_name(catalog)
    keyed = titles.select("game_title", match_key("game_title").alias("title_key"))
    pairs = candidate_pairs(keyed.select("title_key").distinct(), games)
    judged = _judged(LogisticRegressionModel.load(store.path(MODEL)), with_features(pairs, games))
    return keyed.join(judged, "title_key").select("game_title", F.col("id").cast("string").alias("game_id"), "score")
