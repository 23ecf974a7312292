"""Fuzzy matching and label prediction for commodity strings missing from the lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline,
    levenshtein,
    lit,
    log1p,
    lower,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from herdline.functions.keys import commodity_description
from herdline.operators.joins import attach_table_as_array, salted_join
from herdline.runtime.hints import broadcast_if_small
from herdline.runtime.workspace import checkpoint_table, materialize_as_parquet

EXCLUDED = "excluded"

# Most unmapped strings are typos, which a search bounded by this edit distance finds at a tenth of the cost.
_SMALL_EDIT_DISTANCE = 3


def find_nearest_lookup_keys(
    unmapped: DataFrame, lookup: DataFrame, block_rows: int = 1000
) -> DataFrame:
    """Match each distinct ``commodity`` to the nearest lookup key by case-insensitive Levenshtein distance.

    Adds ``nearest_commodity``, ``suggested_label`` and ``edit_distance``. Ties go to the key that sorts first.
    """

    def find_best_match(max_edits: int | None) -> Column:
        def score_entry(entry: Column) -> Column:
            distance = levenshtein("text", entry.text, max_edits).alias("distance")
            return struct(
                distance, entry.commodity.alias("commodity"), entry.label.alias("label")
            )

        return array_min(
            F.filter(
                transform("entries", score_entry),
                lambda candidate: candidate.distance >= 0,
            )
        )

    text = lower("commodity").alias("text")
    entries = lookup.select("commodity", col("commodity_label").alias("label"), text)
    # The input is small but CPU-intensive to match, so partition by core count rather than by data size.
    texts = unmapped.repartition(
        unmapped.sparkSession.sparkContext.defaultParallelism, xxhash64("commodity")
    )
    return (
        attach_table_as_array(texts.select("*", text), entries, "entries", block_rows)
        .withColumn(
            "found",
            coalesce(find_best_match(_SMALL_EDIT_DISTANCE), find_best_match(None)),
        )
        .groupBy(*unmapped.columns)
        .agg(F.min("found").alias("found"))
        .select(
            *unmapped.columns,
            col("found.commodity").alias("nearest_commodity"),
            col("found.label").alias("suggested_label"),
            col("found.distance").alias("edit_distance"),
        )
    )


def find_unambiguous_corrections(
    unmapped: DataFrame, lookup: DataFrame, max_edits: int
) -> DataFrame:
    """Map each distinct ``commodity`` to its ``nearest_commodity`` within ``max_edits``, ignoring case; drop ties."""
    entries = lookup.select(
        col("commodity").alias("entry"), lower("commodity").alias("entry_text")
    )
    return (
        attach_table_as_array(
            unmapped.select("commodity", lower("commodity").alias("text")),
            entries,
            "entries",
        )
        .select("commodity", "text", inline("entries"))
        .withColumn("edits", levenshtein("text", "entry_text", max_edits))
        .filter(col("edits") >= 0)
        .groupBy("commodity", "edits")
        .agg(when(count("*") == 1, F.min("entry")).alias("only_entry"))
        .groupBy("commodity")
        .agg(min_by("only_entry", "edits").alias("nearest_commodity"))
        .dropna()
    )


def train_label_model(lookup: DataFrame) -> DataFrame:
    """Build a nearest-neighbour model from TF-IDF weighted character trigrams of the lookup descriptions.

    Returns one row per ``example`` and ``trigram``. Summing the weights of the trigrams that a text shares with
    an example gives their cosine similarity, scaled by a factor that is the same for every example.
    """
    label = coalesce("commodity_label", lit(EXCLUDED)).alias("label")
    trigrams = _explode_trigrams(
        lookup.select(
            col("commodity").alias("example"), label, _normalized_description()
        )
    )
    num_examples = lookup.agg(count("*")).scalar()
    squared_idf = (
        trigrams.groupBy("trigram")
        .count()
        .select("trigram", F.pow(log1p(num_examples / col("count")), 2).alias("rarity"))
    )
    weighted_trigrams = trigrams.join(squared_idf, "trigram")
    norms = weighted_trigrams.groupBy("example").agg(
        sqrt(F.sum("rarity")).alias("norm")
    )
    weight = (col("rarity") / col("norm")).alias("weight")
    return weighted_trigrams.join(norms, "example").select(
        "trigram",
        "example",
        "label",
        col("num_trigrams").alias("example_trigrams"),
        weight,
    )


def predict_labels(unmapped: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_label`` for each ``commodity`` based only on its description, ignoring case.

    ``confidence`` is the Dice coefficient between its trigrams and those of the most similar example.
    A description that shares no trigram with any example has confidence 0 and falls back to ``EXCLUDED``
    if the model contains that class.
    """
    texts = checkpoint_table(
        unmapped.select("*", _normalized_description()).withColumn(
            "text_id", md5("description")
        )
    )
    model = materialize_as_parquet(model)
    fallback_label = model.agg(
        min_by("label", struct(col("label") != EXCLUDED, "label"))
    ).scalar()
    dice_coefficient = count("*") * 2 / (col("num_trigrams") + col("example_trigrams"))
    predictions = (
        _explode_trigrams(texts.select("text_id", "description").distinct())
        .join(broadcast_if_small(model), "trigram")
        .groupBy("text_id", "num_trigrams", "example", "example_trigrams", "label")
        .agg(
            F.round(F.sum("weight"), 9).alias("similarity"),
            dice_coefficient.alias("confidence"),
        )
        .groupBy("text_id")
        .agg(F.max(struct("similarity", "confidence", "label")).alias("best"))
    )
    return salted_join(texts, predictions, ["text_id"], "left").select(
        *unmapped.columns,
        coalesce("best.label", fallback_label).alias("predicted_label"),
        coalesce("best.confidence", lit(0.0)).alias("confidence"),
    )


def _normalized_description() -> Column:
    """Return the commodity description in upper case, with single spaces around and between its words."""
    # Lowercasing before uppercasing also normalizes letters that have two forms in either case.
    case_folded = upper(
        regexp_replace(lower(commodity_description("commodity")), r"\p{M}", "")
    )
    padded = concat(lit(" "), case_folded, lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{N}<>=]+", " ").alias("description")


def _explode_trigrams(texts: DataFrame) -> DataFrame:
    """Explode ``description`` into one row per distinct ``trigram``, with their count in ``num_trigrams``."""
    distinct_trigrams = array_distinct(
        regexp_extract_all("description", lit("(?=(...))."), 1)
    )
    return (
        texts.withColumn("trigrams", distinct_trigrams)
        .withColumn("num_trigrams", size("trigrams"))
        .withColumn("trigram", explode_outer("trigrams"))
        .drop("description", "trigrams")
    )
