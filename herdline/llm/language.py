"""Language identification by lowest cross-entropy under character n-gram models.

Spark counts the character n-grams of all labelled texts. Each language gets a Kneser-Ney model fitted to its counts,
and a bits-per-character threshold above which a text is rejected as matching none of the known languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    median,
    percentile,
    pmod,
    when,
    xxhash64,
)

from herdline.llm.batches import (
    WorkerSingleton,
    map_small_batches,
    map_texts,
    text_chunks,
)
from herdline.llm.columns import PassthroughColumns, column
from herdline.llm.kneser_ney import (
    ALPHABET_BITS,
    character_grams,
    cross_entropies,
    fit_kneser_ney,
)
from herdline.llm.words import as_list
from herdline.runtime.hints import materialize_for_join
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_as_parquet

UNDETERMINED = "und"

_COUNTS = "lang string, held_out boolean, gram string, count bigint"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, bits_per_char double, runner_up_bits double"
# One fold of the labelled texts is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 8
# Total bits by which a text may exceed its threshold, so that one name or typo does not get a short text rejected.
_TOLERANCE_BITS = 40
_DEFAULT_CALIBRATION = (0, ALPHABET_BITS)


@dataclass(frozen=True)
class LanguageModels:
    """A Kneser-Ney model and a (median, threshold) pair in bits per character for each of the sorted ``languages``."""

    order: int
    languages: list[str]
    models: list[list]
    limits: list[tuple[float, float]]


def train_language_models(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    false_rejections: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Train on the full text of every row with a language label and at least one letter, including duplicate rows.

    At most ``max_ngrams`` n-grams are kept across all models, chosen by relative frequency within their language.
    This bounds the size of the collect and the broadcast.

    Rejection thresholds are calibrated on a held-out eighth of the texts, using models fitted to the rest. Each
    language's threshold targets a false rejection rate of ``false_rejections``. Small samples cannot estimate such
    an extreme quantile, so the threshold is at least the midpoint between the median bits per character under the
    language's own model and under the runner-up model.
    """
    examples_df = labelled.select(
        column(lang).cast("string").alias("lang"), column(text).alias("text")
    ).dropna()
    examples_df = examples_df.withColumn(
        "held_out", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    counts_df = materialize_as_parquet(
        map_small_batches(examples_df, partial(_count_ngrams, order), _COUNTS)
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("all"),
            F.sum(when(col("held_out"), 0).otherwise(col("count"))).alias("seen"),
        )
    )
    top_ngrams = (
        _select_top_ngrams(counts_df, max_ngrams)
        .toArrow()
        .sort_by([("lang", "ascending"), ("gram", "ascending")])
    )
    thresholds = _calibrate_thresholds(
        examples_df.filter("held_out"),
        _fit_smoothed_models(top_ngrams, "seen", order),
        false_rejections,
    )
    models = _fit_smoothed_models(top_ngrams, "all", order)
    fallback = max(thresholds.values(), key=max, default=_DEFAULT_CALIBRATION)
    return replace(
        models,
        limits=[thresholds.get(language, fallback) for language in models.languages],
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's language from its full text, returning the ``keep`` columns (default: all) plus:

    - ``lang_pred``: the language with the lowest ``bits_per_char``, with ties broken by name;
    - ``runner_up_bits``: the bits per character under the second-best model;
    - ``rejected``: whether the best model exceeds its threshold by more than the tolerance for one unusual word;
    - ``score``: the confidence from 0 to 1, lower if another language is close and below 0.5 if rejected.

    These overwrite existing columns of the same name. Null texts and texts without letters are labelled ``und`` with
    score 0 and rejected. If ``models`` has no languages, every text is ``und`` but only null or letterless texts are
    rejected. Rows are processed independently, including duplicates, with no shuffle.
    """
    shared = WorkerSingleton(
        docs.sparkSession,
        LanguageModels,
        models.order,
        models.languages,
        models.models,
        models.limits,
    )
    return map_texts(
        docs, text, partial(_predict_languages, shared), _PREDICTION_SCHEMA, keep
    )


def filter_known_languages(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with their original columns unchanged."""
    passthrough = PassthroughColumns(docs, None, ())
    predictions_df = identify_languages(
        docs.select(*passthrough.hidden), models, passthrough.alias_of(text)
    )
    return predictions_df.filter(~col("rejected")).select(*passthrough.restored)


def _select_top_ngrams(counts_df: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` n-grams by relative frequency per language, using a rarity histogram for the cutoff."""
    totals_df = materialize_for_join(
        counts_df.groupBy("lang").agg(F.sum("all").alias("total"))
    )
    rarity = 256 * floor(4 * log2(col("total") / col("all"))) + pmod(
        xxhash64("gram"), lit(256)
    )
    scored_df = counts_df.join(totals_df, "lang").withColumn("rarity", rarity)
    for bucket, bucket_size in sorted(scored_df.groupBy("rarity").count().collect()):
        limit -= bucket_size
        if limit < 0:
            return scored_df.filter(col("rarity") < bucket).select(counts_df.columns)
    return counts_df


def _fit_smoothed_models(
    counts: pa.Table, count_col: str, order: int
) -> LanguageModels:
    """Fit one model per language from ``count_col``, leaving the thresholds uncalibrated."""
    counts = counts.filter(pc.field(count_col) > 0)
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = (
            np.array(as_list(lang_counts["gram"]), f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        models.append(fit_kneser_ney(ngrams, lang_counts[count_col].to_numpy()))
    return LanguageModels(
        order, languages, models, [_DEFAULT_CALIBRATION] * len(languages)
    )


def _calibrate_thresholds(
    held_out_df: DataFrame, models: LanguageModels, false_rejections: float
) -> dict[str, tuple[float, float]]:
    """Return (median bits, threshold) per correctly predicted language. Rounding keeps the percentile state small."""
    best_bits = F.round("bits_per_char", 2)
    runner_up_bits = F.round(coalesce("runner_up_bits", lit(ALPHABET_BITS)), 2)
    midpoint = (median(best_bits) + median(runner_up_bits)) / 2
    correct_df = identify_languages(held_out_df, models, keep=["lang"]).filter(
        col("lang") == col("lang_pred")
    )
    threshold = greatest(
        percentile(best_bits, max(1 - false_rejections, 0.5)) + 0.01, midpoint
    )
    thresholds_df = (
        correct_df.groupBy("lang")
        .agg(median(best_bits).alias("usual"), threshold.alias("limit"))
        .dropna()
    )
    return {row.lang: (row.usual, row.limit) for row in thresholds_df.collect()}


@runs_in_tasks
def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pa.table(batch.select(["lang", "held_out"])).append_column(
            "row", [np.arange(len(batch))]
        )
        for group in (
            labels.group_by(["lang", "held_out"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for _, texts in text_chunks(batch["text"].take(group.pop("row_list"))):
                ngrams = character_grams(texts, order)
                ngram_strings = pa.array(
                    ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                )
                key_columns = {
                    name: pa.repeat(value, len(ngram_strings))
                    for name, value in group.items()
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "gram": ngram_strings,
                        "count": np.bincount(ngrams.ids),
                    }
                )


def _predict_languages(shared: WorkerSingleton, texts: pa.Array) -> list:
    models = shared.get()
    lengths, bits = cross_entropies(models.models, texts, models.order)
    no_letter = lengths == 0
    nulls = [None] * len(texts)
    if not models.languages:
        return [
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            no_letter,
            nulls,
            nulls,
        ]

    best_index = bits.argmin(axis=1)
    sorted_bits = np.sort(bits, axis=1)
    median_bits, threshold = np.array(models.limits)[best_index].T
    # The margin is 0 at the rejection boundary and about 1 for a typical text, which gives a confidence above 99%.
    margin = (
        threshold + _TOLERANCE_BITS / np.maximum(lengths, 1) - sorted_bits[:, 0]
    ) / (threshold - median_bits)
    # Characters are strongly correlated, so scale the evidence by the square root of the length, not linearly.
    posterior = 1 / np.exp2(
        np.sqrt(lengths)[:, None] * (sorted_bits[:, :1] - sorted_bits)
    ).sum(axis=1)
    return [
        np.where(
            no_letter, UNDETERMINED, np.array(models.languages, object)[best_index]
        ),
        np.where(no_letter, 0, posterior * (1 + np.tanh(3 * margin)) / 2),
        no_letter | (margin < 0),
        pa.array(sorted_bits[:, 0], mask=no_letter),
        (
            pa.array(sorted_bits[:, 1], mask=no_letter)
            if len(models.languages) > 1
            else nulls
        ),
    ]
