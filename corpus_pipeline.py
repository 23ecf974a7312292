"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, whatever their names. Every stage accepts nulls in any column, duplicate rows and
empty input; see each docstring for how they are handled. Text is never truncated, apart from the content that a
stage is designed to remove.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from herdline.llm import credentials, decontamination, jaccard, language, packing
from herdline.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from herdline.llm.tables import read_documents, read_table
from herdline.llm.tokenizing import read_tokenizer
from herdline.runtime.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop documents that match none of them.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified like any other, and
    duplicate rows are kept or dropped together. If no document is labelled, all that contain a letter are kept.
    """
    return language.filter_known_languages(docs, language.train_language_models(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity (80% on five-word shingles) and keep the smallest id per cluster.

    Null ids sort last, duplicate rows collapse to one, and texts without words never match as near-duplicates.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove overlapping passages from the rest.

    Null and empty texts are left unchanged, and duplicate rows are treated identically.
    """
    return _refresh_char_counts(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and their associated parts. No rows are dropped, and null text stays null."""
    return _refresh_char_counts(credentials.redact_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence.

    Every input row is packed. Null or empty text produces only the end-of-document token.
    """
    chunks = packing.pack_documents(
        docs, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
