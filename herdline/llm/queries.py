"""Named queries that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from herdline.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    main_text,
    packing,
    top_k,
    url_rules,
)
from herdline.llm.columns import literal_table
from herdline.llm.tables import read_documents, read_table
from herdline.llm.token_counts import (
    max_prefix_length,
    compute_prefix_token_counts,
    token_count,
)
from herdline.llm.tokenizing import read_tokenizer

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched benchmark items, and the spans to remove."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of strong matches, plus the spans of all matches.

    The span of a strong (non-weak) pattern covers the full match, so an assignment starts at the variable name.
    """
    strong_kinds = [
        pattern.name for pattern in credentials.CREDENTIAL_PATTERNS if not pattern.weak
    ]

    def to_span(secret: Column) -> Column:
        start = when(secret.kind.isin(*strong_kinds), secret.match_start).otherwise(
            secret.start
        )
        order = array_position(
            lit([pattern.name for pattern in credentials.CREDENTIAL_PATTERNS]),
            secret.kind,
        )
        return struct(
            start.alias("start"),
            order.alias("order"),
            secret.kind.alias("kind"),
            secret.end.alias("end"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    findings = credentials.find_credentials(
        read_documents(spark, data_dir), keep=["doc_id"]
    )
    return findings.withColumn(
        "secrets", sort_array(transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*strong_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    vector = top_k.quantise_vector(col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, checksum_only=True
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    config = jaccard.SimilarityConfig(width=3, threshold=0.9)
    return jaccard.cluster_near_duplicates(read_documents(spark, data_dir), config)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, then by ``pattern``. Unmatched pages are allowed."""
    sites = literal_table(spark, SITE_RULES, "host", "path", "verdict")
    patterns = literal_table(
        spark,
        [(pattern, "block") for pattern in url_rules.NON_CONTENT_PATTERNS],
        "pattern",
        "verdict",
    )
    rules = url_rules.compile_site_rules(sites).union(
        url_rules.compile_pattern_rules(patterns)
    )
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(col("rule_kind") == "site", col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == "pattern", col("rule")).alias("pattern"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds the token limit, and how many characters fit."""
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    docs = read_documents(spark, data_dir).select("doc_id", n_bytes, "text")
    counts = col("prefix_tokens")
    return compute_prefix_token_counts(
        docs, read_tokenizer(COUNTING_TOKENIZER), keep=["doc_id", "n_bytes"]
    ).select(
        "doc_id",
        "n_bytes",
        token_count(counts).alias("n_tokens"),
        (token_count(counts) > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a block classifier fitted on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(
        pages, main_text.fit_block_weights(pages), keep=["page_id", "url"]
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    models = language.train_language_models(docs.filter(~held_out))
    flagged_docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    return language.identify_languages(
        flagged_docs, models, keep=["doc_id", "held_out"]
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans to a string, separating fields with colons and spans with commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
