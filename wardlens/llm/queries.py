"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wardlens.llm import (
    decontamination,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from wardlens.llm.batches import utf8
from wardlens.llm.tokenizing import read_tokenizer
from wardlens.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.where(~quality.is_held_out()))


def fit_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Learn secret formats from credentials in the corpus and from public token layouts."""
    public = secret_scan.generate_public_examples(docs.sparkSession)
    model = secret_scan.learn_secret_model(
        secret_scan.extract_corpus_examples(docs).union(public)
    )
    return secret_scan.learn_ordinary_candidates(docs, model)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 400 bytes."""
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    components = simhash.find_near_duplicate_components(
        read_corpus_table(spark, data_dir)
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = packing.tokenize_into_pieces(
        read_corpus_table(spark, data_dir), read_tokenizer(WORD_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and overlap scores."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    checked = decontamination.find_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )
    return checked.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    scored = quality.score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches.

    Spans cover the full match, so an assignment runs from its name to the end of its value.
    """
    docs = read_corpus_table(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_match(span: Column, index: Column) -> Column:
        start = span.start - span.lead
        text = concat_ws(":", span.kind, start, span.end)
        return struct(start, span.score.isNotNull(), index, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_match))["text"], ",")

    return secret_scan.find_secrets(docs, fit_secret_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return sharding.assign_shards(doc_metadata).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_corpus_table(spark, data_dir)
    counts = token_counts.count_tokens(docs, read_tokenizer(BYTE_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
