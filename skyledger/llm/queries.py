"""Report queries that each run one operator on a full table in a Parquet directory. Results omit the document text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language_model,
    minhash,
    mixing,
    packing,
    pii,
    pivot_index,
    quality,
    sharding,
)
from skyledger.llm.columns import or_empty, word_count
from skyledger.runtime import checkpoint

SOURCE_WEIGHTS = (5, 2, 1)
_COUNTED_KINDS = ("email", "ip", "card", "phone")
_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_N_SHARDS = 24
_ID_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the training mix, ordered by first use."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    scheduled = mixing.assign_positions(
        docs, mixing.build_ramped_schedule(docs, SOURCE_WEIGHTS), key=["doc_id"]
    )
    mix = mixing.build_training_mix(
        scheduled.withColumn("n_uses", F.size("positions")),
        ties=["doc_id"],
        keep_unused=True,
    )
    usage = checkpoint(
        mix.withColumn("size", word_count("text")).drop("text", "source")
    )
    report = usage.filter("coalesce(epoch, 0) = 0").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_uses AS taken",
        "position AS first_position",
    )
    return report.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four context-independent kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.detect_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*_COUNTED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches at a cosine similarity of at least 0.9, and its near-duplicate cluster."""
    return pivot_index.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's trigram and unigram log10 probabilities under a model trained on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = language_model.score_documents(
        read_corpus_table(spark, data_dir), held_out
    )
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of every document chunk after packing into 1024-token sequences."""
    return packing.build_packing_manifest(read_corpus_table(spark, data_dir))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a Jaccard similarity of at least 0.85."""
    return minhash.near_duplicates(
        read_corpus_table(spark, data_dir), threshold=0.85
    ).drop("text_hash")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main measures, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = quality.apply_rules(docs, quality.order_rules(docs), _REPORTED_MEASURES)
    base_failed = quality.TOO_SHORT.rejects(F.col) | quality.REPETITIVE.rejects(F.col)
    return evaluated.select(
        "doc_id", *_REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by row count, with each document's stored size, checksum and position."""
    text_bytes = or_empty("text").cast("binary")
    size = (F.length(text_bytes).cast("long") + _ID_BYTES).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return sharding.assign_shards(docs, _N_SHARDS, key=["doc_id", checksum]).select(
        "doc_id",
        size,
        checksum,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.expr("int(NULL) AS grown_shard"),
    )
