"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import minhash, mixing, packing, pii, quality
from skyledger.llm.columns import word_count
from skyledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from skyledger.runtime import new_temp_path, scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (five-word shingle similarity >= 0.8), keeping the first document."""
    return minhash.deduplicate_documents(
        docs, minhash.near_duplicates(docs, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped; null text gives a null count."""
    redacted = pii.redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, in training order. Documents with no words are dropped."""
    nested_docs = docs.select(F.struct("*").alias("document"), "source")
    schedule = mixing.build_ramped_schedule(docs, SOURCE_WEIGHTS)
    size = word_count("document.text")
    key = ["document.doc_id", "document.text"]
    return mixing.build_training_mix(
        mixing.assign_positions(nested_docs, schedule, size=size, key=key)
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and sequence position. Repeated rows are packed once per copy."""
    return packing.pack_chunks(
        packing.chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is kept in shared storage."""
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    output_path = new_temp_path(spark, final_name).uri
    with scratch(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
