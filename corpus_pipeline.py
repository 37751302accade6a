"""Prepare raw documents for training: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the tables described in `policymill.llm.queries`.
All stages except the last preserve the input columns and accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.llm import decontamination, near_duplicates, pieces
from policymill.llm.documents import exclude_documents
from policymill.llm.queries import load_piece_vocabulary, select_by_quality_labels
from policymill.llm.secret_scan import SecretLedger
from policymill.plans.dataset import load
from policymill.sources.scratch import create_scratch_folder, stage


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using label-based importance resampling. Also drops null and blank texts."""
    selection_df = select_by_quality_labels(spark, docs, sf_dir)
    return exclude_documents(docs, selection_df.where(~F.col("selected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their 5-word shingles and keep one row per cluster, with the smallest ID."""
    groups = near_duplicates.find_near_duplicate_groups(
        docs, shingle_words=5, percent=80, count_links=False
    )
    return near_duplicates.keep_first_per_group(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return exclude_documents(
        docs, decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` for the affected rows. No rows are dropped."""
    ledger = SecretLedger(spark, create_scratch_folder(spark, "secret_ledger"))
    return ledger.redact(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, sampled `piece_ids` (null for null text), `n_pieces` and `lossless` for each row."""
    return pieces.encode(docs, load_piece_vocabulary())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to the shared folder for the next stage to read."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
