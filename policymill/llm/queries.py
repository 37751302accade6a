"""Predefined queries over a directory containing a `<table>.parquet` for each of these tables.

    documents       doc_id, text, lang, source, n_chars
    labels          doc_id, quality and toxic (0 or 1), for a subset of the documents
    benchmark       item_id, text: test items that must be excluded from training data
    pages           page_id, url, html
    embeddings      vec_id, embedding
    conversations   conv_id, turn, role, text

Vocabulary files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymill.llm import (
    chat,
    decontamination,
    impact_search,
    importance,
    near_duplicates,
    pieces,
    secret_scan,
    url_rules,
    warc,
)
from policymill.llm.documents import ROW_KEY
from policymill.llm.ppm import PpmModel
from policymill.llm.word_model import WordModel
from policymill.operators.joins import join_lookup
from policymill.plans.dataset import RUN_TIME, load
from policymill.sources.scratch import create_scratch_folder

# Default URL rules, as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> pieces.PieceVocabulary:
    """Load the default SentencePiece vocabulary."""
    return pieces.PieceVocabulary.load(
        _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    return pieces.encode(
        load(spark, data_dir, "documents"), load_piece_vocabulary(tokenizer_dir)
    )


def quality_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled document ids, with `wanted` marking high quality. High-quality toxic documents are excluded."""
    is_high_quality = F.col("quality") == 1
    labels = load(spark, data_dir, "labels").where(
        ~(is_high_quality & F.col("toxic").eqNullSafe(1))
    )
    return labels.select("doc_id", is_high_quality.alias("wanted"))


def toxic_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of high-quality toxic documents, which differ from the positive examples only in content."""
    return (
        load(spark, data_dir, "labels")
        .where((F.col("quality") == 1) & (F.col("toxic") == 1))
        .select("doc_id")
    )


def select_by_quality_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Importance-resample documents towards the high-quality examples and away from the toxic ones."""
    examples = quality_examples(spark, data_dir)
    toxic = toxic_examples(spark, data_dir)
    return importance.select_by_example(docs, examples, avoided=toxic)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weights for quality and toxicity, and whether resampling selects it."""
    selection = select_by_quality_labels(
        spark, load(spark, data_dir, "documents"), data_dir
    )
    return selection.select(
        "doc_id", F.col("selected").alias("keep"), "log_weight", "draw", "avoid_weight"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a word unigram baseline.

    Both models are case-insensitive for A-Z. One seventh of the documents are `held_out`, and the rest are used for
    training, including documents with a null id.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_docs = docs.where(~is_held_out)
    word_model = WordModel.fit(train_docs)
    word_scores = word_model.score(docs).withColumnRenamed("score", "base_score")
    ppm_scores = (
        PpmModel.fit(train_docs, lower_case=True).score(docs).dropDuplicates(ROW_KEY)
    )
    return join_lookup(word_scores, ppm_scores, ROW_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(word_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity of 4-word shingles."""
    groups = near_duplicates.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated, and which benchmark items it contains."""
    docs = load(spark, data_dir, "documents")
    return decontamination.flag_contaminated_documents(
        docs, decontamination.find_leaks(docs, load(spark, data_dir, "benchmark"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict, which defaults to allow."""
    rules = spark.range(1).select(
        F.stack(
            F.lit(len(URL_RULES)), *[F.lit(part) for rule in URL_RULES for part in rule]
        )
    )
    return url_rules.apply_url_rules(
        load(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantized in steps of 1/64."""
    vector = impact_search.quantize(F.col("embedding"), 64)
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return impact_search.search_top_k(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build tokens and loss masks for each conversation and speaker, treating that speaker as the assistant."""
    tokenizer = chat.ChatTokenizer.load(
        _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return chat.build_speaker_examples(
        load(spark, data_dir, "conversations"), tokenizer
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules.

    Spans cover the whole match, so the span of an assignment starts at the variable name.
    """
    rules = [replace(rule, whole_match=True) for rule in secret_scan.RULES]
    ledger = secret_scan.SecretLedger(
        spark, create_scratch_folder(spark, "secret_ledger"), rules
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return ledger.scan(load(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and read back the record metadata."""
    warc_dir = create_scratch_folder(spark, "warc")
    warc.write_warc(load(spark, data_dir, "pages"), warc_dir, RUN_TIME)
    records = warc.read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
