"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns, and their logic depends only on ``doc_id`` and ``text``. Texts are never truncated, and
empty input produces empty output.

Null text is scored as an empty string; if it passes the quality filter, no later stage drops it.
Rows with a null id are never considered duplicates. Duplicate rows are processed identically until
the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.jaccard import JaccardJoin
from tabwright.llm.jobs import fit_quality, load_tokenizer
from tabwright.llm.line_templates import LineTemplateMiner
from tabwright.llm.tables import materialize
from tabwright.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return fit_quality(docs, sf_dir).keep_good(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and update ``n_chars``."""
    return LineTemplateMiner().drop_recurring(docs, length="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return JaccardJoin(width=5, similarity=0.8).drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no tokens."""
    round_trip = load_tokenizer(spark).round_trip("text").alias("trip")
    return docs.select("doc_id", "text", round_trip).selectExpr(
        *("doc_id", "bigint(size(trip.ids)) AS n_tokens", "trip.ids AS token_ids"),
        "trip.decoded = binary(nvl(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
