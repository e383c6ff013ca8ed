"""Jobs that run each operator over a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tabwright.llm import warc
from tabwright.llm.archive import Archive
from tabwright.llm.bpe import BytePairTokenizer, ids_digest
from tabwright.llm.decontamination import PositionalIndex
from tabwright.llm.jaccard import JaccardJoin
from tabwright.llm.language import with_languages
from tabwright.llm.license_rules import PLAIN_NAME_RULES
from tabwright.llm.licenses import LicenseScanner
from tabwright.llm.line_templates import LineTemplateMiner
from tabwright.llm.main_text import MainTextExtractor
from tabwright.llm.neighbours import PermutationIndex
from tabwright.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from tabwright.sources.outputs import publish
from tabwright.sources.tables import read_table

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_QUERY_ID_STRIDE = 50


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(width=3, similarity=0.9).components(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the 80% training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality(docs, data_dir).score("text").alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    text = MainTextExtractor.from_examples(spark).main_text("html").alias("text")
    extracted = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = load_tokenizer(spark, ranks)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with the benchmark."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return index.contamination(read_table(spark, data_dir, "benchmark")).selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_languages(
        docs.select("doc_id", "text"), docs.filter(~is_held_out())
    )
    return predictions.withColumn("held_out", is_held_out()).selectExpr(
        *("doc_id", "held_out", "found.lang AS lang_pred", "found.confidence AS score"),
        *("found.rejected", "found.bits AS bits_per_character"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in three or more documents."""
    return LineTemplateMiner().drop_recurring(
        read_table(spark, data_dir, "documents"), "n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % _QUERY_ID_STRIDE == 0)
    return PermutationIndex.build(vectors).search(queries, k=5)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and locate mentions of the MIT, Apache and GPL families."""
    matches = LicenseScanner(pinned=PLAIN_NAME_RULES).scan(
        read_table(spark, data_dir, "documents")
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    all_matches = concat("pinned", "detections")
    return matches.select(
        "doc_id",
        "n_words",
        size("pinned").cast("long").alias("n_base"),
        array_min("pinned.first_word").cast("long").alias("first_word"),
        array_max("pinned.first_word").cast("long").alias("last_word"),
        format_labels(col("pinned.label")).alias("base_labels"),
        format_labels(all_matches["label"]).alias("labels"),
        coalesce(array_max(all_matches["confidence"]), lit(0.0)).alias("score"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all web pages, export them as WARC files and summarize the exported records.

    Publishes the content-addressed ``archive`` and a ``warc`` directory with the exported files.
    """
    with publish(spark, output_dir) as output:
        archive = Archive.of_pages(
            read_table(spark, data_dir, "pages"), output.path_of("archive")
        )
        warc.write_warc(archive.records(), output.path_of("warc"))
    return warc.describe_records(warc.read_warc(spark, output.path_of("warc")))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split. Null ids are always held out."""
    return expr("nvl(crc32(string(doc_id)) % 5 = 0, true)")


def fit_quality(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the labels in ``data_dir``, excluding the holdout split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def load_tokenizer(spark: SparkSession, ranks: str | None = None) -> BytePairTokenizer:
    """Load a tokenizer from ``ranks``, or from the default file in the local ``TOKENIZER_DIR``."""
    path = (
        ranks
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
    )
    return BytePairTokenizer.load(spark, path)
