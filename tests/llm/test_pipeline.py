"""Test the pipeline on the sample documents, with a synthetic test case for each stage."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tabwright.llm.tables import materialize
from tabwright.sources.tables import read_table
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

CLEAN, JUNK, ORIGINAL, COPY, NEAR_COPY, LEAK, *WITH_BANNER = range(10**6, 10**6 + 10)
BANNER = "Subscribe to our newsletter and get issue {} for free"


def make_synthetic_texts(data_dir: str) -> dict[int, str]:
    """Generate texts from randomly sampled benchmark words so they resemble the sample corpus."""
    benchmark_texts = [
        text for (text,) in read_sample_rows(data_dir, "benchmark", "text")
    ]
    words = " ".join(benchmark_texts).split()
    rng = random.Random(0)

    def generate_text() -> str:
        return "\n".join(" ".join(rng.sample(words, 45)) for _ in range(5))

    original = generate_text()
    return {
        CLEAN: generate_text(),
        JUNK: "Buy " * 300,
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} indeed",
        LEAK: f"{generate_text()} {benchmark_texts[0].replace(chr(10), ' ')} {generate_text()}",
        **{
            doc_id: f"{generate_text()}\n{BANNER.format(doc_id)}"
            for doc_id in WITH_BANNER
        },
    }


def test_each_stage_removes_only_its_target_content(spark, tables):
    synthetic_texts = make_synthetic_texts(tables)
    rows = [
        *synthetic_texts.items(),
        (CLEAN, synthetic_texts[CLEAN]),
        (-1, None),
        (-2, ""),
        (None, "No id."),
    ]
    synthetic_df = spark.createDataFrame(rows, "doc_id long, text string")
    sample_df = read_table(spark, tables, "documents")
    docs = with_conflicting_columns(
        sample_df.unionByName(synthetic_df, allowMissingColumns=True)
    )
    expected_dtypes, remaining_ids = docs.dtypes, set(synthetic_texts)

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [{JUNK}, set(), {COPY, NEAR_COPY}, {LEAK}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, tables)),
            remaining_ids - removed_ids,
        )
        actual_rows = (
            docs.filter(f"doc_id >= {CLEAN}").select("doc_id", "text").collect()
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in actual_rows} == remaining_ids
        )
    expected_rows = [
        (doc_id, synthetic_texts[doc_id].split("\nSubscribe")[0])
        for doc_id in sorted(remaining_ids)
    ]
    assert sorted(map(tuple, actual_rows)) == expected_rows

    encoded = encode(spark, docs, tables).collect()
    assert len(encoded) == docs.count() > sample_df.count() / 2
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_empty_documents_table_returns_no_rows(spark, tables, tmp_path):
    schema = pq.read_schema(f"{tables}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{tables}/{name}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
