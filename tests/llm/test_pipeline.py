import pytest

import corpus_pipeline
from footfall.sources.scratch import materialize
from tests.llm.corpus import frame, random_text, with_conflicting_columns

FOOTER = random_text(900, 12)
QUESTION = random_text(901, 14)


def write_corpus(spark, output_dir, docs, labels):
    metadata_exprs = [
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    docs_df = frame(spark, docs).selectExpr("*", *metadata_exprs)
    with_conflicting_columns(docs_df).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    frame(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture
def planted(spark, tmp_path):
    # "Zorblax" is a synthetic toxic term.
    docs = [
        (seed, random_text(seed, 30) + " zorblax" * (seed % 4 == 0))
        for seed in range(100)
    ]
    docs += [
        (100, f"{random_text(100, 30)}\n{FOOTER}"),
        (101, f"{random_text(101, 30)}\n{FOOTER}"),
        (102, random_text(1, 30)),
    ]
    docs += [
        (103, random_text(2, 30).replace(" ", "  ")),
        (104, f"{random_text(104, 30)} {QUESTION}"),
    ]
    docs += [
        (105, None),
        (106, ""),
        (107, random_text(107, 60_000)),
        (None, random_text(108, 30)),
        docs[3],
    ]
    return write_corpus(
        spark, tmp_path, docs, [(seed, int(seed % 4 == 0)) for seed in range(80)]
    )


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids_by_stage[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids_by_stage == {
        "toxicity": list(range(0, 100, 4)),
        "line_dedup": [102],
        "simhash_near_dedup": [3, 103, 106],
        "benchmark_decontamination": [104],
    }
    assert docs_df.where("doc_id = 101").select("text", "n_chars").first() == (
        random_text(101, 30),
        len(random_text(101, 30)),
    )
    packed_df = corpus_pipeline.pack(spark, docs_df, planted)
    assert set(packed_df.select("doc_id").collect()) == set(
        docs_df.select("doc_id").collect()
    )


def test_line_dedup_stage_removes_short_boilerplate(spark, tmp_path):
    # The boilerplate is synthetic.
    docs_df = frame(
        spark,
        [
            (1, "one\nShare this\ntwo"),
            (2, "three\nShare this\nfour"),
            (3, "Share this"),
        ],
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert sorted(deduped_df.collect()) == [
        (1, "one\nShare this\ntwo", 18),
        (2, "three\nfour", 10),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
