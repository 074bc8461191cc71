import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import plans
from footfall.llm.char_grams import sample_per_label
from footfall.llm.language import train_language_model
from footfall.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    stored,
    with_conflicting_columns,
)

OTHER_ALPHABET = str.maketrans("abcdefghé", "nopqrstuü")


def test_language_accuracy_on_held_out_documents(spark, site):
    rows = {row.doc_id: row for row in plans.predicted_languages(spark, site).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in rows.values()
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    held_out = [
        (rows[doc["doc_id"]], doc["lang"])
        for doc in stored(site)
        if rows[doc["doc_id"]].held_out
    ]
    assert np.mean([row.lang_pred == lang for row, lang in held_out]) >= 0.98
    assert np.mean([row.lang_accepted == lang for row, lang in held_out]) >= 0.95


def test_language_model_handles_edge_cases_and_unknown_script(spark):
    examples = [(seed, random_text(seed, 20 + seed), "one") for seed in range(30)]
    examples += [
        (None, random_text(seed, 40).translate(OTHER_ALPHABET), "two")
        for seed in range(30)
    ] * 2
    examples += [
        (50, "unlabelled", None),
        (51, None, "void"),
        (52, "123", "void"),
        (53, "ωω", "lone"),
    ]
    train_df = with_conflicting_columns(
        spark.createDataFrame(examples, "doc_id BIGINT, text STRING, lang STRING")
    )
    model = train_language_model(train_df, clusters=3, examples_per_language=20)
    assert (
        set(model.languages) == {"one", "two", "lone"}
        and model.languages.count("one") > 1
    )

    texts = [
        *EDGE_CASE_TEXTS,
        random_text(99, 200_000),
        random_text(98, 40).translate(OTHER_ALPHABET),
        "Это совсем другой язык, abc",
    ]
    rows = (
        model.identify(with_conflicting_columns(frame(spark, [*enumerate(texts)] * 2)))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2]
    for row in rows:
        assert (row.lang_nearest == "und") == (
            not any(map(str.isalpha, row.text or ""))
        )
    assert [row.lang_accepted for row in rows[-6::2]] == ["one", "two", "und"]


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(frame(spark, []).withColumn("lang", F.lit("one")))
    assert model.identify(frame(spark, [(None, "text")])).collect() == [
        (None, "text", "und", 0.0, "und")
    ]
    assert model.identify(frame(spark, [])).collect() == []


def test_detects_held_out_toxic_documents(spark, site):
    rows = {row.doc_id: row for row in plans.toxicity_scores(spark, site).collect()}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    labelled = [
        (rows[label["doc_id"]], label["toxic"]) for label in stored(site, "labels")
    ]
    held_out = [(row.score, label) for row, label in labelled if row.held_out]
    clean_scores, toxic_scores = (
        np.array([score for score, label in held_out if label == target])
        for target in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (toxic_scores >= 0.7).mean() >= 0.6 and (clean_scores >= 0.7).mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, site, tmp_path):
    docs_df = plans.read_table(spark, site, "documents")
    flipped_label = F.when(plans.is_held_out(), 1 - F.col("toxic"))
    labels_df = plans.read_table(spark, site, "labels").withColumn(
        "toxic", F.coalesce(flipped_label, "toxic")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert plans.toxicity_model(docs_df, str(tmp_path)).weights == pytest.approx(
        plans.toxicity_model(docs_df, site).weights
    )


def test_toxicity_model_handles_edge_cases(spark):
    # "Zorblax" is a synthetic toxic term.
    examples = [
        (seed, random_text(seed, 30) + " Zorblax!" * (seed % 4 == 0))
        for seed in range(200)
    ]
    examples += [(200, None), (201, ""), (None, "no id"), examples[0]]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(202)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    )
    model = train_toxicity_model(
        with_conflicting_columns(frame(spark, examples)), labels_df
    )

    clean_texts = [*EDGE_CASE_TEXTS, random_text(500, 200_000)]
    toxic_texts = ["you ZORBLAX", f"{random_text(501, 200_000)} zorblax zorblax"] * 2
    docs_df = with_conflicting_columns(
        frame(spark, [*enumerate(clean_texts), *((None, text) for text in toxic_texts)])
    )
    for row in model.score(docs_df).collect():
        assert row.toxicity >= 0.7 if row.doc_id is None else row.toxicity <= 0.5
    assert sorted(model.drop_toxic(docs_df).collect()) == sorted(
        docs_df.dropna(subset="doc_id").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_toxicity_score_is_neutral_when_a_training_class_is_missing(spark, labels):
    docs_df = frame(spark, [(1, "some text")])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    )
    assert model.score(docs_df).collect() == [(1, "some text", 0.5)]
    assert model.score(frame(spark, [])).collect() == []


def test_stratified_sample_caps_each_label_and_keeps_all_rare_rows(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    sample_df = sample_per_label(df, 50, F.xxhash64("id"))
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "rare": 7,
        "common": 50,
    }
