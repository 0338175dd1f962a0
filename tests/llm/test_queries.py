"""Test the corpus queries on sample data and the pipeline on synthetic cases."""

import base64
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_df,
    settings,
)
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.corpus import TABLE_SCHEMAS, read_corpus
from tickloom.plans.statements import load_statements
from tickloom.workspace import SHARED_FOLDER_SETTING, materialize

STATEMENTS = load_statements(queries.SQL_FOLDER)


def write_data_folder(spark, path, docs):
    docs.write.parquet(f"{path}/documents.parquet")
    make_df(spark, TABLE_SCHEMAS["labels"], []).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name):
    sf_dir = data_dir("sf0.001")
    assert assert_matches_sql(
        getattr(queries, name)(spark, sf_dir), STATEMENTS[name], sf_dir
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_has_high_held_out_recall_for_both_classes(spark, query, label):
    sf_dir = data_dir("sf0.1")
    scored_df = materialize(query(spark, sf_dir))
    assert dict(scored_df.dtypes[:4]) == {
        "doc_id": "bigint",
        "held_out": "boolean",
        "score": "double",
        "predicted": "int",
    }
    assert (
        scored_df.filter(col("score").between(0, 1)).count()
        == read_corpus(spark, sf_dir, "documents").count()
    )
    held_out_df = scored_df.filter("held_out").join(
        read_corpus(spark, sf_dir, "labels"), "doc_id"
    )
    recalls = dict(
        held_out_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert recalls[0] > 0.97 and recalls[1] > 0.9


def test_rule_verdicts_enforce_base_rules_and_match_quality_labels(spark, tmp_path):
    sf_dir = data_dir("sf0.01")
    output_path = str(tmp_path / "verdicts")
    main(["rule_verdicts", "--data", sf_dir, "--output", output_path])
    results = (
        spark.read.parquet(output_path)
        .join(read_corpus(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words)
        for row in results
    )
    assert not any(row.kept and row.base_failed for row in results)
    label_matches = [row.kept == row.quality for row in results if not row.base_failed]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_shard_manifest_covers_all_documents(spark):
    sf_dir = data_dir("sf0.001")
    payloads = [
        (row.doc_id, row.text.encode())
        for row in read_corpus(spark, sf_dir, "documents").collect()
    ]
    manifest = queries.balanced_shards(spark, sf_dir).collect()
    assert {row.shard for row in manifest} == set(range(queries.N_SHARDS))
    assert_rows_equal(
        [row[:3] for row in manifest],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in payloads],
    )


def test_warc_round_trip_preserves_page_lengths_and_digests(spark):
    sf_dir = data_dir("sf0.001")
    payloads = [
        (row.page_id, row.html.encode())
        for row in read_corpus(spark, sf_dir, "pages").collect()
    ]
    expected = [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    ]
    assert_rows_equal(
        queries.warc_round_trip(spark, sf_dir).drop("record_type", "refers_to"),
        expected,
    )


def test_mix_covers_all_sources_and_batches_cover_all_documents(spark):
    sf_dir = data_dir("sf0.001")
    docs = read_corpus(spark, sf_dir, "documents")
    assert_rows_equal(
        queries.source_mix(spark, sf_dir).select("source").distinct(),
        docs.select("source").distinct(),
    )
    assert_rows_equal(
        queries.length_batches(spark, sf_dir).filter("piece = 0").select("doc_id"),
        docs.select("doc_id"),
    )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_text(200, seed=n), "books" if n < 105 else "web")
        for n in range(100, 140)
    ]
    # The threat is synthetic test data.
    toxic = f"{generate_text(96, seed=1)} I will kill you."
    exact_dup = clean_rows[0][1].replace(" ", "\n")
    near_dup = clean_rows[1][1] + " end"
    rows = [
        *clean_rows,
        (201, toxic, "web"),
        (202, exact_dup, "web"),
        (203, near_dup, "web"),
        *((*row, None) for row in EDGE_CASE_TEXTS),
    ]
    docs = make_documents_df(spark, rows)
    sf_dir = write_data_folder(spark, tmp_path, docs)
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), sf_dir))
        assert name == "packing" or docs.columns == list(TABLE_SCHEMAS["documents"])
        doc_level_df = docs.filter("piece = 0") if name == "packing" else docs
        id_counts.append(
            Counter(doc_id for (doc_id,) in doc_level_df.select("doc_id").collect())
        )
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = id_counts
    assert raw - non_toxic == Counter([201])
    assert non_toxic - exact_deduped == Counter([202, 2, 9, None, None])
    assert exact_deduped - near_deduped == Counter([203, 5, 6])
    assert mixed.keys() <= near_deduped.keys() and mixed[100] in (3, 4)
    assert packed == mixed


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_data(spark, tmp_path):
    with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path / "shared")}):
        assert corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, make_documents_df(spark, []))
        ).isEmpty()
    assert len(list((tmp_path / "shared").iterdir())) == 1
