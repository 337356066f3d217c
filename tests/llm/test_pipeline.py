"""End-to-end tests for the corpus pipeline, and checks of queries against their SQL definitions."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_tables_equal, get_data_dir, rows, run_sql
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.piece_vocabulary import load_vocabulary
from tillhouse.llm.pieces import decode_ids
from tillhouse.queries.definitions import sql_definition
from tillhouse.session import materialize

SQL_FOLDER = Path(queries.__file__).parent / "sql"
CONFLICTING_COLUMNS = (
    "row",
    "copies",
    "n_rows",
    "size",
    "toxic_probability",
    "token_ids",
    "a.b",
)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.nearest_embeddings]
)
def test_query_matches_sql_definition(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert_tables_equal(
        query(spark, data_dir),
        run_sql(sql_definition(query.__name__, SQL_FOLDER), data_dir),
    )


def test_cli_runs_query(spark, tmp_path):
    main(
        ["nearest-embeddings", get_data_dir("sf0.001"), str(tmp_path / "found")], spark
    )
    assert pq.read_table(tmp_path / "found").column_names == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    sample = pq.read_table(f"{data_dir}/documents.parquet")
    labels = rows(pq.read_table(f"{data_dir}/labels.parquet"))
    edge_case_rows = [
        {},
        {"doc_id": -1, "text": ""},
        {**sample.to_pylist()[1], "doc_id": -2, "source": None},
    ]
    table = pa.concat_tables(
        [sample, sample[:50], pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, table["lang"])

    docs = spark.createDataFrame(table)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs[name] = docs.toArrow()
    id_counts = {
        name: Counter(result["doc_id"].to_pylist())
        for name, result in stage_outputs.items()
    }
    for result in list(stage_outputs.values())[:-1]:
        assert result.column_names == table.column_names and set(rows(result)) <= set(
            rows(table)
        )

    label_matches = [
        (doc_id in id_counts["toxicity"]) != is_toxic for doc_id, _, is_toxic in labels
    ]
    label_matches += [
        (doc_id in id_counts["quality"]) == is_high_quality
        for doc_id, is_high_quality, _ in labels
        if doc_id in id_counts["toxicity"]
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)

    distinct_docs = stage_outputs["quality"].group_by(["doc_id", "text"]).aggregate([])
    pq.write_table(distinct_docs, tmp_path / "documents.parquet")
    components = run_sql(
        sql_definition("near_duplicate_documents", SQL_FOLDER), str(tmp_path)
    )
    assert id_counts["near_duplicates"] == Counter(
        set(components["component_id"].to_pylist())
    )

    assert id_counts["mixing"].keys() <= id_counts["near_duplicates"].keys()
    assert set(id_counts["mixing"].values()) == {1, 2}
    decoded = decode_ids(
        stage_outputs["sentencepiece"]["token_ids"].combine_chunks(), load_vocabulary()
    )
    assert sorted(decoded) == sorted(stage_outputs["mixing"]["text"].to_pylist())


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{get_data_dir('sf0.001')}/{name}")[:0], tmp_path / name
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "token_ids"} <= set(result.columns)
