from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from landfall.sources.tables import local_table, read_tables
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ALL_JOBS = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from landfall import llm
from landfall.llm import queries
from landfall.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
jobs = (queries.repeated_bytes, queries.repeated_passages, queries.document_languages, queries.page_texts)
spark.conf.set("spark.landfall.llm.bucketBytes", 100_000)
for job in (*jobs, corpus_pipeline.run):
    assert job(spark, sys.argv[2]).collect()
assert llm.read_back(llm.expand_conversations(spark.read.parquet(f"{sys.argv[2]}/conversations.parquet"))).collect()
"""


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_each_stage_removes_only_its_target_rows(spark, data_dir, tmp_path):
    input_docs, labels, benchmark = read_tables(
        spark, data_dir, "documents", "labels", "benchmark"
    )
    clean_rows = (
        input_docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
        .collect()
    )
    # Reverse the word order of high-quality texts to get synthetic texts that resemble no other document.
    a, b, c, d = (
        " ".join(reversed(text.split()))
        for text in list(dict.fromkeys(row.text for row in clean_rows))[:4]
    )
    injected_by_stage = {
        "quality_filter": [(901, "win$$$ now### " * 90), (902, None), (903, "")],
        "exact_dedup": [(904, a), (911, a)],
        "near_dedup": [(913, f"{b} One more.")],
        "decontamination": [(905, f"{c} {benchmark.first().text}")],
        "source_mixing": [(911, a), (912, b), (None, d)],
    }
    remaining = [
        (doc_id, text, None, None, None)
        for rows in injected_by_stage.values()
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(
        input_docs.union(local_table(spark, remaining, SCHEMA))
    )
    expected_dtypes = docs.dtypes
    for name, apply in corpus_pipeline.STAGES[:-1]:
        apply(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, remaining = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining[len(injected_by_stage[name]) :],
        )
        assert docs.dtypes == expected_dtypes
        assert sorted(
            map(str, (row[:5] for row in docs.filter("source IS NULL").collect()))
        ) == sorted(map(str, remaining))
    retained_ids = {row.doc_id for row in docs.collect()}
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert (
        len(retained_ids) > 0.7 * input_docs.count()
        and {doc_id for block in blocks for doc_id in block.doc_ids} <= retained_ids
    )


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, data_dir, apply):
    assert apply(spark, local_table(spark, [], SCHEMA), data_dir).collect() == []


def test_all_operators_run_without_package_installed_on_executors(
    data_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        ALL_JOBS,
        str(Path(corpus_pipeline.__file__).parent),
        data_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=900, check=False
    )
    assert result.returncode == 0, result.stderr[-3000:]
