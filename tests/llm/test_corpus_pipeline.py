"""Tests for the corpus pipeline on a synthetic corpus with rows for every stage to remove."""

import pytest

import corpus_pipeline
from marketpanel.llm.corpus import read_table
from marketpanel.storage.scratch import materialize_as_table
from tests.llm.support import documents, replace_words, prose
from tests.support import make_dataframe, collect_sorted_rows

BENCHMARK_ITEM = prose(1000, 30)
CLEAN = [(i, prose(i, 200)) for i in range(40)] + [(40, prose(40, 30_000)), (41, None)]
LOW_QUALITY = [(i, prose(i, 50).upper().replace(" ", "!! ")) for i in range(100, 120)]
EXACT_DUPLICATES = [(200, CLEAN[0][1].replace(" ", "\n ")), (201, "")]
NEAR_DUPLICATES = [
    (300, replace_words(CLEAN[1][1], 1, 2)),
    (301, replace_words(CLEAN[1][1], 2, 2)),
]
CONTAMINATED = [(400, f"{prose(400, 90)} {BENCHMARK_ITEM} {prose(401, 90)}")]


def write_tables(spark, data_dir, rows) -> str:
    labels = [(i, 1, 0) for i, _ in CLEAN[10:]] + [
        (i, 0, 0) for i, _ in LOW_QUALITY[5:]
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_dataframe(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rows = [
        *CLEAN,
        *LOW_QUALITY,
        *EXACT_DUPLICATES,
        CLEAN[2],
        *NEAR_DUPLICATES,
        *CONTAMINATED,
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, (None, prose(500, 200))])
    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    removed_by_stage = (
        LOW_QUALITY,
        [*EXACT_DUPLICATES, CLEAN[2]],
        NEAR_DUPLICATES,
        CONTAMINATED,
    )
    for (_, stage), removed_rows in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs = materialize_as_table(stage(spark, docs, data_dir))
        for row in removed_rows:
            rows.remove(row)
        assert docs.columns == columns
        assert collect_sorted_rows(docs, "doc_id", "text") == sorted(rows)


@pytest.mark.parametrize(
    "kept, removed",
    [
        (CLEAN, LOW_QUALITY + EXACT_DUPLICATES + NEAR_DUPLICATES + CONTAMINATED),
        ([], []),
    ],
)
def test_run_tokenizes_retained_documents(spark, tmp_path, kept, removed):
    tokens = corpus_pipeline.run(spark, write_tables(spark, tmp_path, kept + removed))
    token_counts = collect_sorted_rows(tokens, "doc_id", "n_tokens")
    assert [(i, count > 0) for i, count in token_counts] == [
        (i, bool(text)) for i, text in kept
    ]
