"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from motorledger.llm.storage import materialize
from motorledger.llm.token_files import read_tokens
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import mutate_text, generate_text, table

SCHEMA = "doc_id long, text string, source string"
CLEAN = range(60)
JUNK = range(60, 80)
COPIES = range(80, 84)
LEAKED = range(84, 86)
EMPTY_DOC_IDS = range(86, 110)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    question = generate_text(1000, 30)
    texts = {i: generate_text(i, 200) for i in CLEAN} | {
        i: f"{generate_text(i, 1)} " * 200 for i in JUNK
    }
    texts |= {i: mutate_text(texts[i % 2], i, i % 4 // 2) for i in COPIES}
    texts |= {i: f"{generate_text(i, 170)} {question}" for i in LEAKED} | dict.fromkeys(
        EMPTY_DOC_IDS, ""
    )
    labels = [(i, int(i in CLEAN)) for i in (*CLEAN, *JUNK, *EMPTY_DOC_IDS)]
    tables = {
        "documents": (
            [(i, text, "rare" if i < 10 else None) for i, text in texts.items()],
            SCHEMA,
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(0, question)], "item_id long, text string"),
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_token_files_reflect_every_stage(
    spark, corpus_dir, output_dir, new_scratch_tables
):
    written_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    (report_path,) = new_scratch_tables()
    assert "text" not in spark.read.parquet(str(report_path)).columns
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, "not even opened", output_dir)
    copy_counts = Counter(
        doc_id for (doc_id,) in to_sorted_tuples(written_df, "doc_id")
    )
    assert set(copy_counts) <= set(CLEAN)
    # The rare source has a third of the weight and a sixth of the words, so it is upsampled 2x.
    assert [copy_counts[i] for i in range(10)] == [2] * 10
    assert Counter(copy_counts[i] for i in range(10, 60)) == {1: 40, 0: 10}
    columns = "doc_id", "start", "n_tokens"
    assert to_sorted_tuples(
        read_tokens(spark, output_dir), *columns
    ) == to_sorted_tuples(written_df, *columns)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("mixing", [3, 3, 4, None]),
        ("token_files", [1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, None), (2, ""), *[(3, generate_text(3, 200))] * 2]
    rows += [(4, generate_text(4, 30_000)), (None, generate_text(5, 200))]
    documents_df = table(spark, [(*row, None) for row in rows], SCHEMA)
    result_df = materialize(stage(spark, documents_df, corpus_dir))
    retained_ids = [doc_id for (doc_id,) in to_sorted_tuples(result_df, "doc_id")]
    assert retained_ids == expected
    assert name == "token_files" or result_df.columns == documents_df.columns
    assert stage(spark, table(spark, [], SCHEMA), corpus_dir).collect() == []
