"""Tests that run the corpus pipeline stages in order on synthetic cases."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from spokehouse.llm.tables import BENCHMARK, DOCUMENTS
from spokehouse.session import checkpoint
from tests.llm.support import (
    prose,
    encode_text,
    with_conflicting_columns,
    replace_words_at,
)
from tests.support import make_arrow_table, frame, collect_dicts


def snapshot(output_dir, rows: list[tuple], benchmark_items: list[tuple]) -> str:
    pq.write_table(make_arrow_table(DOCUMENTS, rows), output_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(BENCHMARK, benchmark_items), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    repeated_passage = prose(100, 60)
    benchmark_item = prose(101, 30)
    texts = {n: prose(n) for n in range(20)} | {
        None: prose(20, 30_000),
        21: f"{prose(21)}\n{repeated_passage}",
        22: f"{prose(22)}.{repeated_passage}",
        30: None,
        31: "",
        32: prose(32).upper(),
        40: prose(1),
        41: replace_words_at(prose(2), 60),
        50: f"{prose(50)} {benchmark_item}",
    }
    rows = [
        (n, text, "xx" if n else None) for n, text in [*texts.items(), (3, texts[3])]
    ]
    data_dir = snapshot(tmp_path, rows, [(1, benchmark_item)])
    docs_df, outputs = with_conflicting_columns(frame(spark, DOCUMENTS, rows)), []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == list(DOCUMENTS.columns.items())
        outputs.append({row["doc_id"]: row for row in collect_dicts(docs_df)})
    dropped_ids = [
        set(before) - set(after) for before, after in zip([texts, *outputs], outputs)
    ]
    assert dropped_ids == [{30, 31, 32}, {40, 41}, set(), {50}]
    assert [n for n, row in outputs[3].items() if row["text"] != texts[n]] == [22]
    assert (outputs[3][22]["text"], outputs[3][22]["n_chars"]) == (
        f"{prose(22)}.",
        len(prose(22)) + 1,
    )

    tokens_by_doc = {}
    for chunk in collect_dicts(pack(spark, docs_df, data_dir).orderBy("start")):
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    assert tokens_by_doc == {
        n: encode_text(row["text"], 2) for n, row in outputs[3].items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, snapshot(tmp_path, [], [])).count() == 0
