"""Test that each pipeline stage affects the packed output. The toxic word and token are fake."""

from __future__ import annotations

import random

import corpus_pipeline
from changewake.llm.corpus import TABLES
from changewake.session import materialize
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import documents, replace_random_words, generate_text


def create_corpus_folder(spark, data_dir, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, TABLES[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 40) + " grob" * (doc_id % 4 == 0)
        for doc_id in range(300)
    }
    benchmark_text = generate_text(rng, 30)
    injected_texts = {
        900: f"grob {generate_text(rng, 40)}",
        901: f"\t{texts[1]}\n",
        902: f"{generate_text(rng, 40)} {replace_random_words(rng, benchmark_text, 3)}",
        903: f"{generate_text(rng, 40)} token=made-up-value",
        904: None,
        905: "",
    }
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in texts]
    data_dir = create_corpus_folder(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )
    docs = documents(
        spark, [*texts.items(), *injected_texts.items(), (2, texts[2]), (None, "no id")]
    )

    remaining_ids, dropped_by_stage = {*texts, *injected_texts}, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        dropped_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{*range(0, 300, 4), 900}, {901, 905}, {902}, set()]
    assert dict(collect_sorted_rows(docs, "doc_id", "text"))[903].endswith(
        " token=[REDACTED]"
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(remaining_ids)
    ]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_corpus_folder(spark, tmp_path)).collect()
        == []
    )
