import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from tests.llm.test_packing import (
    expected_documents,
    needs_vocabulary,
    unpack_sequences,
)

pytestmark = needs_vocabulary


def documents(spark, rows, lang="xx"):
    metadata_columns = {
        "lang": F.lit(lang).cast("string"),
        "source": F.lit(None).cast("string"),
    }
    return corpora.create_documents_df(spark, rows).withColumns(
        metadata_columns | {"n_chars": F.char_length("text").cast("long")}
    )


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean, original, passage, first_prefix, second_prefix = (
        corpora.random_text(rng, n) for n in (20_000, 200, 100, 90, 90)
    )
    # The email address is synthetic.
    texts = {
        1: clean,
        2: "12 34 !!",
        3: None,
        4: original,
        5: original,
        6: corpora.apply_random_edits(rng, original, 1),
        7: f"{first_prefix} <{passage}>",
        8: f"{second_prefix} ({passage})",
        9: passage,
        10: "Write to jo [at] example [dot] org",
        None: "No id",
    }
    docs_df = corpora.with_conflicting_columns(
        documents(spark, [*texts.items(), (4, original)])
    )
    changes_by_stage = {
        "language_id": dict.fromkeys([2, 3]),
        "near_duplicates": dict.fromkeys([5, 6]),
        "suffix_dedup": {7: f"{first_prefix} <>", 8: f"{second_prefix} ()", 9: None},
        "pii": {10: "Write to [EMAIL]"},
    }
    input_dtypes = docs_df.dtypes
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    for stage, _ in corpus_pipeline.STAGES:
        docs_df = spark.read.parquet(str(tmp_path / stage))
        if stage in changes_by_stage:
            texts = {
                doc_id: text
                for doc_id, text in (texts | changes_by_stage[stage]).items()
                if text is not None
            }
            rows = docs_df.collect()
            assert (
                docs_df.dtypes == input_dtypes
                and corpora.conflicting_columns_preserved(rows)
            )
            # The duplicate row remains until the deduplication stage.
            assert len(rows) == len(texts) + (stage == "language_id")
            assert {row.doc_id: (row.text, row.n_chars) for row in rows} == {
                i: (t, len(t)) for i, t in texts.items()
            }
    assert unpack_sequences(docs_df.collect()) == expected_documents(texts.items())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(2, "?"), (1, "Some words"), (1, "Same id"), (None, "No id"), (None, "Nor I")],
    ],
)
def test_pipeline_handles_empty_input_missing_labels_and_non_unique_ids(
    spark, tmp_path, rows
):
    documents(spark, rows, lang=None).write.parquet(str(tmp_path / "documents.parquet"))
    assert unpack_sequences(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == expected_documents(rows[1:])
