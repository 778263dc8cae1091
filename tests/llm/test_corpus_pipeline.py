"""Test the pipeline end to end on a corpus with injected data quality issues."""

from tokenizers import Tokenizer

import corpus_pipeline
from forkprint.llm.frames import stage
from forkprint.llm.tokenizer_file import DEFAULT_TOKENIZER
from tests.llm.corpora import DOCS_SCHEMA, generate_text
from tests.support import collect_sorted_rows, table

CORPUS_SCHEMA = (
    f"{DOCS_SCHEMA}, lang string, n_chars bigint, n_words string, doc string"
)
PASSAGE = generate_text("passage", 60)
LONG = generate_text("long", 20_000)
# Synthetic data: two clean texts that share a passage, duplicates of a third, and low-quality, null and empty texts.
TEXTS = [
    (1, f"{generate_text(1, 200)}\n{PASSAGE}"),
    (2, f"{generate_text(2, 100)}\n{PASSAGE} {generate_text(3, 100)}"),
    (3, LONG),
    (3, LONG),
    (4, LONG),
    (5, f"{LONG} appendix"),
    (6, generate_text(4, 100).replace(" ", "### ")),
    (7, None),
    (8, ""),
    (9, PASSAGE),
    (None, generate_text(5, 80)),
]
EXPECTED_TEXTS = [
    TEXTS[0],
    (2, f"{generate_text(2, 100)}\n{generate_text(3, 100)}"),
    TEXTS[2],
    TEXTS[-1],
]


def make_corpus_rows(texts) -> list[tuple]:
    return [
        (doc_id, text, None, None if text is None else len(text), "mine", "too")
        for doc_id, text in texts
    ]


def test_stages_drop_expected_rows_and_preserve_columns(spark):
    docs, ids_by_stage = table(spark, CORPUS_SCHEMA, make_corpus_rows(TEXTS)), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        ids_by_stage.append([doc_id for doc_id, *_ in collect_sorted_rows(docs)])
    assert ids_by_stage == [
        [1, 2, 3, 3, 4, 5, 9, None],
        [1, 2, 3, 9, None],
        [1, 2, 3, None],
    ]
    assert collect_sorted_rows(docs) == make_corpus_rows(EXPECTED_TEXTS)


def test_pipeline_packs_cleaned_documents(spark, tmp_path, tokenizer_dir):
    table(spark, CORPUS_SCHEMA, make_corpus_rows(TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    expected = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in EXPECTED_TEXTS
    }
    assert dict(packed.groupBy("doc_id").sum("length").collect()) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, CORPUS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
