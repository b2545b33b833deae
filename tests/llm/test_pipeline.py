import pytest
from pyspark import TaskContext

import corpus_pipeline
from stampwatch.llm.corpus import Corpus
from stampwatch.session import parallel_map
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted_tuples

# Synthetic test data: a benchmark item, clean texts, and the texts each stage should remove.
BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_TEXTS = [generate_text(n, 150) for n in range(200)]
BAD_TEXTS_BY_STAGE = {
    "language_id": [None, "12345", generate_text(1, 100, "west")],
    "quality_classifier": [
        generate_text(-n, 100).replace(" ", "### ") for n in range(1, 41)
    ],
    "simhash_near_dedup": [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].replace(" ", "  "),
        CLEAN_TEXTS[1],
    ],
    "benchmark_decontamination": [
        f"{generate_text('before')} {BENCHMARK_TEXT} {generate_text('after')}"
    ],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + [
        text for bad_texts in BAD_TEXTS_BY_STAGE.values() for text in bad_texts
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "if(doc_id < 200, lang, NULL) AS lang", "source", "n_chars"
    )
    labels = docs.selectExpr("doc_id", "int(text NOT LIKE '%#%') AS quality")
    tables = {
        "documents": docs,
        "labels": labels.where("doc_id % 2 = 1"),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return Corpus(spark, str(path))


def test_each_stage_removes_expected_documents_despite_task_failures(
    spark, corpus, folder
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = corpus.read("documents")
    expected_ids = list(range(docs.count()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs, corpus.path)
        assert filtered_df.schema == docs.schema
        docs = (folder / name).store(
            filtered_df.mapInArrow(fail_on_first_attempt, filtered_df.schema)
        )
        del expected_ids[
            len(CLEAN_TEXTS) : len(CLEAN_TEXTS) + len(BAD_TEXTS_BY_STAGE[name])
        ]
        assert collect_sorted_tuples(docs, "doc_id") == list(zip(expected_ids)), name


def test_packs_only_clean_documents(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus.path)
    assert collect_sorted_tuples(pieces.where("start = 0"), "doc_id") == list(
        zip(range(len(CLEAN_TEXTS)))
    )


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, folder, monkeypatch, capsys
):
    def make_stage(min_id):
        def drop_lower_ids(spark, docs, corpus_dir):
            stage_calls.append(min_id)
            if stage_calls == [1, 3]:
                return docs.where("raise_error('made-up failure') IS NULL")
            return docs.where(f"doc_id >= {min_id}")

        return f"from_{min_id}", drop_lower_ids

    def append_rows(table, *range_args):
        (folder / f"{table}.parquet").append(spark.range(*range_args).toDF("doc_id"))

    def run_and_get_counts():
        capsys.readouterr()
        corpus_pipeline.main([folder.path, (folder / "output").path], spark)
        return [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]

    stage_calls = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(1), make_stage(3)])
    for table in corpus_pipeline.INPUT_TABLES:
        append_rows(table, 3)
    with pytest.raises(Exception, match="made-up failure"):
        run_and_get_counts()
    assert run_and_get_counts() == run_and_get_counts() == [2, 0] and stage_calls == [
        1,
        3,
        3,
    ]
    append_rows("documents", 3, 5)
    assert run_and_get_counts() == [4, 2] and stage_calls == [1, 3, 3, 1, 3]


def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus, odd_docs, no_docs
):
    def check_stage(named_stage):
        name, stage = named_stage
        assert stage(spark, no_docs, corpus.path).collect() == []
        result_df = stage(spark, odd_docs, corpus.path)
        if name == "packing":
            assert result_df.where("start = 0").count() == len(EDGE_CASE_ROWS)
        else:
            assert result_df.columns == odd_docs.columns
            assert (
                set()
                < set(collect_sorted_tuples(result_df))
                <= set(collect_sorted_tuples(odd_docs))
            )

    parallel_map(check_stage, corpus_pipeline.STAGES)
