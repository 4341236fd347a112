"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tallyhouse.sources.parquet import read_dataset
from tests.helpers import assert_rows_equal, create_df, collect_sorted_tuples, values
from tests.llm.texts import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    create_documents_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def article(number):
    """Return text in which every other word is a stop word that identifies the language."""
    return generate_text(number, 40).replace(
        " ", " und " if number % 8 == 7 else " the "
    )


@pytest.fixture
def folder(spark, tmp_path):
    texts = [
        *map(article, range(160)),
        *(article(i).replace(" ", "### ") for i in range(160, 180)),
    ]
    texts += [article(2), article(3) + " more"]
    rows = [
        (
            doc_id,
            text,
            *(
                ("de" if text.count(" und ") > 20 else "en", text[0], len(text))
                if text
                else (None,) * 3
            ),
        )
        for doc_id, text in make_rows_with_edge_cases(texts)
    ]
    labels = [(doc_id, int(doc_id < 160), 0) for doc_id in range(0, 180, 2)]
    return write_corpus(spark, tmp_path, rows, labels, [(1, article(5)[:150])])


def test_each_stage_processes_full_output_of_previous_stage(spark, folder, scratch):
    results = [docs := read_dataset(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch.save(stage(spark, results[-1], folder)))
        assert_extra_columns_preserved(results[-1], docs)
    _, filtered, deduplicated, decontaminated, mixed, sharded = results

    assert values(filtered, "doc_id") == [
        None,
        *sorted([0, 1, *range(160), 180, 181, 9003]),
    ]
    assert values(deduplicated, "doc_id") == [None, *sorted([1, *range(160), 9003])]
    assert set(values(deduplicated, "doc_id")) - set(
        values(decontaminated, "doc_id")
    ) == {5}
    assert mixed.columns == docs.columns
    assert mixed.filter("lang = 'de'").count() == 20
    assert (
        40
        < mixed.filter("lang = 'en'").count()
        < decontaminated.filter("lang = 'en'").count()
    )
    assert_rows_equal(
        sharded.select("doc_id", "text"),
        collect_sorted_tuples(mixed.select("doc_id", "text")),
    )
    assert sharded.select("shard", "slot").distinct().count() == mixed.count()


def test_empty_corpus_returns_empty_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.columns[-2:] == ["shard", "slot"]
    assert result.isEmpty()
