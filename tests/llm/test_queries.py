"""Test the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

import html
import random
import re
import struct
from collections import Counter
from itertools import accumulate
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from kithgraph.llm import queries, queries_sql
from kithgraph.llm.runtime.tasks import read_tokenizer
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import CLASHING_COLUMNS, make_documents_df, random_text
from tests.llm.test_decontamination import brute_force_overlap
from tests.llm.test_jaccard_join import SimilarityThreshold, group_near_duplicates
from tests.llm.test_mixing import count_tokens, expected_targets

TABLES = ("documents", "pages", "benchmark", "embeddings")
ALL_QUERIES = [
    queries.near_duplicate_components,
    queries.page_texts,
    queries.benchmark_overlap,
    queries.balanced_shards,
    queries.texts_without_repeats,
    queries.predicted_languages,
    queries.nearest_vectors,
    queries.source_mix,
    queries.token_file_digests,
    queries.token_counts,
    queries.archived_pages,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_folder}/{name}.parquet").slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["components", "overlap", "vectors", "archives"],
)
def test_queries_match_reference_sql(spark, sample_folder, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual_df = query(spark, sample_folder)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_language_prediction_accuracy_on_held_out_documents(spark, larger_folder):
    labels_df = queries.load(spark, larger_folder, "documents").select("doc_id", "lang")
    predictions = (
        queries.predicted_languages(spark, larger_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) > 200 and sum(
        row.lang_pred == row.lang for row in predictions
    ) >= 0.98 * len(predictions)


def test_queries_return_expected_checksums_and_flags(spark, sample_folder, piece_model):
    texts = dict(
        sorted(
            queries.load(spark, sample_folder, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    shards_df = queries.balanced_shards(spark, sample_folder).select(
        "doc_id", "text_crc32", "law", "grown_shard"
    )
    assert_rows(
        shards_df,
        [
            (doc_id, crc32(text.encode()), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    held_out_df = queries.predicted_languages(spark, sample_folder).select(
        "doc_id", "held_out"
    )
    assert_rows(
        held_out_df,
        [(doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts],
    )

    processor = SentencePieceProcessor(model_proto=piece_model)
    over_limit = {
        doc_id: len(processor.encode(text)) > 4096 for doc_id, text in texts.items()
    }
    assert set(over_limit.values()) == {False, True}
    assert_rows(
        queries.token_counts(spark, sample_folder).select("doc_id", "over_limit"),
        over_limit.items(),
    )

    tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.WORD_TOKENIZER))
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    checksums = [
        (doc_id, crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows(
        queries.token_file_digests(spark, sample_folder).select("doc_id", "ids_crc32"),
        checksums,
    )


def test_page_texts_extracts_article_text(spark, larger_folder):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in queries.load(spark, larger_folder, "pages").collect()
    ]
    assert_rows(
        queries.page_texts(spark, larger_folder).select("page_id", "text"), expected
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, sample_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda _, name: str(tmp_path / name)
    )
    token_rows = corpus_pipeline.run(spark, sample_folder).collect()
    documents_df = queries.load(spark, sample_folder, "documents")
    stage_dfs = [
        documents_df,
        *(
            spark.read.parquet(f"{tmp_path}/corpus/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    raw, identified, deduplicated, decontaminated, mixed = (
        df.select("doc_id", "text", "source").collect() for df in stage_dfs
    )

    assert_rows(identified, [row for row in raw if any(map(str.isalpha, row.text))])
    groups = group_near_duplicates(
        [row[:2] for row in identified], SimilarityThreshold(5, 80)
    )
    assert_rows([row[:2] for row in deduplicated], map(min, groups))
    overlaps = brute_force_overlap(
        [row[:2] for row in deduplicated],
        queries.load(spark, sample_folder, "benchmark").collect(),
        10,
    )
    assert_rows(
        decontaminated,
        [row for row, overlap in zip(deduplicated, overlaps) if not overlap[2]],
    )
    assert len(decontaminated) < len(deduplicated) < len(identified) and set(
        mixed
    ) <= set(decontaminated)
    for source, target in expected_targets(decontaminated, queries.MIX)[1].items():
        max_doc_tokens = max(
            count_tokens(row.text) for row in decontaminated if row.source == source
        )
        assert (
            abs(
                sum(count_tokens(row.text) for row in mixed if row.source == source)
                - target
            )
            <= max_doc_tokens / 2 + 1
        )
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in mixed
    )


def test_every_pipeline_stage_handles_edge_case_rows(spark, tmp_path, monkeypatch):
    # The documents and benchmark items are synthetic.
    rng = random.Random(0)
    regular_text, duplicated_text, leaked_text, null_id_text, long_text = (
        random_text(rng, count) for count in (60, 200, 40, 50, 100_000)
    )
    web_rows = [
        (1, regular_text, "xx", "web"),
        (2, duplicated_text, None, "web"),
        (None, null_id_text, "xx", "web"),
    ]
    null_source_row = (3, long_text, "xx", None)
    contaminated_row = (4, leaked_text, "xx", "web")
    duplicate_rows = [
        web_rows[0],
        (5, f"{duplicated_text} more", "xx", "web"),
        (None, duplicated_text, "xx", None),
    ]
    non_alpha_rows = [
        (6, None, "xx", "web"),
        (7, "", None, None),
        (8, "1234 !?", "xx", "web"),
        (None, None, None, None),
    ]
    rows = [
        *web_rows,
        null_source_row,
        contaminated_row,
        *duplicate_rows,
        *non_alpha_rows,
    ]
    make_documents_df(spark, rows, ", lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_items = [
        ("a", " ".join(leaked_text.split()[5:20])),
        ("b", None),
        (None, ""),
    ]
    frame(spark, "item_id string, text string", benchmark_items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda _, name: str(tmp_path / name)
    )
    token_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    # The small source is sampled for two full epochs. The long text appears once, as its second epoch is under half.
    expected_by_stage = {
        "language_id": [*web_rows, null_source_row, contaminated_row, *duplicate_rows],
        "near_duplicates": [*web_rows, null_source_row, contaminated_row],
        "decontamination": [*web_rows, null_source_row],
        "mixing": [*web_rows, *web_rows, null_source_row],
    }
    for name, expected in expected_by_stage.items():
        assert_rows(
            spark.read.parquet(f"{tmp_path}/corpus/{name}"),
            [(*row, *CLASHING_COLUMNS) for row in expected],
        )
    assert [row.doc_id for row in token_rows] == [1, 1, 2, 2, 3, None, None]
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda _, docs, folder: started_stages.append(name) or docs.filter(
            condition
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_filter_stage("a", "doc_id < 9"),
            make_filter_stage("b", "raise_error('made up') > 0"),
        ],
    )
    with pytest.raises(Exception, match="made up"):
        corpus_pipeline.run(spark, sample_folder, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_filter_stage("b", "doc_id > 6")
    assert_rows(
        corpus_pipeline.run(spark, sample_folder, str(tmp_path)).select("doc_id"),
        [(7,), (8,)],
    )
    assert started_stages == ["a", "b", "b"]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, f"{sample_folder}/.", str(tmp_path))


def test_archived_pages_match_reference_sql_after_task_retries(spark, monkeypatch):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    bodies = [None, "x" * 999, "é" * 500, "long " * 9000] * 3
    pages_df = frame(
        spark,
        "page_id bigint, url string, html string",
        [(page_id, None, body) for page_id, body in enumerate(bodies)],
    )
    monkeypatch.setattr(
        queries,
        "load",
        lambda *_: pages_df.repartition(3).mapInArrow(
            fail_first_attempt_after_last_batch, pages_df.schema
        ),
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("pages", pages_df.toArrow())
            .sql(queries_sql.ARCHIVED_PAGES)
            .fetchall()
        )
    assert_rows(queries.archived_pages(spark, "unused"), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.token_file_digests,
        queries.texts_without_repeats,
    ],
)
def test_task_retries_do_not_change_results(spark, sample_folder, monkeypatch, query):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    expected = query(spark, sample_folder).collect()
    documents_df = queries.load(spark, sample_folder, "documents")
    flaky_df = documents_df.repartition(3).mapInArrow(
        fail_first_attempt_after_last_batch, documents_df.schema
    )
    monkeypatch.setattr(queries, "load", lambda *_: flaky_df)
    assert_rows(query(spark, sample_folder), expected)
