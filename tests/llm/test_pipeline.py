from collections import Counter
from functools import partial

import corpus_pipeline
from plantlake.llm import queries
from plantlake.llm.corpus import Corpus
from tests.llm import corpora
from tests.llm.corpora import generate_prose, collect_concurrently
from tests.support.compare import values


def test_pipeline_drops_bad_documents_and_writes_clean_ones_to_shards(
    spark, tmp_path, corpus_dirs
):
    question = generate_prose(100, 12)
    clean_docs = [
        (n, generate_prose(n, 2_000 if n == 0 else 100), "en", "web") for n in range(12)
    ]
    bad_texts = [
        "too short",
        generate_prose(50, 100).replace(" ", " | "),
        clean_docs[5][1],
        f"{clean_docs[0][1]} more",
        f"{generate_prose(51, 100)} {question.lower()}",
    ]
    documents = clean_docs + [
        (20 + n, text, "en", "web") for n, text in enumerate(bad_texts)
    ]
    data_dir = corpora.write(tmp_path, documents=documents, benchmark=[(1, question)])
    output, empty_output = collect_concurrently(
        *(
            partial(corpus_pipeline.run, spark, path)
            for path in (data_dir, corpus_dirs["empty"])
        )
    )
    copies = Counter(row["doc_id"] for row in output)
    assert (set(copies), set(copies.values()), empty_output) == (
        set(range(12)),
        {1, 2},
        [],
    )


def test_each_stage_output_matches_its_operator_query(spark, corpus_dirs, result_of):
    data_dir = corpus_dirs["awkward"]
    docs = Corpus(spark, data_dir).documents()
    *filtered, tokens = collect_concurrently(
        *(partial(stage, spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES)
    )
    input_rows = corpora.read(data_dir)
    assert all(
        list(row) == docs.columns and row in input_rows
        for rows in filtered
        for row in rows
    )

    def count_doc_ids(query, get_copies):
        rows = result_of(query, data_dir)
        return Counter(row["doc_id"] for row in rows for _ in range(get_copies(row)))

    high_quality, deduplicated, decontaminated, mixed = (
        Counter(values(rows, "doc_id")) for rows in filtered
    )
    assert high_quality == count_doc_ids(
        queries.quality_verdicts, lambda row: row["kept"]
    )
    assert decontaminated == count_doc_ids(
        queries.benchmark_contamination, lambda row: not row["contaminated"]
    )
    assert mixed == count_doc_ids(queries.source_mix, lambda row: row["copies"])
    # Groups in this corpus contain only exact duplicates, so each has a single fingerprint.
    groups = dict(
        values(
            result_of(queries.simhash_groups, data_dir), "fingerprint", "component_id"
        )
    )
    assert deduplicated == Counter(groups.values())
    columns = "start", "doc_id", "ids_crc32"
    assert values(tokens, *columns) == values(
        result_of(queries.token_shards, data_dir), *columns
    )
