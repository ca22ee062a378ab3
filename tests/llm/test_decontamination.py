from plantlake.llm import queries
from plantlake.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from plantlake.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpora import make_df, run_sql, collect_concurrently
from tests.support.compare import assert_same_rows, values


def test_contamination_matches_reference_sql(result_of, corpus_dir):
    actual = result_of(queries.benchmark_contamination, corpus_dir)
    assert_same_rows(actual, run_sql(corpus_dir, BENCHMARK_CONTAMINATION_SQL))


def test_spans_index_original_text_with_and_without_benchmark_splitting(spark):
    # The benchmark items are synthetic.
    items = spark.createDataFrame(
        [(1, "How many moons has Zorg?", "Nine"), (2, "moons has Zorg got now", None)],
        "item_id int, question string, answer string",
    )
    texts = [
        "😀é  HOW many,\nmoons -- has zorg got? About nine.",
        "ninety: how many",
        "moons has nothing; show many moons",
    ]
    docs = make_df(spark, [*enumerate(texts), (0, texts[0])]).coalesce(1)
    unsplit, split = (
        Benchmark(items, ["question", "answer"], 3, limit) for limit in (1_000, 40)
    )
    unsplit_rows, split_rows, clean_rows, unfiltered_rows = collect_concurrently(
        lambda: find_contamination(docs, unsplit),
        lambda: find_contamination(docs, split),
        lambda: drop_contaminated(docs, unsplit),
        lambda: drop_contaminated(docs, Benchmark(make_df(spark, [], "benchmark"))),
    )
    assert_same_rows(split_rows, unsplit_rows)
    assert (unsplit_rows[0]["n_hit"], unsplit_rows[0]["item_ids"]) == (7, ["1", "2"])
    span_texts = [
        texts[0][span["start"] : span["end"]] for span in unsplit_rows[0]["spans"]
    ]
    assert span_texts == ["HOW many,\nmoons -- has zorg got", "nine"]
    assert (values(clean_rows, "doc_id"), len(unfiltered_rows)) == ([1, 2], 4)
