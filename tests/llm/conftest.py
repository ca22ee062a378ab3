import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from plantlake.llm import queries
from tests.llm import corpora
from tests.support.compare import to_records

QUERIES = [
    member
    for member in vars(queries).values()
    if inspect.isfunction(member) and member.__module__ == queries.__name__
]


@pytest.fixture(scope="session")
def corpus_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": corpora.write_edge_case_corpus(
            tmp_path_factory.mktemp("awkward_corpus")
        ),
        "empty": corpora.write(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus_dir(request, corpus_dirs):
    return corpus_dirs[request.param]


@pytest.fixture(scope="session")
def result_of(spark, corpus_dirs):
    """Run every query once per corpus, concurrently, and return a lookup function for the rows."""

    def run_query(query, data_dir):
        return to_records(query(spark, data_dir))

    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            (query, data_dir): pool.submit(run_query, query, data_dir)
            for query in QUERIES
            for data_dir in corpus_dirs.values()
        }
    return lambda query, data_dir: futures[query, data_dir].result()
