import pytest

from plantlake import cli
from plantlake.catalog import QUERIES
from tests.support.compare import values


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
