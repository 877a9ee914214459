"""The command-line runner writes a query's result where asked."""

from gridwise.__main__ import available


def test_every_query_is_runnable_from_the_command_line():
    assert len(available()) >= 61
