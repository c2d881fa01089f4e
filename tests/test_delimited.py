"""Delimited text with bad values and lines of the wrong length."""

import pytest

from sellcast.sources.delimited import malformed_count, read_delimited
from sellcast.sources.tables import PANEL_SCHEMA

LINES = ["product_id\tperiodo\ttn", "1\t201901\t2.5", "x\t201901\t1.0", "2\t201902", "3\t201902\t1.0\t9", "4\t201903\tmuch",
         "5\t201903\t"]


@pytest.fixture(scope="module")
def read(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("text") / "panel.tsv"
    path.write_text("\n".join(LINES) + "\n")
    return read_delimited(spark, str(path), PANEL_SCHEMA)


def test_only_whole_lines_are_rows(read):
    rows, malformed = read
    assert sorted(map(tuple, rows.collect())) == [(1, 201901, 2.5), (5, 201903, None)]
    assert rows.count() == 2 and malformed_count(malformed) == 4


@pytest.mark.parametrize("column", PANEL_SCHEMA.names)
def test_every_selection_has_the_same_rows(read, column):
    assert len(read[0].select(column).collect()) == 2
