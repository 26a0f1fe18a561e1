"""Test skew handling in the base relations, with a synthetic hot channel or item key on both sides of each join."""

from __future__ import annotations

import pytest

from courselens import queries
from tests.small_catalog import SETTINGS
from tests.support import max_task_row_fraction, write_tables

NUM_ROWS = 2_000


def make_placement_rows(channel_id, channel_name, item_id, item_name):
    return [
        (channel_id, "E1", channel_name, "course", None, "NULL", item_id, item_name)
    ]


def make_channel_rows(channel_id):
    return [(channel_id, None, None, None, None, "10", None, None, None, None)]


EXAM_ROWS = [("q1", "Avaliação", "wsA", "true", "10", None)]
REPEATED_CHANNELS = {
    "assignments": make_placement_rows("c1", "Curso", "q1", "Avaliação")
    + NUM_ROWS
    * (
        make_placement_rows("c1", "Curso", "m1", "Aula")
        + make_placement_rows("t1", "TR Base", "m1", "Aula")
    ),
    "channels": NUM_ROWS * (make_channel_rows("c1") + make_channel_rows("t1")),
    "content_items": EXAM_ROWS,
}
REPEATED_ITEM = {
    "assignments": NUM_ROWS * make_placement_rows("c1", "Curso", "q1", "Avaliação"),
    "channels": make_channel_rows("c1"),
    "content_items": NUM_ROWS * EXAM_ROWS,
}


@pytest.mark.parametrize(
    "query, tables, rows",
    [
        (queries.scoped_trails, REPEATED_CHANNELS, NUM_ROWS * NUM_ROWS),
        (queries.scoped_courses, REPEATED_CHANNELS, (NUM_ROWS + 1) * NUM_ROWS),
        (queries.teaching_content, REPEATED_CHANNELS, NUM_ROWS * NUM_ROWS),
        (queries.library_placements, REPEATED_ITEM, NUM_ROWS * NUM_ROWS),
        (queries.course_assessments, REPEATED_ITEM, NUM_ROWS * NUM_ROWS),
    ],
)
def test_hot_key_rows_are_distributed_across_tasks(
    cluster_spark, tmp_path, query, tables, rows
):
    result_df = query(cluster_spark, write_tables(tmp_path, tables), SETTINGS)
    assert result_df.count() == rows
    assert max_task_row_fraction(result_df) < 0.1
