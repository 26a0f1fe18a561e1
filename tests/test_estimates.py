"""Tests that sketch estimates match exact results within each sketch's error bound."""

from __future__ import annotations

import pytest

from courselens import queries, specifications
from tests.support import append_rows, to_multiset, run_sql, write_tables


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_segment_learner_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""
        SELECT lower(trim(piece, ' ')) AS segment, year(issued_on) AS issued_year, count(DISTINCT user_id)
        FROM (SELECT channel_id, unnest(string_split(replace(profile_ids, '''', ''), ';')) AS piece FROM visibility)
        JOIN ({specifications.build_sql_statement("issued")}) USING (channel_id)
        WHERE has_learner AND issued_on IS NOT NULL AND segment NOT IN ('', 'null')
        GROUP BY segment, ROLLUP (issued_year)""",
    )
    estimates = queries.approx_segment_learners(spark, folder).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        row[:2] for row in to_multiset(exact)
    )
    exact_counts = {
        (segment, year): count for segment, year, count in to_multiset(exact)
    }
    for segment, year, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[segment, year], rel=0.05, abs=2)


def test_content_age_quantiles_are_within_one_percent_rank_error(spark, folder):
    exact = run_sql(
        folder,
        f"""
        SELECT origin_channel_id, list(DATE '2024-03-01' - version_on)
        FROM ({specifications.build_sql_statement("item_rows")}) WHERE in_library AND version_on IS NOT NULL GROUP BY ALL""",
    )
    ages_by_workspace = dict(zip(*exact.to_pydict().values()))
    estimates = queries.approx_content_age_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (workspace, len(ages)) for workspace, ages in ages_by_workspace.items()
    )
    for workspace, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ages = ages_by_workspace[workspace]
            assert estimate in ages
            assert sum(age < estimate for age in ages) <= (probability + 0.01) * count
            assert sum(age <= estimate for age in ages) >= (probability - 0.01) * count


def assert_heavy_hitters_found(spark, folder):
    exact_counts = dict(
        list(
            to_multiset(
                run_sql(
                    folder,
                    "SELECT content_id, count(content_id) FROM assignments GROUP BY ALL",
                )
            )
        )
    )
    total = sum(exact_counts.values())
    estimates = dict(queries.approx_heavy_content(spark, folder).collect())
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.001 * total
        assert abs(estimate - exact_counts[item]) <= 0.001 * total


def test_finds_content_heavy_hitters(spark, folder):
    assert_heavy_hitters_found(spark, folder)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    write_tables(tmp_path, {})
    for part in range(4):
        frequent_items = [
            f"heavy {frequency}"
            for frequency in range(20, 120, 2)
            for _ in range(frequency)
        ]
        items = (
            frequent_items[::2]
            + [f"rare {part} {number}" for number in range(40_000)]
            + frequent_items[1::2]
            + [""] * 100 * part
        )
        append_rows(
            tmp_path,
            "assignments",
            [(*[None] * 6, item, None) for item in [*items, None]],
        )
    assert_heavy_hitters_found(spark, tmp_path)
