"""Tests that two-atom rule discovery avoids redundant scans of its materialized tables."""

from functools import partial

from hornwork.operators import triangles
from hornwork.plans import joins
from hornwork.queries import discovery
from tests import samples
from tests.comparison import assert_matches_sql, rows
from tests.scans import (
    small_broadcasts,
    add_duplicates_and_nulls,
    run_with_scan_count,
    write_tables,
)
from tests.spying import capture_calls

FACTS = samples.random_facts(4, size=2000, n_entities=90)


def test_discovery_handles_duplicates_and_nulls_with_bounded_scans(spark, tmp_path):
    tables = write_tables(tmp_path, add_duplicates_and_nulls(FACTS))
    with small_broadcasts(spark):
        result, n_scanned = run_with_scan_count(
            partial(discovery.discover_two_atom_rules, spark, tables)
        )
    assert result.num_rows
    assert_matches_sql(result, tables, discovery.TWO_ATOM_RULES_SQL)
    assert n_scanned < 48 * len(FACTS)


def test_empty_input_yields_no_rules(spark, tmp_path):
    assert not rows(
        discovery.discover_two_atom_rules(spark, write_tables(tmp_path, []))
    )


def test_hub_join_is_salted_across_grid_cells(spark):
    in_edges = [("q", f"s{n}", hub) for n in range(50) for hub in "yz"]
    out_edges = [("r", hub, f"o{n}") for n in range(3000) for hub in "yz"]
    facts = samples.make_facts_df(
        spark, [*in_edges, *out_edges, *[("p", "s0", f"o{n}") for n in range(10)]]
    )

    def discover():
        rules = rows(triangles.discover_two_atom_rules(facts))
        assert (4, "p", "q", "r", 10, 150_000) in rules

    with small_broadcasts(spark):
        *_, (_, _, grid, *_) = capture_calls(joins, "_spread", discover)
    cell_counts = rows(grid.df.selectExpr("_left * _right"))
    assert len(cell_counts) >= 2 and min(cell_counts) >= (10,)
