"""Hierarchy operators match a reference traversal of each nurse's ancestors."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df
from wardflow.errors import DepthLimitError
from wardflow.operators.forest import Forest
from wardflow.plans import staff
from wardflow.schemas import DEPARTMENTS, NURSES


def create_nurses_df(spark, supervisors, get_department=lambda nurse: 1):
    rows = [
        (nurse, None, None, get_department(nurse), supervisor)
        for nurse, supervisor in supervisors.items()
    ]
    return create_df(spark, NURSES, rows)


def build_supervisor_chain(length):
    return {nurse: nurse - 1 if nurse else None for nurse in range(length)}


def traverse_ancestors(supervisors, nurse):
    """Return the path upward from `nurse` (inclusive) and the ID at which the traversal stopped."""
    path = []
    while nurse in supervisors and nurse not in path:
        path.append(nurse)
        nurse = supervisors[nurse]
    return path, nurse


@pytest.fixture(scope="module")
def tangle():
    """Return a nurse-to-supervisor mapping with both valid and invalid hierarchies.

    It contains two deep trees, a long chain ending in a dangling reference, and cycles of
    length 1, 2, 16 and 37, each with a chain leading into it.
    """
    rng = random.Random(11)
    supervisors = {0: None, 200: None}
    for root in (0, 200):
        supervisors |= {
            n: rng.randint(max(root, n - 6), n - 1) for n in range(root + 1, root + 90)
        }
    supervisors |= {n: n - 1 for n in range(400, 470)}
    for start, size in ((500, 1), (600, 2), (700, 16), (800, 37)):
        cycle_nodes = rng.sample(range(start + 50, start + 99), size)
        supervisors |= dict(zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]))
        supervisors |= {start + 40: cycle_nodes[0]} | {
            n: n + 1 for n in range(start, start + 40)
        }
    return supervisors


@pytest.fixture(scope="module")
def lines(tangle):
    traversals = {nurse: traverse_ancestors(tangle, nurse) for nurse in tangle}
    return {nurse: path for nurse, (path, end) in traversals.items() if end is None}


def department_of(nurse):
    return 999 if nurse % 50 == 7 else nurse // 4


def test_levels_with_two_roots(spark):
    supervisor_ids = [None, 1, None, 1, 2, 2, 2, 1, 1, 1, 1, 2, 3, 2, 2, 2, 2, 3, 3, 1]
    levels_df = staff.levels(
        create_nurses_df(spark, dict(enumerate(supervisor_ids, start=1)))
    )
    assert dict(levels_df.groupBy("level").count().collect()) == {1: 2, 2: 10, 3: 8}


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 8, 9])
def test_levels_are_complete_for_chain_lengths_near_powers_of_two(spark, length):
    levels_df = staff.levels(
        create_nurses_df(spark, build_supervisor_chain(length)), max_depth=length
    )
    assert row_multiset(levels_df.select("nurse_id", "level")) == row_multiset(
        [(n, n + 1) for n in range(length)]
    )


def test_exceeding_depth_limit_raises(spark):
    with pytest.raises(DepthLimitError):
        staff.levels(create_nurses_df(spark, build_supervisor_chain(6)), max_depth=5)


def test_computes_depths_for_over_a_million_nodes(spark):
    parent = F.when(F.col("id") > 0, F.floor((F.col("id") - 1) / 128))
    tree_df = spark.range(1_100_000).withColumn("parent", parent)
    depth_counts_df = (
        Forest.climb(tree_df, "id", "parent").rooted().groupBy("depth").count()
    )
    assert dict(depth_counts_df.collect()) == {0: 1, 1: 128, 2: 16_384, 3: 1_083_487}


def test_chain_of_command(spark, tangle, lines):
    expected = [
        (nurse, ancestor, distance, ancestor == path[-1])
        for nurse, path in lines.items()
        for distance, ancestor in enumerate(path[1:], start=1)
    ]
    assert row_multiset(
        staff.chain_of_command(create_nurses_df(spark, tangle))
    ) == row_multiset(expected)


def test_span_of_control(spark, tangle, lines):
    expected = []
    for supervisor in lines:
        subtree = {
            nurse: path.index(supervisor)
            for nurse, path in lines.items()
            if supervisor in path
        }
        distances = list(subtree.values())
        expected.append(
            (
                supervisor,
                distances.count(1),
                len(distances) - 1,
                max(distances),
                len(set(map(department_of, subtree))),
            )
        )
    assert row_multiset(
        staff.span_of_control(create_nurses_df(spark, tangle, department_of))
    ) == row_multiset(expected)


def test_lowest_common_supervisors(spark, tangle, lines):
    paths_by_department = defaultdict(list)
    expected = []
    for nurse, path in lines.items():
        paths_by_department[department_of(nurse)].append(path)
    for department, paths in paths_by_department.items():
        common_ancestor = next(
            (
                ancestor
                for ancestor in paths[0]
                if all(ancestor in path for path in paths)
            ),
            None,
        )
        expected.append(
            (
                department,
                len(paths),
                common_ancestor,
                None if common_ancestor is None else len(lines[common_ancestor]),
            )
        )
    departments_df = create_df(
        spark, DEPARTMENTS, [(department_id, None) for department_id in range(1000)]
    )
    actual_df = staff.lowest_common_supervisors(
        create_nurses_df(spark, tangle, department_of), departments_df
    )
    assert row_multiset(actual_df) == row_multiset(expected)


def test_detects_cycles_and_dangling_references(spark, tangle):
    expected = []
    for nurse in tangle:
        path, end = traverse_ancestors(tangle, nurse)
        if end in path:
            expected.append(
                (nurse, "cycle", min(path[path.index(end) :]), path.index(end))
            )
        elif end is not None:
            expected.append((nurse, "dangling", path[-1], len(path) - 1))
    assert row_multiset(staff.defects(create_nurses_df(spark, tangle))) == row_multiset(
        expected
    )


def test_detects_cycle_when_hierarchy_has_no_root(spark):
    supervisors = {n: n + 1 for n in range(9)} | {9: 6}
    expected = [(n, "cycle", 6, max(0, 6 - n)) for n in supervisors]
    assert row_multiset(
        staff.defects(create_nurses_df(spark, supervisors))
    ) == row_multiset(expected)
