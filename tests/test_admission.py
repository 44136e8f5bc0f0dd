"""Tests that batch admission matches validating and inserting the batches sequentially."""

import random
from itertools import groupby

import pytest

from tests.support import row_multiset, create_df
from wardflow.errors import IntegrityError
from wardflow.operators import integrity
from wardflow.operators.admission import admit_batches
from wardflow.schemas import MEDICATIONS, ROOMS, ForeignKey, Constraints, UniquePrefix

RULES = Constraints(
    required=("id",),
    primary_key="id",
    foreign_keys=(ForeignKey("shelf", "shelves", "id"),),
    unique_prefixes=(UniquePrefix("name", 2),),
)
EXISTING_ROWS = [(1, "Ab", 0), (2, "ab too", 0), (3, None, 9)]
SHELF_IDS = range(3)


def run_admission(session, incoming_rows, constraints=RULES, **options):
    return admit_batches(
        create_df(session, "id long, name string, shelf long", EXISTING_ROWS),
        create_df(
            session, "batch long, id long, name string, shelf long", incoming_rows
        ),
        constraints,
        batch="batch",
        parents={"shelves": session.range(len(SHELF_IDS))},
        **options,
    )


def reference_admission(incoming_rows):
    def get_unique_keys(key, name):
        normalized_prefix = None if name is None else name[:2].lower().replace("č", "c")
        return {value for value in (key, normalized_prefix) if value is not None}

    existing_keys = set().union(
        *(get_unique_keys(key, name) for key, name, _ in EXISTING_ROWS)
    )
    verdicts = []
    for batch, group in groupby(
        sorted(incoming_rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        rows = list(group)
        batch_keys = [get_unique_keys(key, name) for _, key, name, _ in rows]
        violation_counts = (
            sum(key is None for _, key, _, _ in rows),
            sum(
                bool(
                    row_keys
                    & existing_keys.union(*batch_keys[:i], *batch_keys[i + 1 :])
                )
                for i, row_keys in enumerate(batch_keys)
            ),
            sum(shelf is not None and shelf not in SHELF_IDS for *_, shelf in rows),
        )
        verdicts.append(
            (batch, len(rows), *violation_counts, not any(violation_counts))
        )
        if not any(violation_counts):
            existing_keys.update(*batch_keys)
    return verdicts


def test_random_batches_match_reference_with_all_constraints(either_session):
    rng = random.Random(2)
    names = [
        None,
        "",
        *(
            first + second
            for first in "aAčC "
            for second in "bcdefghijklmnopqrstuvwxyz"
        ),
    ]
    incoming_rows = [
        (
            batch,
            rng.choice([None, *range(120)]),
            rng.choice(names),
            rng.choice([0, 1, 2] * 5 + [None, 7]),
        )
        for batch in range(150)
        for _ in range(rng.randint(1, 3))
    ]
    expected = reference_admission(incoming_rows)
    accepted_batches = {verdict[0] for verdict in expected if verdict[-1]}
    admission = run_admission(either_session, incoming_rows)
    assert row_multiset(admission.verdicts) == row_multiset(expected)
    assert row_multiset(admission.accepted_rows) == row_multiset(
        [row for row in incoming_rows if row[0] in accepted_batches]
    )
    assert row_multiset(admission.refused_rows) == row_multiset(
        [row for row in incoming_rows if row[0] not in accepted_batches]
    )


def test_chained_key_conflicts_accept_alternate_batches(strained):
    incoming_rows = [
        (batch, 100 + batch + offset, None, None)
        for batch in range(30)
        for offset in (0, 1)
    ]
    assert row_multiset(
        run_admission(strained, incoming_rows).accepted_batches
    ) == row_multiset([(n,) for n in range(0, 30, 2)])


def test_accepts_orphan_rows_when_foreign_key_checks_are_disabled(spark):
    incoming_rows = [(1, 10, None, 7), (2, 1, None, 7)]
    assert row_multiset(
        run_admission(spark, incoming_rows, check_foreign_keys=False).accepted_rows
    ) == row_multiset(incoming_rows[:1])


def test_table_without_constraints_accepts_all_rows(spark):
    incoming_rows = [(1, 1, "ab", 7), (1, 1, "ab", 7), (2, None, None, None)]
    assert row_multiset(
        run_admission(spark, incoming_rows, Constraints()).accepted_rows
    ) == row_multiset(incoming_rows)


def test_prefix_collisions_ignore_case_and_accents_but_not_spaces(spark):
    names = ["Čaj", "cap", "Cup", None, None, "", "", " x", "dill"]
    medications_df = create_df(
        spark,
        MEDICATIONS,
        [(medication_id, name, 1) for medication_id, name in enumerate(names)],
    )
    collisions_df = integrity.colliding_prefixes(
        medications_df, UniquePrefix("medication_name", 1)
    )
    assert row_multiset(collisions_df) == row_multiset([("C", 3), ("", 2)])


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(1, 1, None)], "rooms.department_id is required"),
        ([(None, 1, 1), (None, 1, 1)], "rooms.room_id is required"),
        ([(4, 1, 1), (4, 2, 2)], "repeats 4"),
    ],
)
def test_integrity_error_identifies_invalid_key(spark, rows, message):
    with pytest.raises(IntegrityError, match=message):
        integrity.require_valid_keys(create_df(spark, ROOMS, rows), ROOMS)
