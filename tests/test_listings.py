"""Tests for projections, conditionals, arithmetic and date/time logic against hand-computed rows.

All people and medications are synthetic.
"""

from datetime import date, datetime, timedelta

from tests.awkward import INT_MAX, INT_MIN
from tests.support import row_multiset, create_session_with_conf, write_inputs
from wardflow.jobs import listings


def test_staff_directory_renames_columns_and_preserves_nulls(spark, tmp_path):
    nurses = [(-1, None, "Nia", 1, None), (2, " Oak ", "", 1, -1)]
    directory_df = listings.staff_directory(
        spark, write_inputs(tmp_path, nurses=nurses)
    )
    assert directory_df.columns == ["staff_id", "surname", "given_name", "role"]
    assert row_multiset(directory_df) == row_multiset(
        [(-1, None, "Nia", "nurse"), (2, " Oak ", "", "nurse")]
    )


def test_precheck_requests_takes_else_branch_on_null_condition(spark, tmp_path):
    stock_by_medication = {1: 5, 2: None, 3: -2}
    expected = [
        *(
            (1, 1, 5, "ok"),
            (2, 1, 6, "insufficient"),
            (3, 1, None, "ok"),
            (4, 1, -9, "ok"),
        ),
        *((5, 2, -1, "insufficient"), (6, 2, None, "insufficient")),
        *((7, 3, -2, "ok"), (8, 3, -1, "insufficient"), (9, 3, 0, "insufficient")),
    ]
    requests = [(*row[:3], None) for row in expected * 2] + [
        (10, 4, 1, None),
        (11, None, 1, None),
    ]
    medications = [
        (medication_id, None, dosage)
        for medication_id, dosage in stock_by_medication.items()
    ]
    data_dir = write_inputs(tmp_path, medications=medications, dosage_requests=requests)
    assert row_multiset(
        listings.precheck_requests(spark, data_dir).drop("dosage")
    ) == row_multiset(expected)


def test_projected_stock_propagates_nulls_and_does_not_overflow(spark, tmp_path):
    expected = {
        10: 26,
        0: 16,
        -20: -4,
        None: None,
        INT_MAX: 2_147_483_663,
        INT_MIN: -2_147_483_632,
    }
    medications = [
        (medication_id, None, dosage) for medication_id, dosage in enumerate(expected)
    ]
    data_dir = write_inputs(tmp_path, medications=medications)
    projected_df = listings.projected_stock(spark, data_dir)
    assert dict(projected_df.select("dosage", "projected_dosage").collect()) == expected
    negative_usage_df = listings.projected_stock(
        spark, data_dir, delivery=-1, daily_use=-(2**30), days=4
    )
    assert (
        negative_usage_df.filter("dosage = 10").first().projected_dosage
        == 4_294_967_305
    )


def test_visit_slots_uses_floor_division(spark, tmp_path):
    expected = {44: 2, 45: 3, 14: 0, 0: 0, -1: -1, -15: -1, -16: -2, None: None}
    expected |= {INT_MAX: 143_165_576, INT_MIN: -143_165_577}
    visits = [(visit_id, None, minutes) for visit_id, minutes in enumerate(expected)]
    slots_df = listings.visit_slots(spark, write_inputs(tmp_path, visits=visits))
    assert dict(slots_df.select("visit_duration", "full_slots").collect()) == expected


def test_follow_up_dates_handle_leap_days_and_year_boundaries(spark, tmp_path):
    expected = [
        (1, date(2024, 2, 22), 60, date(2024, 2, 29)),
        (1, date(2023, 2, 22), 60, date(2023, 3, 1)),
        *[(None, date(2024, 12, 15), 59, date(2025, 1, 14))] * 2,
        (2, date(2024, 1, 31), None, date(2024, 3, 1)),
        (2, date(1969, 12, 31), -5, date(1970, 1, 30)),
        (3, None, 90, None),
    ]
    data_dir = write_inputs(tmp_path, new_visits=[row[:3] for row in expected])
    assert row_multiset(listings.follow_up_dates(spark, data_dir)) == row_multiset(
        expected
    )
    backdated_df = listings.follow_up_dates(spark, data_dir, after_long=-53).filter(
        "patient_id = 1"
    )
    assert row_multiset(backdated_df[["follow_up_date"]]) == row_multiset(
        [(date(2023, 12, 31),), (date(2022, 12, 31),)]
    )


def test_current_timestamp_and_date_use_session_time_zone(spark, tmp_path):
    # Use a time zone where it is about noon, so the timestamps near `now` do not cross midnight.
    utc_hour = int(datetime.now().timestamp() // 3600 % 24)
    session = create_session_with_conf(
        spark, {"spark.sql.session.timeZone": f"{12 - utc_hour:+03d}:00"}
    )
    now = session.sql("SELECT localtimestamp()").first()[0]
    request_times = {
        1: [
            now - timedelta(minutes=20),
            now + timedelta(minutes=20),
            now + timedelta(days=1),
        ],
        2: [None, datetime.min],
        None: [datetime(9999, 12, 31)] * 2,
    }
    requests = [
        (0, medication_id, 1, ts)
        for medication_id, timestamps in request_times.items()
        for ts in timestamps
    ]
    data_dir = write_inputs(tmp_path, dosage_requests=requests)
    counts_df = listings.check_request_clocks(session, data_dir)
    assert row_multiset(counts_df) == row_multiset(
        [(1, 3, 0, 2, 1), (2, 2, 1, 0, 0), (None, 2, 0, 2, 2)]
    )
