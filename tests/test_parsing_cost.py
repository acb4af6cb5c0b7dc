"""Test that parsing well-formed numbers and timestamps needs little regex matching. The dirty values are synthetic."""

from datetime import datetime

from tests.support import make_df, rows
from vitalake.functions import dates, numbers


def test_only_non_canonical_integers_fall_back_to_regex(spark, monkeypatch):
    days_df = make_df(spark, x=["1", "31", "07", " 7", "+7", "32", "7.0", None])
    assert rows(days_df, numbers.parse_bounded_int("x", 1, 31)) == [
        (1,),
        (31,),
        *[(7,)] * 3,
        *[(None,)] * 3,
    ]

    monkeypatch.setattr(numbers, "matches", lambda *_: "false")
    assert rows(days_df, numbers.parse_bounded_int("x", 1, 31)) == [
        (1,),
        (31,),
        *[(None,)] * 6,
    ]


def test_export_timestamp_is_split_on_literal_spaces(spark):
    timestamp_expr = dates.parse_export_timestamp("x")
    timestamps_df = make_df(spark, x=["3/9/2025 4:05:06 PM", "3 9 2025 4 05 06 PM"])
    assert rows(timestamps_df, timestamp_expr) == [
        (datetime(2025, 3, 9, 16, 5, 6),),
        (None,),
    ]
    assert "[/ :]" not in timestamp_expr
