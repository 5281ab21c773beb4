"""Tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from hourbook.functions import attendees, text, times
from tests.support.compare import to_records
from tests.support.rows import at, make_attendee, make_df


def assert_expression_results(expression, ddl, cases):
    """Check `expression` against each case: a tuple of values for the `ddl` columns, then the expected result."""
    actual = to_records(
        make_df([case[:-1] for case in cases], ddl).select(expression.alias("result"))
    )
    assert [(*case[:-1], row["result"]) for case, row in zip(cases, actual)] == cases


def test_parse_timestamp_handles_offsets_and_fractional_seconds():
    timestamps = [
        "2025-04-16T08:00:00Z",
        "2025-04-16T10:00:00+02:00",
        "2025-04-15T21:00:00.000-11:00",
    ]
    fractional_case = ("2025-04-16T08:00:00.1234569Z", at("08:00:00.123456"))
    assert_expression_results(
        times.parse_timestamp("t"),
        "t string",
        [*((ts, at("08:00")) for ts in timestamps), fractional_case],
    )


def test_parse_timestamp_returns_null_for_invalid_rfc_3339():
    invalid = [
        None,
        "",
        "n/a",
        "now",
        "2025-04-16",
        "2025-04-16T08:00:00",
        "2025-04-16 08:00:00Z",
    ]
    invalid += [
        "2025-02-30T08:00:00Z",
        "2025-04-16T24:00:00Z",
        "2025-04-16T08:00:00+0200",
        "2025-04-16T08:00:00Z\n",
    ]
    assert_expression_results(
        times.parse_timestamp("t"), "t string", [(value, None) for value in invalid]
    )


def test_local_hour_and_formatting_preserve_original_offset():
    assert_expression_results(
        times.local_hour("t"),
        "t string",
        [("2021-03-28T10:00:00+02:00", 10), ("2021-03-28T09:59:59Z", 9)],
    )
    cases = [
        ("2025-04-16T08:00:00.75Z", "2025-04-16T08:00:00+00:00"),
        ("2025-04-16T08:00:00-03:30", "2025-04-16T08:00:00-03:30"),
    ]
    assert_expression_results(times.format_offset_timestamp("t"), "t string", cases)


def test_durations_use_elapsed_seconds_truncated_toward_zero():
    dst_case = (at("2025-03-09T00:00:00Z"), at("2025-03-10T01:00:00Z"), 90_000)
    cases = [
        (at("08:00"), at("08:00:01.9"), 1),
        (at("08:00:01.9"), at("08:00"), -1),
        (at("08:00"), None, None),
    ]
    assert_expression_results(
        times.seconds_between("a", "b"), "a timestamp, b timestamp", [*cases, dst_case]
    )
    assert_expression_results(times.add_hours("a", 25), "a timestamp", [dst_case[:2]])
    assert_expression_results(
        times.wrap_to_day("s"), "s bigint", [(90_000, 3_600), (-60, 86_340)]
    )


def test_date_week_and_formatting_use_utc():
    monday = at("2025-04-14T00:00:00Z")
    sunday = at("2025-04-13T23:59:59.999999Z")
    assert_expression_results(
        times.utc_date("t"),
        "t timestamp",
        [(monday, date(2025, 4, 14)), (sunday, date(2025, 4, 13))],
    )
    assert_expression_results(
        times.utc_week("t"),
        "t timestamp",
        [(monday, date(2025, 4, 14)), (sunday, date(2025, 4, 7))],
    )
    assert_expression_results(
        times.format_utc_timestamp("t"),
        "t timestamp",
        [(ts, ts.isoformat()) for ts in (monday, sunday)],
    )


def test_timestamp_string_bounds_cover_extreme_offsets():
    bounds = times.may_be_after("t", lit(at("08:30"))) & times.may_be_before(
        "t", lit(at("08:30"))
    )
    cases = [("2025-04-15T14:30:00-18:00", True), ("2025-04-17T02:30:00+18:00", True)]
    assert_expression_results(
        bounds,
        "t string",
        [*cases, ("2025-04-15T08:30:00Z", False), ("2025-04-17T08:30:00Z", False)],
    )


def test_dst_gap_shifts_forward_and_overlap_uses_earlier_instant():
    cases = [
        (
            datetime(2025, 3, 30, 2, 30),
            "Europe/Budapest",
            at("2025-03-30T03:30:00+02:00"),
        ),
        (
            datetime(2025, 4, 6, 2, 30),
            "Australia/Sydney",
            at("2025-04-06T02:30:00+11:00"),
        ),
        (datetime(2025, 4, 6, 2, 30), None, None),
    ]
    assert_expression_results(
        times.localize_timestamp("t", "zone"), "t timestamp_ntz, zone string", cases
    )


def test_attendee_features():
    ddl = (
        "guests array<struct<email: string, is_self: boolean, response_status: string>>"
    )
    guests = col("guests")
    with_null_email = [make_attendee("a"), make_attendee(None), make_attendee("b")]
    assert_expression_results(
        attendees.attendee_list(guests),
        ddl,
        [(with_null_email, "a, b"), (None, ""), ([None], "")],
    )
    assert_expression_results(
        attendees.attendee_count(guests),
        ddl,
        [(with_null_email, 3), (None, 0), ([], 0)],
    )
    assert_expression_results(
        attendees.nth_attendee(guests, 1),
        ddl,
        [
            (with_null_email, ""),
            (with_null_email[1:], "b"),
            (with_null_email[:1], ""),
            (None, ""),
        ],
    )
    with_two_owners = [
        None,
        make_attendee("a", "declined", False),
        make_attendee("b", "tentative", True),
        make_attendee("c", "accepted", True),
    ]
    assert_expression_results(
        attendees.owner_response(guests),
        ddl,
        [
            (None, "accepted"),
            ([], None),
            (with_null_email, None),
            (with_two_owners, "tentative"),
        ],
    )


def test_tokens_are_runs_of_two_or_more_word_characters():
    cases = [
        (
            "Heti MEGBESZÉLÉS 1:1 a q3_plan e-mail",
            ("heti", "megbeszélés", "q3_plan", "mail"),
        ),
        ("cafés 🚀定例会議 СОЗВОН", ("cafe", "定例会議", "созвон")),
        (None, ()),
    ]
    assert_expression_results(text.tokenize("t"), "t string", cases)


def test_event_text_and_title_normalization():
    cases = [
        ("Roadmap", "Draft", "Roadmap Draft"),
        ("Standup", None, "Standup "),
        (None, "Draft", None),
    ]
    assert_expression_results(
        text.event_text("title", "body"), "title string, body string", cases
    )
    assert_expression_results(
        text.normalize_title("t"),
        "t string",
        [("  Új   TERV ", "új terv"), ("a  b\t", "a  b\t")],
    )
