"""Features derived from an event's attendee array, which may be null, empty or contain null elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    concat_ws,
    get,
    lit,
    when,
)

ACCEPTED = "accepted"


def attendee_count(attendees: Column) -> Column:
    """Return the size of the attendee array, or 0 if it is null."""
    return coalesce(array_size(attendees), lit(0))


def attendee_list(attendees: Column) -> Column:
    """Concatenate the non-null email addresses in source order. Return an empty string if there are none."""
    return concat_ws(", ", attendees["email"])


def nth_attendee(attendees: Column, index: int) -> Column:
    """Return the email address at a zero-based index, or an empty string if there is none."""
    return coalesce(get(attendees["email"], index), lit(""))


def owner_response(attendees: Column) -> Column:
    """Return the calendar owner's response status.

    A null attendee array counts as accepted. Return null if the array does not contain the owner.
    """
    owner_index = array_position(attendees["is_self"], True).cast("int") - 1
    return when(attendees.isNull(), ACCEPTED).otherwise(
        get(attendees["response_status"], owner_index)
    )
