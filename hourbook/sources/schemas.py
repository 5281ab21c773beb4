"""Explicit DDL schemas for the input tables. Schema inference is never used."""

_EVENT_TIME_STRUCT = "struct<date_time: string, all_day: string, time_zone: string>"
_PERSON_STRUCT = "struct<email: string>"

# Event fields returned by a poll. Times stay RFC 3339 strings because their UTC offset is used as a feature.
EVENT_STATE = f"""
    status string, updated string, summary string, description string, event_type string, color_id string,
    creator {_PERSON_STRUCT}, event_start {_EVENT_TIME_STRUCT}, event_end {_EVENT_TIME_STRUCT},
    attendees array<struct<email: string, is_self: boolean, response_status: string>>
"""

CALENDAR_EVENTS = f"""
    owner_id bigint, event_id string, {EVENT_STATE},
    created string, organizer {_PERSON_STRUCT}, recurring_event_id string, original_start_time {_EVENT_TIME_STRUCT},
    kind string, etag string, html_link string, ical_uid string, sequence_no int, hangout_link string,
    event_location string, visibility string, transparency string,
    guests_can_modify boolean, guests_can_invite_others boolean, private_copy boolean, end_time_unspecified boolean,
    conference_data string, reminders string, extended_properties string, attachments string
"""

EVENT_POLLS = f"sighting_id bigint, owner_id bigint, polled_at timestamp, event_id string, {EVENT_STATE}"

TIME_ENTRIES = """
    entry_id bigint, owner_id bigint, entry_start string, entry_stop string, description string,
    duration bigint, pid bigint, tags array<string>, created_with string, logged_at timestamp
"""

EVENT_SERIES = """
    owner_id bigint, series_id string, summary string, first_start timestamp_ntz, repeat_until timestamp_ntz,
    every_days int, length_minutes int, time_zone string
"""

SYNC_TRIGGERS = "trigger_id bigint, owner_id bigint, fired_at timestamp, payload string"
PAGES = "page_id bigint, owner_id bigint, fetched_at timestamp, body string"
PROJECTS = "project_id bigint, project_name string, active boolean, billable boolean"
PROJECT_ALIASES = "project_name string, alias_name string"

MODEL_VERSIONS = "model_id bigint, stored_at timestamp"
MODEL_PROJECTS = "model_id bigint, project_id bigint, project_name string"
# A model's bias row can override the default input columns (`reads`) and output column (`predicts`).
MODEL_INPUT = """
    feature string, token string, idf double, weights array<struct<label: string, weight: double>>,
    reads struct<text: string, categories: array<string>>, predicts struct<name: string, data_type: string>
"""
MODEL_FEATURES = f"model_id bigint, {MODEL_INPUT}"
