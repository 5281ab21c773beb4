"""Tests for encoding, scoring, metrics and the model store against hand-computed values."""

from dataclasses import replace

import pytest

from hourbook.learning.encoding import TERMS, Encoder, FeatureSet
from hourbook.learning.store import MAX_VERSIONS, ModelStore, predict_with_latest
from hourbook.operators.events import EVENT_KEY, build_event_features
from hourbook.plans.catalog import catalog
from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING
from tests.support.compare import values
from tests.support.crashes import crash_at
from tests.support.rows import (
    at,
    event,
    make_df,
    make_keyword_model,
    model,
    projects,
    write_tables,
)


def test_term_in_every_document_has_nonzero_tfidf(spark):
    rows = [
        (1, "team sync"),
        (2, "Team review REVIEW"),
        (3, "team plan"),
        (4, "sync unseen"),
    ]
    documents = make_df(rows, "no int, event_text string")
    actual = values(
        Encoder.fit(documents.filter("no < 4"), TERMS).encode(documents, ["no"]),
        "no",
        "token",
        "value",
    )
    expected = {
        (1, "sync"): 0.861037,
        (1, "team"): 0.508542,
        (2, "review"): 0.959056,
        (2, "team"): 0.283217,
        (3, "plan"): 0.861037,
        (3, "team"): 0.508542,
        (4, "sync"): 1.0,
    }
    assert {(doc_id, term): weight for doc_id, term, weight in actual} == pytest.approx(
        expected, abs=1e-6
    )


def test_one_hot_encodes_empty_string_and_ignores_unseen_values(spark):
    df = make_df(list(enumerate(["", "a", "z", None])), "no int, creator string")
    encoded = (
        Encoder.fit(df.filter("no < 2"), FeatureSet(None, ("creator",)))
        .numbered()
        .slots(df, ["no"])
    )
    assert values(encoded, "no", "slots", "width") == [
        (0, (0,), 2),
        (1, (1,), 2),
        (2, (), 2),
        (3, (), 2),
    ]


def test_scores_margins_and_ties(make_inputs):
    weights = {
        ("bias", ""): {"b": 0.5, "a": 0.5, "Z": -1.0},
        ("term", "plan", 1.5): {"b": 1.0},
        ("term", "last", 4.0): {"b": 2.0, "Z": 1.0},
        ("start_hour", "9"): {"Z": 7.0},
    }
    long_body = "filler " * 30_000 + "last"
    long_event = event("long", "10:00", "Plan, plan", description=long_body)
    events = [long_event, event("tie", "10:00", None), event("nine", "09:00")]
    inputs = make_inputs(**model(1, "00:00", weights, []), calendar_events=events)
    predictions = predict_with_latest(
        build_event_features(inputs.calendar_events.read()),
        ModelStore.of(inputs),
        EVENT_KEY,
    )
    assert values(predictions, "event_id", "predicted_name", "score", "margin") == [
        ("long", "b", pytest.approx(0.5 + 0.6 + 2 * 0.8), pytest.approx(2.2)),
        ("nine", "Z", 6.0, 5.5),
        ("tie", "a", 0.5, 0.0),
    ]


def test_large_model_is_pruned_to_features_in_small_batch(make_inputs, configure):
    weights = {
        ("bias", ""): {"a": 0.0, "b": 0.1},
        **{("term", f"word{i}"): {"a": float(i)} for i in range(500)},
    }
    inputs = make_inputs(
        **model(1, "00:00", weights, []),
        calendar_events=[event("e", "09:00", "word7 unknown")],
    )
    features = build_event_features(inputs.calendar_events.read())
    store = ModelStore.of(inputs)
    configure({BROADCAST_LIMIT_SETTING: 5_000})
    assert values(
        store.fetch([1]).narrowed_to(features.selectExpr("*", "1 AS model_id")).weights,
        "token",
    ) == ["", "word7"]
    assert values(store.predict(1, features, EVENT_KEY), "predicted_name", "score") == [
        ("a", 7.0)
    ]


def test_model_registration_is_atomic(spark, make_inputs, output):
    inputs = make_inputs(**make_keyword_model(7), projects=projects("Delivery"))
    store = ModelStore.at(spark, output, ModelStore.of(inputs))
    original_model = store.fetch([7])
    with crash_at(store.versions, committed=False):
        store.register(original_model, inputs.projects.read(), at("00:00"))
    assert [version.model_id for version in store.history()] == [7]

    new_version = store.register(original_model, inputs.projects.read(), at("00:00"))
    assert store.history() == [(at("00:00"), 7), new_version]
    columns = ["feature", "token", "idf", "weights"]
    assert values(store.fetch([new_version.model_id]).weights, *columns) == values(
        original_model.weights, *columns
    )
    assert values(
        store.projects.read().filter(f"model_id = {new_version.model_id}"),
        "project_name",
    ) == ["Delivery"]


def test_finds_latest_version_when_history_exceeds_max_versions(make_inputs):
    versions = [
        {"model_id": model_id, "stored_at": at("00:00")}
        for model_id in range(MAX_VERSIONS + 1)
    ]
    assert ModelStore.of(make_inputs(model_versions=versions)).latest() == (
        at("00:00"),
        MAX_VERSIONS,
    )


def test_fetch_rejects_models_with_different_text_columns(spark, make_inputs, output):
    inputs = make_inputs(**make_keyword_model(7))
    store = ModelStore.at(spark, output, ModelStore.of(inputs))
    title_model = replace(store.fetch([7]), features=FeatureSet("summary"))
    new_version = store.register(title_model, inputs.projects.read(), at("00:00"))
    assert store.fetch([new_version.model_id]).features == title_model.features
    with pytest.raises(ValueError, match="different text columns"):
        store.fetch([7, new_version.model_id])


@pytest.mark.parametrize(
    ("name", "models"),
    [("predict_projects", {}), ("prediction_changes", make_keyword_model())],
)
def test_returns_no_rows_with_too_few_models(spark, tmp_path, name, models):
    assert catalog()[name](
        spark, write_tables(tmp_path, **models, calendar_events=[event("a", "09:00")])
    ).isEmpty()
