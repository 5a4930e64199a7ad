"""Webhook ingest: validate, clean, filter, type and route raw events.

Each stage is a Column function of one raw event struct ``e`` (see
:mod:`tallyhook.sources.requests`).  :func:`cleaned_requests` applies them,
stage after stage, inside each request's event array, so the rule "a request
stops at its first rejected event" is evaluated within the request row,
without a shuffle; :func:`clean_events` then explodes the arrays.  Later
events of such a request are ``not_reached``.

Order of checks: unknown event type (rejected) → no tenant or install class
(skipped) → no bulk mailing (skipped) → bad number (rejected) → accepted.
Skipping counts as success.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhook.functions.numbers import loose_uint, reads_as_zero
from tallyhook.functions.text import has_url_escapes, url_decode_lenient
from tallyhook.schemas import COMMON_KEYS, EVENT_TYPES, NUMBER_FIELDS, REPORT_EVENTS, TYPE_KEYS, URL_MAX_CHARS
from tallyhook.sources.requests import last_wins, payload_text, request_events

TEXT_FIELDS = ("email", "category", "instance", "install_class", "servername")
DETAIL_TEXT_KEYS = {"smtp_id": "smtp-id", "reason": "reason", "response": "response",
                    "status": "status", "type": "type", "url": "url"}
NUMBER_TEXTS = ("mailing_id", "job_id", "queue_id", "is_test", "timestamp", "attempt")
# The payload keys that fields of an event are made of.
FIELD_KEYS = TEXT_FIELDS + NUMBER_TEXTS + tuple(DETAIL_TEXT_KEYS.values())
# Largest epoch second a microsecond timestamp can hold.
MAX_EPOCH_SECONDS = 9223372036854

# Possessive, so that the matcher's stack doesn't grow with the text.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_OPENERS = r'^(?:\[|\{' + _STRING + r':)*+'


def is_allowed(key: Column, event_type: Column, extra_keys: tuple[str, ...] = ()) -> Column:
    """Whether events of ``event_type`` may have the payload key (null type: common keys only)."""
    allowed = key.isin(*COMMON_KEYS, *extra_keys)
    for t in REPORT_EVENTS:
        allowed = allowed | (event_type.eqNullSafe(t) & key.isin(*TYPE_KEYS[t]))
    return allowed


def event_type_of(e: Column) -> Column:
    """The payload's event value as received: JSON null reads 'null', absent is null."""
    text = e["text"]
    return F.when(F.map_contains_key(text, F.lit("event")),
                  F.coalesce(F.element_at(text, F.lit("event")), F.lit("null")))


def is_valid_type(event_type: Column) -> Column:
    return F.coalesce(event_type.isin(*sorted(EVENT_TYPES)), F.lit(False))


def reduce_json(text: Column) -> Column:
    """First scalar of a compact JSON array/object text, by the first-value rule.

    Descends into the first element or first value (document order) until a
    scalar: a string gives itself, a number its text, true '1'; false, null
    and an empty container give ''.
    """
    rest = F.regexp_replace(text, _OPENERS, "")
    token = F.regexp_extract(rest, "^(" + _STRING + ")", 1)
    unescaped = F.try_element_at(F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), F.lit(1))
    number = F.regexp_extract(rest, r"^(-?[0-9][0-9.eE+\-]*)", 1)
    return (F.when(rest.startswith("]") | rest.startswith("}"), F.lit(""))
            .when(rest.startswith('"'), unescaped)
            .when(rest.startswith("true"), F.lit("1"))
            .when(rest.startswith("false") | rest.startswith("null"), F.lit(""))
            .otherwise(number))


def _scalar_or_nested(value: Column, is_string: Column) -> Column:
    return (F.when(F.coalesce(is_string, F.lit(True)), value)
            .when(value.isNull(), F.lit(""))
            .when(value == "true", F.lit("1"))
            .when(value == "false", F.lit(""))
            .when(value.startswith("[") | value.startswith("{"), reduce_json(value))
            .otherwise(value))


def reduce_object(text: Column) -> Column:
    """First value of a JSON object text, a repeated key keeping its last value."""
    values = last_wins(F.from_json(text, "map<string,string>"))
    kinds = last_wins(F.from_json(text, "map<string,variant>"))
    first = F.try_element_at(F.map_values(values), F.lit(1))
    first_is_string = F.schema_of_variant(F.try_element_at(F.map_values(kinds), F.lit(1))) == F.lit("STRING")
    return (F.when(values.isNull() | kinds.isNull(), reduce_json(text))
            .when(F.size(values) == 0, F.lit(""))
            .otherwise(_scalar_or_nested(first, first_is_string)))


def is_plain(value: Column) -> Column:
    """Whether a payload value's text is its scalar text, be it a JSON string or another JSON value."""
    return value.isNotNull() & ~value.startswith("[") & ~value.startswith("{") & ~value.isin("true", "false")


def flatten_value(value: Column, is_string: Column) -> Column:
    """One payload value reduced to a scalar text (form values are strings)."""
    return (F.when(is_plain(value), value)
            .when(F.coalesce(is_string, F.lit(True)), value)
            .when(value.isNull(), F.lit(""))
            .when(value == "true", F.lit("1"))
            .when(value == "false", F.lit(""))
            .when(value.startswith("{"), reduce_object(value))
            .when(value.startswith("["), reduce_json(value))
            .otherwise(value))


def was_string(e: Column | DataFrame, key: Column) -> Column:
    """Whether a payload value was a JSON string; null for form events."""
    kinds = e["kinds"]
    # Only a payload with repeated keys has more kinds than texts.
    last = F.when(F.size(kinds) == F.size(e["text"]), kinds).otherwise(last_wins(kinds))
    return F.schema_of_variant(F.element_at(last, key)) == F.lit("STRING")


def projected_payload(e: Column | DataFrame, extra_keys: tuple[str, ...] = ()) -> Column:
    return F.map_filter(e["text"], lambda k, v: is_allowed(k, e["event_type"], extra_keys))


def unexpected_keys(e: Column, extra_keys: tuple[str, ...] = ()) -> Column:
    return F.sort_array(F.filter(F.map_keys(e["text"]), lambda k: ~is_allowed(k, e["event_type"], extra_keys)))


def decoded_payload(e: Column, extra_keys: tuple[str, ...] = (), only: tuple[str, ...] = ()) -> Column:
    """The allowed values, or those of them with a key in ``only``, each reduced to a scalar text and URL-decoded; most are both already."""
    payload = F.map_filter(e["text"], lambda k, v: k.isin(*only) & is_allowed(k, e["event_type"], extra_keys)) if only else projected_payload(e, extra_keys)
    return F.transform_values(payload, lambda k, v: F.when(is_plain(v) & ~has_url_escapes(v), v).otherwise(
        url_decode_lenient(flatten_value(v, was_string(e, k)))))


def _text_default(value: Column) -> Column:
    return F.when(value.isNull() | (value == ""), F.lit("")).otherwise(value)


def _number_default(value: Column) -> Column:
    return F.when(value.isNull() | (value == ""), F.lit("0")).otherwise(value)


def defaulted_fields(event_type: Column, get: Callable[[str], Column]) -> dict[str, Column]:
    """Cleaned text fields of one event (before typing); ``get`` gives the decoded value of a payload key."""
    out = {name: _text_default(get(name)) for name in TEXT_FIELDS}
    for name in NUMBER_TEXTS:
        out[name] = _number_default(get(name))
    details = {name: _text_default(get(key)) for name, key in DETAIL_TEXT_KEYS.items()}
    details["url"] = F.substring(details["url"], 1, URL_MAX_CHARS)
    details["reason"] = F.when(event_type == "deferred", details["response"]).otherwise(details["reason"])
    out.update(details)
    return out


def typed_fields(fields: dict[str, Column]) -> dict[str, Column]:
    """Numbers typed by the webhook rule; ``bad_number`` when any fails."""
    nums = {n: loose_uint(fields[n]) for n in NUMBER_FIELDS}
    ts = nums["timestamp"]
    ts_ok = ts.isNotNull() & (ts <= F.lit(MAX_EPOCH_SECONDS))
    bad = (nums["mailing_id"].isNull() | nums["job_id"].isNull() | nums["queue_id"].isNull()
           | nums["is_test"].isNull() | ~ts_ok)
    return {
        "mailing_id_n": nums["mailing_id"],
        "job_id_n": nums["job_id"],
        "queue_id_n": nums["queue_id"],
        "is_test_b": nums["is_test"] != 0,
        "dt_created": F.when(ts_ok, F.timestamp_seconds(ts).cast("timestamp_ntz")),
        "attempt_n": loose_uint(fields["attempt"]),
        "bad_number": F.coalesce(bad, F.lit(True)),
    }


# The parts of a payload that only some results show.  Each stage copies what it hands on,
# so the others leave them out.
PAYLOAD_PARTS = ("raw", "text", "kinds", "unexpected", "decoded")


def _carry(x: Column, names) -> list[Column]:
    return [x[n].alias(n) for n in names]


def _stage_type(e: Column, keep: tuple[str, ...]) -> Column:
    """The event's type, found once per event and not for each of its keys."""
    return F.struct(*_carry(e, ("pos", *[n for n in ("raw",) if n in keep], "text", "kinds")), event_type_of(e).alias("event_type"))


def _stage_payload(e: Column, extra_keys: tuple[str, ...], keep: tuple[str, ...], only: tuple[str, ...] = ()) -> Column:
    unexpected = [unexpected_keys(e, extra_keys).alias("unexpected")] if "unexpected" in keep else []
    return F.struct(*_carry(e, ("pos", *[n for n in ("raw", "text", "kinds") if n in keep], "event_type")),
                    is_valid_type(e["event_type"]).alias("valid"), *unexpected, decoded_payload(e, extra_keys, only).alias("decoded"))


def _kept_fields(keep: tuple[str, ...]) -> tuple[str, ...]:
    fields = ("pos", "raw", "text", "kinds", "event_type", "valid", "unexpected", "decoded")
    return tuple(n for n in fields if n in keep or n not in PAYLOAD_PARTS)


def _stage_fields(x: Column, extra_keys: tuple[str, ...], keep: tuple[str, ...]) -> Column:
    fields = defaulted_fields(x["event_type"], lambda key: F.element_at(x["decoded"], F.lit(key)))
    custom = [F.nullif(F.element_at(x["decoded"], F.lit(k)), F.lit("")).alias(k) for k in extra_keys]
    return F.struct(*_carry(x, _kept_fields(keep)), *[c.alias(n) for n, c in fields.items()],
                    *([F.struct(*custom).alias("custom")] if custom else []))


_FIELD_NAMES = TEXT_FIELDS + NUMBER_TEXTS + tuple(DETAIL_TEXT_KEYS)


def _stage_typed(x: Column, extra_keys: tuple[str, ...], keep: tuple[str, ...]) -> Column:
    typed = typed_fields({n: x[n] for n in _FIELD_NAMES})
    return F.struct(*_carry(x, _kept_fields(keep) + _FIELD_NAMES + (("custom",) if extra_keys else ())),
                    *[c.alias(n) for n, c in typed.items()])


_TYPED_NAMES = ("mailing_id_n", "job_id_n", "queue_id_n", "is_test_b", "dt_created", "attempt_n", "bad_number")


def is_unattributed(x: Column | DataFrame) -> Column:
    return x["instance"].isin("", "0") & x["install_class"].isin("", "0")


def _stage_disposition(x: Column, extra_keys: tuple[str, ...], keep: tuple[str, ...]) -> Column:
    valid = x["valid"]
    unattributed, non_bulk = is_unattributed(x), reads_as_zero(x["mailing_id"])
    bad = x["bad_number"]
    disposition = (F.when(~valid, F.lit("rejected")).when(unattributed, F.lit("skipped"))
                   .when(non_bulk, F.lit("skipped")).when(bad, F.lit("rejected"))
                   .otherwise(F.lit("accepted")))
    reason = (F.when(~valid, F.lit("bad_event_type")).when(unattributed, F.lit("unattributed"))
              .when(non_bulk, F.lit("non_bulk")).when(bad, F.lit("bad_number")))
    return F.struct(*_carry(x, _kept_fields(keep) + _FIELD_NAMES + _TYPED_NAMES),
                    unattributed.alias("unattributed"), non_bulk.alias("non_bulk"),
                    disposition.alias("disposition0"), reason.alias("reason0"),
                    *_carry(x, ("custom",) if extra_keys else ()))


def _clean_array(events: Column, extra_keys: tuple[str, ...], keep: tuple[str, ...]) -> Column:
    staged = F.transform(events, lambda e: _stage_type(e, keep))
    staged = F.transform(staged, lambda e: _stage_payload(e, extra_keys, keep, () if "decoded" in keep else FIELD_KEYS + extra_keys))
    staged = F.transform(staged, lambda x: _stage_fields(x, extra_keys, keep))
    staged = F.transform(staged, lambda x: _stage_typed(x, extra_keys, keep))
    return F.transform(staged, lambda x: _stage_disposition(x, extra_keys, keep))


def cleaned_requests(requests: DataFrame, extra_keys: tuple[str, ...] = (),
                     keep: tuple[str, ...] = PAYLOAD_PARTS) -> DataFrame:
    """One row per request: ``kind``, raw ``body``, ``evs`` (its cleaned events) and
    ``first_rejected``, the 1-based position of its first rejected event (0 if none).

    Each event in ``evs`` carries its own check result (``disposition0`` and
    ``reason0``); events after ``first_rejected`` become ``not_reached`` when
    exploded by :func:`clean_events`.  ``evs`` is null for an unusable request.
    Of the :data:`PAYLOAD_PARTS` the events have those named by ``keep``; without
    ``text``, ``body`` is kept only for unusable requests, which is all that storing needs.
    """
    req = request_events(requests, with_raw="raw" in keep)
    staged = req.select("request_id", "received_at", "kind", "body",
                        _clean_array(F.col("events"), tuple(extra_keys), keep).alias("evs"))
    first_rejected = F.coalesce(F.array_position(
        F.transform("evs", lambda x: x["disposition0"] == "rejected"), True), F.lit(0))
    body = F.col("body") if "text" in keep else F.when(F.col("evs").isNull(), F.col("body"))
    return staged.select("request_id", "received_at", "kind", body.alias("body"), "evs",
                         first_rejected.cast("int").alias("first_rejected"))


def clean_events(requests: DataFrame | None = None, extra_keys: tuple[str, ...] = (),
                 cleaned_reqs: DataFrame | None = None, keep: tuple[str, ...] = PAYLOAD_PARTS) -> DataFrame:
    """One row per event found in the requests, with every cleaning stage and its
    ``disposition`` and ``why`` (the reason of a rejection or skip).

    Requests with no usable events contribute no rows.  ``extra_keys`` are
    additional allowed payload keys (custom webhook arguments); ``keep`` names
    the :data:`PAYLOAD_PARTS` to show.
    """
    reqs = cleaned_reqs if cleaned_reqs is not None else cleaned_requests(requests, extra_keys, keep)
    return _exploded(reqs, "received_at").filter("pos is not null")


def typed_events(requests: DataFrame) -> DataFrame:
    """One row per event found in the requests: its payload as received, ``event_type`` and whether that is ``valid``."""
    # Outer for the same reason as in _exploded.
    found = request_events(requests, with_raw=False).select("request_id", F.inline_outer("events")).filter("pos is not null")
    return found.select("request_id", F.col("pos").cast("int").alias("pos"), "text", event_type_of(found).alias("event_type"),
                        is_valid_type(event_type_of(found)).alias("valid"))


def staged_events(requests: DataFrame) -> DataFrame:
    """One row per event found in the requests, with a column for the result of each cleaning stage.

    The stages are those of :func:`clean_events`, but each event stands alone: what became of
    the events before it in its request isn't known.  Spark computes only the columns that are used.
    """
    # Payload values are decoded before the arrays are exploded, as Spark would push a filter on them
    # below their own projection and there decode the payload once for each mention.
    staged = F.transform(F.transform("events", lambda e: _stage_type(e, ())), lambda e: _stage_payload(e, (), (), FIELD_KEYS))
    events = (request_events(requests, with_raw=False).select("request_id", "received_at", F.inline_outer(staged)).filter("pos is not null")
              .withColumn("pos", F.col("pos").cast("int")))
    fields = events.select("*", *[c.alias(n) for n, c in defaulted_fields(
        events["event_type"], lambda key: F.element_at(events["decoded"], F.lit(key))).items()])
    return fields.select("*", *[c.alias(n) for n, c in typed_fields({n: fields[n] for n in _FIELD_NAMES}).items()],
                         is_unattributed(fields).alias("unattributed"), reads_as_zero(fields["mailing_id"]).alias("non_bulk"))


def _exploded(cleaned_reqs: DataFrame, *columns: str) -> DataFrame:
    """One row per event with the request's ``columns``; an unusable request has one row, without ``pos``."""
    # inline (not explode + "e.*"): field accesses on an exploded struct would be
    # pushed below the generator, re-running the cleaning once per field.  Outer, as
    # Spark filters the input of a plain inline by its array's size, and there would
    # clean every request again, parsing its body anew for each event.
    exploded = cleaned_reqs.select("request_id", *columns, "first_rejected", F.inline_outer("evs"))
    first = F.col("first_rejected")
    not_reached = (first > 0) & (F.col("pos") + 1 > first)
    return (exploded
            .withColumn("disposition", F.when(not_reached, F.lit("not_reached")).otherwise(F.col("disposition0")))
            .withColumn("why", F.when(not_reached, F.lit(None).cast("string")).otherwise(F.col("reason0")))
            .withColumn("pos", F.col("pos").cast("int"))
            .drop("disposition0", "reason0", "first_rejected"))


# --- Per-stage views -------------------------------------------------------

def validate_event_types(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("request_id", "pos", "event_type", "valid")


def project_allowed_keys(cleaned: DataFrame) -> DataFrame:
    valid = cleaned.filter("valid")
    return valid.select("request_id", "pos", payload_text(projected_payload(valid)).alias("payload"))


def flatten_multi_values(cleaned: DataFrame) -> DataFrame:
    valid = cleaned.filter("valid")
    flat = F.transform_values(
        projected_payload(valid),
        lambda k, v: flatten_value(v, was_string(valid, k)))
    # Outer, as Spark would reduce every payload twice to leave out empty ones before a plain explode.
    return valid.select("request_id", "pos", F.explode_outer(flat).alias("key", "value")).filter("key is not null")


def decode_payloads(cleaned: DataFrame) -> DataFrame:
    valid = cleaned.filter("valid")
    return valid.select("request_id", "pos", F.explode("decoded").alias("key", "value"))


def apply_defaults(cleaned: DataFrame) -> DataFrame:
    valid = cleaned.filter("valid")
    return valid.select("request_id", "pos", "event_type", "email", "category", "mailing_id",
                        "job_id", "queue_id", "instance", "install_class", "servername", "is_test",
                        "timestamp", "url", "reason", "attempt")


def to_event_rows(cleaned: DataFrame) -> DataFrame:
    valid = cleaned.filter("valid")
    bad = F.col("bad_number")
    return valid.select(
        "request_id", "pos", "email", "category", "event_type",
        F.col("mailing_id_n").alias("mailing_id"), F.col("job_id_n").alias("job_id"),
        F.col("queue_id_n").alias("queue_id"), "instance", "install_class", "servername",
        "dt_created", F.col("received_at").alias("dt_received"),
        F.when(F.col("is_test_b").isNotNull(), F.col("is_test_b")).alias("is_test"),
        F.when(bad, F.lit("bad_number")).alias("error"))


def drop_unattributed(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter("valid").select("request_id", "pos", F.col("unattributed").alias("skipped"))


def drop_non_bulk(cleaned: DataFrame) -> DataFrame:
    kept = cleaned.filter(F.col("valid") & ~F.col("unattributed"))
    return kept.select("request_id", "pos", F.col("non_bulk").alias("skipped"))


def audit_unexpected_keys(cleaned: DataFrame) -> DataFrame:
    """Events that will be stored or fail only on numbers, with keys their type does not allow."""
    reached = cleaned.filter(F.col("valid") & ~F.col("unattributed") & ~F.col("non_bulk")
                             & (F.col("disposition") != "not_reached")
                             & (F.size("unexpected") > 0))
    return reached.select("request_id", "pos", "event_type", F.col("unexpected").alias("keys"))


def event_dispositions(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("request_id", "pos", "disposition", F.col("why").alias("reason"))


def accepted_events(cleaned: DataFrame) -> DataFrame:
    """Accepted events in stored-event shape (no id yet), with their detail fields and custom arguments.

    A custom argument that is absent or empty is null.
    """
    acc = cleaned.filter(F.col("disposition") == "accepted")
    return acc.select(
        "request_id", "pos", "email", "category", "event_type",
        F.col("mailing_id_n").alias("mailing_id"), F.col("job_id_n").alias("job_id"),
        F.col("queue_id_n").alias("queue_id"), "instance", "install_class", "servername",
        "dt_created", F.col("received_at").alias("dt_received"), F.col("is_test_b").alias("is_test"),
        *detail_columns(), *(["custom.*"] if "custom" in cleaned.columns else []))


def detail_columns() -> list[Column]:
    """The per-type detail fields of an accepted event, other types' columns null."""
    t = F.col("event_type")

    def only(types, value):
        return F.when(t.isin(*types), value)

    return [
        only(("bounce", "deferred", "delivered", "dropped", "processed"), F.col("smtp_id")).alias("smtp_id"),
        only(("bounce", "deferred", "dropped"), F.col("reason")).alias("reason"),
        only(("delivered",), F.col("response")).alias("response"),
        only(("bounce",), F.col("type")).alias("bounce_type"),
        only(("bounce",), F.col("status")).alias("status"),
        only(("deferred",), F.col("attempt_n")).alias("attempt_num"),
        only(("click",), F.col("url")).alias("url"),
    ]


def reject_quarantine(cleaned_reqs: DataFrame) -> DataFrame:
    """Rejected and not-reached events, plus requests that yield no events, with a reason.

    Takes the output of :func:`cleaned_requests`; request rows carry the whole
    body as ``raw`` and a null ``pos``.
    """
    unusable = F.col("pos").isNull()
    rows = _exploded(cleaned_reqs, "received_at", "kind", "body").filter(
        unusable | F.col("disposition").isin("rejected", "not_reached"))
    return rows.select(
        "request_id", "pos",
        F.when(unusable & (F.col("kind") == "json"), F.lit("bad_body")).when(unusable, F.lit("bad_method"))
        .when(F.col("disposition") == "not_reached", F.lit("not_reached")).otherwise(F.col("why")).alias("reason"),
        "received_at", F.when(unusable, F.col("body")).otherwise(F.col("raw")).alias("raw"))


def batch_outcomes(cleaned_reqs: DataFrame) -> DataFrame:
    """Status per request (200, 400, 500) and counts of its events by disposition.

    Computed on the request row itself from its event array: no shuffle.
    """
    evs = F.coalesce(F.col("evs"), F.array().cast(cleaned_reqs.schema["evs"].dataType))
    first = F.col("first_rejected")
    total = F.size(evs)
    reached = F.when(first > 0, F.slice(evs, 1, F.greatest(first - 1, F.lit(0)))).otherwise(evs)
    reached = F.when(first == 1, F.array().cast(cleaned_reqs.schema["evs"].dataType)).otherwise(reached)

    def count(d: str) -> Column:
        return F.size(F.filter(reached, lambda x: x["disposition0"] == d))

    rejected = F.when(first > 0, F.lit(1)).otherwise(F.lit(0))
    not_reached = F.when(first > 0, total - first).otherwise(F.lit(0))
    status = (F.when(F.col("kind") == "bad_method", F.lit(400))
              .when(F.col("evs").isNull() | (first > 0), F.lit(500))
              .otherwise(F.lit(200)))
    return cleaned_reqs.select(
        "request_id", status.cast("int").alias("status"), total.cast("int").alias("events"),
        count("accepted").cast("int").alias("accepted"), count("skipped").cast("int").alias("skipped"),
        rejected.cast("int").alias("rejected"), not_reached.cast("int").alias("not_reached"))
