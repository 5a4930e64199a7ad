"""Column layouts and fixed vocabularies of the event tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine event types a webhook may post, in the column order used by reports.
REPORT_EVENTS = (
    "processed", "delivered", "dropped", "deferred", "bounce",
    "open", "click", "spamreport", "unsubscribe",
)
EVENT_TYPES = frozenset(REPORT_EVENTS)

# Payload keys every event type may carry.
COMMON_KEYS = (
    "category", "email", "event", "sg_event_id", "sg_message_id", "timestamp", "unique_args",
    "mailing_id", "job_id", "is_test", "queue_id", "instance", "install_class", "servername",
)

# Further payload keys allowed per event type.
TYPE_KEYS = {
    "bounce": ("bounce_classification", "ip", "reason", "smtp-id", "status", "tls", "type"),
    "click": ("ip", "url", "url_offset", "useragent"),
    "deferred": ("attempt", "domain", "from", "ip", "reason", "response", "smtp-id", "tls"),
    "delivered": ("ip", "response", "smtp-id", "tls"),
    "dropped": ("reason", "smtp-id"),
    "open": ("ip", "sg_content_type", "sg_machine_open", "useragent"),
    "processed": ("pool", "send_at", "smtp-id"),
    "spamreport": ("useragent",),
    "unsubscribe": ("date", "reseller_id", "useragent"),
}

# Payload fields typed as numbers when an event is stored.
NUMBER_FIELDS = ("mailing_id", "job_id", "queue_id", "is_test", "timestamp")

# Longest stored click url, in characters.
URL_MAX_CHARS = 255

INCOMING_COLUMNS = (
    "event_id", "email", "category", "event_type", "mailing_id", "job_id", "queue_id",
    "instance", "install_class", "servername", "dt_created", "dt_received", "is_test",
)

DETAIL_COLUMNS = ("smtp_id", "reason", "response", "bounce_type", "status", "attempt_num", "url")

# Detail fields kept per event type (the per-type detail tables).
DETAIL_FIELDS = {
    "bounce": ("reason", "bounce_type", "status", "smtp_id"),
    "click": ("url",),
    "deferred": ("reason", "attempt_num", "smtp_id"),
    "delivered": ("response", "smtp_id"),
    "dropped": ("reason", "smtp_id"),
    "processed": ("smtp_id",),
    "open": (),
    "spamreport": (),
    "unsubscribe": (),
}

SUMMARY_COLUMNS = (
    "mailing_id", "instance", "install_class", "event", "category", "count", "dt_first", "dt_last",
)

ARCHIVE_COLUMNS = (
    "event_id", "message_id", "job_id", "queue_id", "event_type", "result", "email", "is_test",
    "dt_created", "dt_received", "dt_processed",
)

INCOMING_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("mailing_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("queue_id", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("install_class", T.StringType()),
    T.StructField("servername", T.StringType()),
    T.StructField("dt_created", T.TimestampNTZType()),
    T.StructField("dt_received", T.TimestampNTZType()),
    T.StructField("is_test", T.BooleanType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("query_string", T.StringType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("mailing_id", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("install_class", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("dt_first", T.TimestampNTZType()),
    T.StructField("dt_last", T.TimestampNTZType()),
])
