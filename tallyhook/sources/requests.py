"""Landed webhook requests → raw event records.

A request with a JSON content type must hold a non-empty JSON array of
objects; any other POST (body) or GET (query string) carries one URL-encoded
event.  Each request row is turned into an *array* of its raw events, so all
per-request logic (such as stopping at the first bad event) runs inside the
row with no shuffle; the arrays are exploded only at the end.

Raw event struct fields:
  pos   position in the request (0-based)
  text  key → value text (strings unescaped; other JSON values as compact JSON)
  kinds key → the JSON value with its type, repeated keys as received (null for form events: all text)
  raw   the event's JSON text as received, or the whole form text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhook.functions.text import url_decode_lenient

JSON_TYPE = "application/json"
# Strict JSON: no single quotes, no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The parts of a JSON text: each brace outside strings, what lies between braces, and a quote that
# never closes.  Possessive, so that the matcher's stack doesn't grow with the text.
BRACE_PARTS = r'(?s)[{}]|(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")++|"'

OUTER = 1 << 32


def is_json_request() -> Column:
    return F.coalesce(F.col("content_type").contains(JSON_TYPE), F.lit(False))


def form_text() -> Column:
    """Text carrying a form event: POST body or GET query string; null otherwise."""
    not_json = ~is_json_request()
    return (F.when(not_json & (F.col("method") == "POST"), F.coalesce(F.col("body"), F.lit("")))
            .when(not_json & (F.col("method") == "GET"), F.coalesce(F.col("query_string"), F.lit(""))))


def request_kind() -> Column:
    """'json', 'form' or 'bad_method'."""
    return (F.when(is_json_request(), F.lit("json"))
            .when(F.col("method").isin("POST", "GET"), F.lit("form"))
            .otherwise(F.lit("bad_method")))


def _json_parses() -> list[Column]:
    """The parses of a JSON body: value texts, value kinds, and its parts.

    Parsing as ``array<map<...>>`` nulls the whole body when any element is
    not an object, which is exactly when the request is unusable.
    """
    body = F.when(F.col("kind") == "json", F.col("body"))
    return [
        F.from_json(body, "array<map<string,string>>", JSON_OPTIONS).alias("_jt"),
        F.from_json(body, "array<map<string,variant>>", JSON_OPTIONS).alias("_jv"),
        F.regexp_extract_all(body, F.lit(BRACE_PARTS), F.lit(0)).alias("_parts"),
    ]


def _object_spans(parts: Column) -> Column:
    """Where each outermost object lies among the :data:`BRACE_PARTS` of a JSON text: first part and number of parts."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit(0).alias("first"),
                     F.array().cast("array<struct<first:int,n:int>>").alias("spans"))

    def step(s: Column, part: Column) -> Column:
        at, opens, closes = s["at"] + 1, part == "{", part == "}"
        span = F.struct(s["first"].alias("first"), (at - s["first"] + 1).alias("n"))
        return F.struct(
            at.alias("at"),
            (s["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            F.when(opens & (s["depth"] == 0), at).otherwise(s["first"]).alias("first"),
            F.when(closes & (s["depth"] == 1), F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda s: s["spans"])


def _outer_objects(parts: Column) -> Column:
    """The number of outermost objects among the :data:`BRACE_PARTS` of a JSON text times ``OUTER``, plus the braces left open."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda s, part: (
        F.when(part == "{", s + F.lit(1)).when(part == "}", s + F.when(s % F.lit(OUTER) == 1, F.lit(OUTER - 1)).otherwise(F.lit(-1))).otherwise(s)))


def _json_events(with_raw: bool) -> Column:
    """Array of raw event structs of a JSON body; null when the body is not usable."""
    texts, kinds, spans, parts = F.col("_jt"), F.col("_jv"), F.col("_spans"), F.col("_parts")
    # The parser stops after the first value, so what follows the last event is checked here: the last
    # brace closes it, as any later object would count too, and one part follows, the closing bracket.
    alone = ((F.col("_outer") == F.size(texts) * F.lit(OUTER)) & (F.try_element_at(parts, F.lit(-2)) == "}")
             & F.try_element_at(parts, F.lit(-1)).rlike(r"\A[ \t\r\n]*\][ \t\r\n]*\z"))
    usable = (texts.isNotNull() & (F.size(texts) > 0) & F.coalesce(alone, F.lit(False))
              & ~F.exists(texts, lambda m: m.isNull()))

    def raw(i):
        span = F.try_element_at(spans, i + 1)
        return F.array_join(F.slice(parts, span["first"], span["n"]), "")

    events = F.transform(texts, lambda m, i: F.struct(
        i.alias("pos"),
        last_wins(m).alias("text"),
        F.try_element_at(kinds, i + 1).alias("kinds"),
        *([raw(i).alias("raw")] if with_raw else [])))
    return F.when(usable, events)


def last_wins(m: Column) -> Column:
    """Rebuild a parsed JSON object map so a repeated key keeps its last value.

    The JSON reader keeps every occurrence of a repeated key; rebuilding the
    map under the session's last-wins key policy keeps one entry per key, at
    the key's first position, holding its last value.
    """
    return F.map_from_entries(F.map_entries(m))


def form_entries(text: Column) -> Column:
    """URL-encoded ``k=v&...`` text → array of (arr, k, v) with decoded keys and values.

    Empty pairs are ignored; a pair without '=' has value ''.  ``arr`` marks a
    key written with a trailing ``[]`` (removed from ``k``).
    """
    pairs = F.filter(F.split(text, "&"), lambda p: p != F.lit(""))

    def split_pair(p):
        eq = F.instr(p, "=")
        key = url_decode_lenient(F.substring_index(p, "=", 1))
        value = F.when(eq > 0, url_decode_lenient(p.substr(eq + 1, F.length(p)))).otherwise(F.lit(""))
        is_arr = key.endswith("[]")
        return F.struct(is_arr.alias("arr"),
                        F.when(is_arr, key.substr(F.lit(1), F.length(key) - 2)).otherwise(key).alias("k"),
                        value.alias("v"))

    return F.transform(pairs, split_pair)


def form_map(entries: Column) -> Column:
    """Entries of :func:`form_entries` → payload map.

    An array key keeps its first value; otherwise a repeated key keeps its
    last value (maps are built with last-wins key handling).
    """
    first_of_array = F.filter(entries, lambda e, i: ~e["arr"] | ~F.exists(
        F.slice(entries, 1, i), lambda x: x["arr"] & (x["k"] == e["k"])))
    return F.map_from_entries(F.transform(first_of_array, lambda e: F.struct(e["k"], e["v"])))


def _form_events(with_raw: bool) -> Column:
    return F.array(F.struct(
        F.lit(0).alias("pos"),
        form_map(F.col("_form")).alias("text"),
        F.lit(None).cast("map<string,variant>").alias("kinds"),
        *([form_text().alias("raw")] if with_raw else [])))


def request_events(requests: DataFrame, with_raw: bool = True) -> DataFrame:
    """One row per request with ``kind`` and ``events`` (array of raw events, null if unusable)."""
    kinded = requests.select(
        "request_id", "received_at", "method", "content_type", "body", "query_string",
        request_kind().alias("kind"))
    staged = kinded.select(
        "*", *_json_parses(),
        F.when(F.col("kind") == "form", form_entries(form_text())).alias("_form"))
    events = (F.when(F.col("kind") == "json", _json_events(with_raw))
              .when(F.col("kind") == "form", _form_events(with_raw)))
    staged = staged.withColumns({"_outer": _outer_objects(F.col("_parts")), "_spans": _object_spans(F.col("_parts"))})
    return staged.select("request_id", "received_at", "method", "content_type", "body",
                         "query_string", "kind", events.alias("events"))


def payload_text(text: Column) -> Column:
    """Payload as text: JSON null becomes the text 'null'."""
    return F.transform_values(text, lambda k, v: F.coalesce(v, F.lit("null")))


def read_json_batches(requests: DataFrame) -> DataFrame:
    """One raw record per element of usable JSON request bodies, in array order."""
    # Outer: Spark would parse every body once more to leave out unusable ones before a plain inline.
    ev = request_events(requests.filter(is_json_request())).select("request_id", "received_at", F.inline_outer("events"))
    return ev.filter("pos is not null").select("request_id", F.col("pos").cast("int").alias("pos"), "received_at",
                                               payload_text(F.col("text")).alias("payload"), F.col("raw").alias("raw_json"))


def read_form_events(requests: DataFrame) -> DataFrame:
    """One raw record per URL-encoded POST body or GET query string."""
    req = requests.filter((~is_json_request()) & F.col("method").isin("POST", "GET"))
    staged = req.select("request_id", "received_at", form_entries(form_text()).alias("_form"))
    return staged.select("request_id", F.lit(0).cast("int").alias("pos"), "received_at",
                         form_map(F.col("_form")).alias("payload"))
