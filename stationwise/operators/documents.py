"""Parsing landed weather-service documents into rows, with reject reasons.

An observation response is a GeoJSON FeatureCollection.  Only the fields
the tables need are read (a declared ``from_json`` schema), so the many
other fields of the payload, some long, are skipped by the parser rather
than materialised.

Every response is classified once.  A response is refused as a whole, in
this order, for ``http_status`` (not 200), ``not_json`` (the body is not a
JSON object) or ``no_features`` (no features array).  In the other
responses each feature is refused for ``no_geometry``, ``coordinate_count``
(not exactly two), ``no_timestamp`` (missing, null or empty) or
``bad_timestamp`` (not ISO-8601 with an offset).  A missing or null measure
is not a reason, and an empty features array is simply no data.  Refusals
are returned as rows instead of failing the load, so a bad body is never
mistaken for "no new data".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.functions.measures import round2
from stationwise.functions.timestamps import parse_iso_instant
from stationwise.schemas import OBSERVATION_DOCUMENT, STATION_DOCUMENT

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
_END = "end of body"

_FEATURE_TYPE = OBSERVATION_DOCUMENT["features"].dataType.elementType

RESPONSE_REASONS = ("http_status", "not_json", "no_features")
FEATURE_REASONS = ("no_geometry", "coordinate_count", "no_timestamp", "bad_timestamp")


def _parsed(body: str, document: T.StructType) -> Column:
    """The body between brackets with an end marker behind it, parsed as ``document``.

    Whatever follows the first complete value of the body keeps the marker from
    being the second element, so one parse also shows whether the body is complete.
    """
    marked = T.StructType([*document.fields, T.StructField(_END, T.BooleanType())])
    return F.from_json(F.concat(F.lit("["), F.col(body), F.lit(f',{{"{_END}":true}}]')),
                       T.ArrayType(marked), PARSE_OPTIONS)


def _one_object(parsed: Column) -> Column:
    """True when the marked body of :func:`_parsed` was one JSON object."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, 1)[_END]
                      & F.get(parsed, 0).isNotNull(), F.lit(False))


def parse_responses(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Responses with the features array and a response-level reject reason.

    Returns ``keep`` columns plus ``response_reason`` (NULL for an accepted
    response) and ``features``.  Bodies of refused statuses are not parsed,
    and every other body is parsed once: the parsed document is referenced
    several times, which keeps the optimizer from inlining (and so
    repeating) the parse.  Only a body with features or coordinates that
    can't be used is read again, to tell whether it is JSON at all.
    """
    ok_status = F.col("http_status") == 200
    doc = F.when(ok_status, _parsed("body", OBSERVATION_DOCUMENT))
    parsed = responses.select(*keep, "http_status", "body", doc.alias("_doc"))
    typed = F.get(F.col("_doc"), 0)["features"]
    # One element that is no object voids the typed array; then each is parsed by itself.
    texts = F.from_json(F.col("body"), "features array<string>")["features"]
    features = F.coalesce(typed, F.transform(texts, lambda text: F.from_json(text, _FEATURE_TYPE)))
    doubtful = typed.isNull() | F.exists(typed, lambda f: f["geometry"].isNotNull()
                                         & f["geometry"]["coordinates"].isNull())
    no_json = ~_one_object(F.col("_doc")) | (
        F.coalesce(doubtful, F.lit(False)) & F.json_object_keys(F.col("body")).isNull())
    reason = (F.when(~ok_status | F.col("http_status").isNull(), F.lit("http_status"))
              .when(no_json, F.lit("not_json"))
              .when(features.isNull(), F.lit("no_features")))
    return parsed.select(*keep, reason.alias("response_reason"), features.alias("features"))


def _feature_reason():
    geometry = F.col("feature")["geometry"]
    coords = geometry["coordinates"]
    ts = F.col("feature")["properties"]["timestamp"]
    return (F.when(F.col("feature").isNull() | geometry.isNull() | coords.isNull(),
                   F.lit("no_geometry"))
            .when(F.size(coords) != 2, F.lit("coordinate_count"))
            .when(ts.isNull() | (ts == ""), F.lit("no_timestamp"))
            .when(F.col("instant").isNull(), F.lit("bad_timestamp")))


def classify(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per refused response and one per feature of the others.

    Columns: ``keep``, ``feature_index`` (0-based; NULL on a response-level
    row), ``feature`` (the parsed struct), ``instant`` (the feature time as a
    UTC wall clock) and ``reason`` (NULL for a valid feature).  An accepted
    response with an empty features array gives no row.  A single generator
    emits both kinds of row, so each body is read and parsed once even when
    both the rejects and the valid features are used, and filters on the
    emitted rows cannot be pushed below the parse.
    """
    parsed = parse_responses(responses, keep)
    one_reject = F.array(F.struct(F.lit(None).cast("int").alias("feature_index"),
                                  F.lit(None).cast(_FEATURE_TYPE).alias("feature"),
                                  F.col("response_reason").alias("response_reason")))
    per_feature = F.transform(
        F.col("features"),
        lambda f, i: F.struct(i.cast("int").alias("feature_index"), f.alias("feature"),
                              F.lit(None).cast("string").alias("response_reason")))
    entries = F.when(F.col("response_reason").isNotNull(), one_reject).otherwise(per_feature)
    rows = parsed.select(*keep, F.inline(entries))
    # Put out by a generator too, so that what refers to the time doesn't parse it again.
    instant = parse_iso_instant(F.col("feature")["properties"]["timestamp"]).alias("instant")
    rows = rows.select("*", F.inline(F.array(F.struct(instant))))
    reason = F.coalesce(F.col("response_reason"), _feature_reason())
    return rows.withColumn("reason", reason).drop("response_reason")


def rejects(classified: DataFrame, keep: list[str]) -> DataFrame:
    """The refused responses and features of :func:`classify`'s output."""
    return (classified.where(F.col("reason").isNotNull())
            .select(*keep, "feature_index", "reason"))


def valid(classified: DataFrame) -> DataFrame:
    """The valid features of :func:`classify`'s output, with the raw time text."""
    return (classified.where(F.col("reason").isNull())
            .withColumn("timestamp_text", F.col("feature")["properties"]["timestamp"])
            .drop("reason"))


def quarantine(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every refused response and feature with its reason.

    Columns: ``response_id``, ``feature_index``, ``station_id``, ``reason``
    (plus any ``extra`` response columns).
    """
    keep = ["response_id", "station_id"] + list(extra or [])
    return rejects(classify(responses, keep), keep).select(
        "response_id", "feature_index", "station_id", "reason", *(extra or []))


def valid_features(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The valid features of the accepted responses, before flattening.

    Keeps ``response_id``, ``station_id`` (the requested one; any id in the
    payload is ignored), ``feature_index``, ``instant``, the raw timestamp
    text and the ``feature`` struct, plus ``extra`` response columns.
    """
    keep = ["response_id", "station_id"] + list(extra or [])
    return valid(classify(responses, keep))


def feature_values(rounded: bool) -> list:
    """Columns of a valid feature: coordinates by position and the measures."""
    props = F.col("feature")["properties"]
    coords = F.col("feature")["geometry"]["coordinates"]
    measures = [("temperature", props["temperature"]["value"]),
                ("wind_speed", props["windSpeed"]["value"]),
                ("humidity", props["relativeHumidity"]["value"])]
    cols = [F.get(coords, 0).alias("latitude"), F.get(coords, 1).alias("longitude")]
    for name, value in measures:
        cols.append((round2(value) if rounded else value).alias(name))
    return cols


def flatten_observations(responses: DataFrame) -> DataFrame:
    """One flat row per valid feature, values exactly as received."""
    values = feature_values(rounded=False)
    return valid_features(responses).select(
        "response_id", "feature_index", "station_id", *values[:2],
        F.col("timestamp_text").alias("observation_timestamp"), *values[2:])


def load_rows(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid features as weather_obs rows: UTC time and rounded measures."""
    values = feature_values(rounded=True)
    return features.select(*(extra or []), "station_id", *values[:2],
                           F.col("instant").alias("observation_timestamp"), *values[2:])


def geojson_coordinates(responses: DataFrame) -> DataFrame:
    """Coordinates of every valid feature in both orders.

    ``latitude``/``longitude`` are positional, as the tables store them
    (really longitude then latitude); ``true_longitude``/``true_latitude``
    follow GeoJSON, where longitude comes first.
    """
    coords = F.col("feature")["geometry"]["coordinates"]
    return valid_features(responses).select(
        "response_id", "feature_index", "station_id",
        F.get(coords, 0).alias("latitude"), F.get(coords, 1).alias("longitude"),
        F.get(coords, 0).alias("true_longitude"), F.get(coords, 1).alias("true_latitude"))


# --- station documents --------------------------------------------------------

def parse_station_docs(docs: DataFrame) -> DataFrame:
    """Station documents with a reject reason and the consumed properties.

    A document is refused for ``http_status`` (not 200), ``not_json`` (not a
    JSON object) or ``no_properties`` (no properties object).  Text is kept
    exactly as received: no trimming, case or Unicode change; JSON escapes
    are decoded.  Adds ``reason``, ``station_name`` and ``station_timezone``.
    """
    ok_status = F.col("http_status") == 200
    doc = F.when(ok_status, _parsed("body", STATION_DOCUMENT))
    others = [c for c in docs.columns]
    parsed = docs.select(*others, doc.alias("_doc"))
    props = F.get(F.col("_doc"), 0)["properties"]
    reason = (F.when(~ok_status | F.col("http_status").isNull(), F.lit("http_status"))
              .when(~_one_object(F.col("_doc")), F.lit("not_json"))
              .when(props.isNull(), F.lit("no_properties")))
    # Emitted through a one-element generator, like the observation rows, so
    # that a later filter on the reason cannot be pushed below the parse
    # and repeat it.
    fields = F.array(F.struct(reason.alias("reason"), props["name"].alias("station_name"),
                              props["timeZone"].alias("station_timezone")))
    return parsed.select(*others, F.inline(fields))


def flatten_station_docs(docs: DataFrame) -> DataFrame:
    """One station row per accepted document, under its own ``doc_id``."""
    return (parse_station_docs(docs).where(F.col("reason").isNull())
            .select("doc_id", "run_id", "station_id", "station_name", "station_timezone"))


def station_key_violations(flat: DataFrame, group: list[str]) -> DataFrame:
    """Groups of ``group`` + station id holding different station rows.

    Equal rows (NULL equal to NULL, text compared exactly) count once; a
    group with more than one distinct (name, time zone) pair would break
    the station table's primary key.  Counted in two map-side-combined
    aggregation steps.
    """
    pairs = (flat.groupBy(*group, "station_id", "station_name", "station_timezone")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy(*group, "station_id")
            .agg(F.sum("n").alias("documents"), F.count(F.lit(1)).alias("variants"))
            .where((F.col("variants") > 1) | F.col("station_id").isNull()))
