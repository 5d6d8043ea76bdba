"""The statistics API page log: validation, current pages and observations.

Each fetch of an API page is one row (``url, dataset, page, fetched_at,
http_status, body``). Checking a body parses it once into a VARIANT, which keeps
JSON types; reading its observations parses it once more, into text. A fetch is valid when its status is
200 and its body is a JSON object with a string ``identifier``, an object
``title`` with a string ``fr``, and an ``observations`` array.

The current page of a url is its latest valid fetch (ties: greatest body).
It is chosen by the times of the fetches alone. Bodies are fetched afterwards, for
the chosen times only, and are neither sorted nor held, as they are long and many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.numbers import is_decimal_text, to_number
from areastats.operators.filters import likely_matches

VALUE_PATH = "$.measures.OBS_VALUE_NIVEAU.value"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# A number outside of strings, after whatever leads up to it. A JSON parser would write 1.50 as 1.5,
# so numbers are quoted before observations are read as text.
_NUMBER = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)"""
# An array or object inside the fields of an observation; quotes would show in its text.
_NESTED_FIELD = r"""\"(?:dimensions|attributes)"\s*:\s*\{[^{}]*[{\[]"""

# Strict JSON: no single quotes and no NaN/Infinity literals. A body that does
# not fit the schema lands in the corrupt-record column.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                 "columnNameOfCorruptRecord": "_corrupt"}
# Page envelope: only the observations array is typed, every leaf is a VARIANT,
# so the parse fails only when the body is not an object or observations is
# present but not an array.
ENVELOPE_SCHEMA = "_corrupt string, identifier variant, title variant, observations array<variant>"
# Fast path for observations of the usual shape; a page with any other shape
# fails this schema and is read through the envelope instead.
OBSERVATION_SCHEMA = ("_corrupt string, observations array<struct<dimensions map<string,string>, "
                      "attributes map<string,string>, measures struct<OBS_VALUE_NIVEAU: struct<value: variant>>>>")


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Spark copies an aliased expression into every place that references it
    (and into pushed-down filters), so a parse referenced five times would
    run five times. Passing it through a one-element ``transform`` binds it
    to a lambda variable instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _assessment(status: Column, body: Column):
    def assess(listed: Column) -> Column:
        # As the only element of an array, a body can have nothing after its closing brace.
        braced = body.rlike(r"^[ \t\r\n]*\{") & F.try_variant_get(listed, "$[1]", "variant").isNull()
        is_object = F.coalesce(braced & F.try_variant_get(listed, "$[0]", "variant").isNotNull(), F.lit(False))
        texts = [_variant_type(F.try_variant_get(listed, path, "variant")) == "STRING" for path in ("$[0].identifier", "$[0].title.fr")]

        def judge(n_obs: Column) -> Column:
            # Most fetches are complete, so that is settled before the page is taken out to tell why one is not.
            complete = F.coalesce(braced & texts[0] & texts[1] & (n_obs >= 0), F.lit(False))
            reason = (F.when(status.isNull() | (status != 200), F.lit("http_status"))
                      .when(complete, F.lit(None))
                      .when(~is_object, F.lit("unparsable"))
                      .otherwise(F.lit("missing_field")))
            return bind(reason, lambda r: F.struct(r.alias("reason"), F.when(r.isNull(), n_obs).cast("int").alias("n_observations")))

        return bind(F.size(F.try_variant_get(listed, "$[0].observations", "array<variant>")), judge)
    return assess


def check_fetches(pages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and ``n_observations`` to every fetch.

    Reasons, first failing: ``http_status`` (null or not 200), ``unparsable``
    (null body or not a JSON object), ``missing_field`` (identifier or title.fr
    absent or not a string, observations absent or not an array). Each body is
    parsed once; the assessment is produced by a generator, so a later filter on
    ``reason`` stays above it instead of re-parsing the body.
    """
    status, body = F.col("http_status"), F.col("body")
    listed = F.when(status == 200, F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))))
    assessment = F.transform(F.array(listed), _assessment(status, body))
    return pages.select(*[F.col(c) for c in pages.columns], F.inline(assessment))


def quarantine_api_pages(pages: DataFrame) -> DataFrame:
    """Fetches that are not valid, with the first reason; repeats kept."""
    checked = check_fetches(pages.select("url", "fetched_at", "http_status", "body"))
    return checked.where(F.col("reason").isNotNull()).select("url", "fetched_at", "http_status", "reason")


def valid_fetches(pages: DataFrame) -> DataFrame:
    return check_fetches(pages).where(F.col("reason").isNull()).drop("reason")


#: Stands for the time of fetches without one, which come before all others.
NO_TIME = -2**63


def _with_time(pages: DataFrame) -> DataFrame:
    return pages.withColumn("time", F.coalesce(F.unix_micros("fetched_at"), F.lit(NO_TIME)))


def fetch_times(pages: DataFrame) -> DataFrame:
    """The times (in microseconds) at which each url has a valid fetch: url, time, n_observations.

    ``n_observations`` is null if the url has several fetches at that time.
    """
    checked = _with_time(check_fetches(pages.select("url", "fetched_at", "http_status", "body")))
    return checked.groupBy("url", "time").agg(
        F.when(F.count("*") == 1, F.max("n_observations")).alias("n_observations"),
        F.count_if(F.col("reason").isNull()).alias("_valid")).where("_valid > 0").drop("_valid")


def fetches_at(pages: DataFrame, chosen: DataFrame, best: Callable[..., Column] = F.max_by) -> DataFrame:
    """The valid fetch of each url and time in ``chosen``, with the other columns of both.

    ``chosen`` has rows of ``fetch_times``. Among several fetches of one url and
    time, the ``best`` by body is taken.
    """
    keys = chosen.withColumnRenamed("url", "_url").withColumnRenamed("time", "_time")
    # True of every row, but with all columns in use Spark works out ``chosen`` once for both joins.
    wanted = chosen.where("n_observations is null or n_observations >= 0")
    likely = likely_matches(_with_time(pages), wanted, "url", "time")
    # The bodies stream past a hash table of the times; a merge join would sort them.
    found = likely.join(keys.hint("shuffle_hash"), F.col("url").eqNullSafe(F.col("_url")) & (F.col("time") == F.col("_time"))).drop("_url", "_time")
    alone = found.where("n_observations is not null").drop("time", "http_status")
    tied = check_fetches(found.where("n_observations is null").drop("n_observations")).where("reason is null")
    one = tied.groupBy("url", "time").agg(best(F.struct(*(c for c in alone.columns if c != "url")), F.col("body")).alias("w"))
    return alone.unionByName(one.select("url", "w.*"))


def current_pages(pages: DataFrame) -> DataFrame:
    """One row per url: its latest valid fetch, body included."""
    last = fetch_times(pages).groupBy("url").agg(F.max("time").alias("time"), F.max_by("n_observations", "time").alias("n_observations"))
    return fetches_at(pages, last).select("url", "dataset", "page", "fetched_at", "n_observations", "body")


def latest_api_pages(pages: DataFrame) -> DataFrame:
    """The current version of each page, without its body."""
    return current_pages(pages).select("url", "dataset", "page", "fetched_at", "n_observations")


def _observation_from_variant(o: Column) -> Column:
    return F.struct(
        F.try_variant_get(o, "$.dimensions", "map<string,string>").alias("dimensions"),
        F.try_variant_get(o, "$.attributes", "map<string,string>").alias("attributes"),
        F.struct(F.struct(F.try_variant_get(o, VALUE_PATH, "variant").alias("value")).alias("OBS_VALUE_NIVEAU"))
        .alias("measures"))


def observation_parts(pages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per observation: url, dataset, obs_index, dims, attrs, raw value, and the page's columns ``also``."""
    typed = F.from_json("body", OBSERVATION_SCHEMA, _JSON_OPTIONS)
    loose = F.from_json("body", ENVELOPE_SCHEMA, _JSON_OPTIONS)
    obs = bind(typed, lambda t: F.when(t["_corrupt"].isNull(), t["observations"]).otherwise(
        F.transform(loose["observations"], _observation_from_variant)))
    exploded = pages.select("url", "dataset", *also, F.posexplode(obs).alias("obs_index", "o"))
    return exploded.select(
        "url", "dataset", F.col("obs_index").cast("int").alias("obs_index"),
        F.col("o.dimensions").alias("dims"), F.col("o.attributes").alias("attrs"),
        F.col("o.measures.OBS_VALUE_NIVEAU.value").alias("raw_value"), *also)


def merged_fields(dims: Column, attrs: Column) -> Column:
    """Dimensions with attributes laid over them key by key; null maps count as empty."""
    empty = F.create_map().cast("map<string,string>")
    d = F.coalesce(dims, empty)
    a = F.coalesce(attrs, empty)
    return F.map_zip_with(d, a, lambda k, v1, v2: F.when(F.map_contains_key(a, k), v2).otherwise(v1))


def value_type(raw: Column) -> Column:
    return F.schema_of_variant(raw)


def numeric_value(raw: Column) -> Column:
    """A JSON number, or a string holding a plain decimal number, as double; else null."""
    t = value_type(raw)
    return (F.when(t.rlike(_NUMERIC_VARIANT), F.try_variant_get(raw, "$", "double"))
            .when(t == "STRING", to_number(F.try_variant_get(raw, "$", "string"))))


def flatten_observations(current: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per observation of the given pages, with their columns ``also``; numbers among the fields keep their own text."""
    exact = F.when(F.col("body").rlike(_NESTED_FIELD), F.col("body")).otherwise(F.regexp_replace("body", _NUMBER, '$1"$2"'))
    parts = observation_parts(current.select("url", "dataset", exact.alias("body"), *also), also)
    return parts.select("url", "obs_index", "dataset", merged_fields(F.col("dims"), F.col("attrs")).alias("fields"),
                        numeric_value(F.col("raw_value")).alias("value"), *also)


def observations(pages: DataFrame) -> DataFrame:
    """Flat observations of the current pages of a raw page log."""
    return flatten_observations(current_pages(pages))


def scan_observation_files(spark, path: str, dataset: str | None = None, skip_invalid: bool = True) -> DataFrame:
    """Flat observations of API responses saved as files (one JSON response per file).

    Each file is read whole by one task (a response cannot be split) and
    treated as a successful fetch whose url is the file path. Responses that
    are not valid pages are skipped, or fail the job without ``skip_invalid``.
    """
    text = spark.read.text(path, wholetext=True)
    log = text.select(F.col("_metadata.file_path").alias("url"), F.lit(dataset).cast("string").alias("dataset"),
                      F.lit(None).cast("bigint").alias("page"), F.col("_metadata.file_modification_time")
                      .alias("fetched_at"), F.lit(200).alias("http_status"), F.col("value").alias("body"))
    checked = check_fetches(log)
    invalid = F.lit(False) if skip_invalid else F.raise_error(
        F.concat(F.lit("areastats: not a page of observations: "), "url")).cast("boolean")
    return flatten_observations(checked.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(invalid)))


def observation_columns(obs: DataFrame) -> DataFrame:
    """Every field name per dataset with the number of observations carrying it."""
    return (obs.select("dataset", F.explode(F.map_keys("fields")).alias("field"))
            .groupBy("dataset", "field").agg(F.count(F.lit(1)).alias("n_observations")))


def observation_quality_report(current: DataFrame) -> DataFrame:
    """Per dataset, counts of absent, null, textual and unparsable values and overrides."""
    parts = observation_parts(current)
    raw = F.col("raw_value")
    t = value_type(raw)
    is_text = F.coalesce(t == "STRING", F.lit(False))
    unparsed = is_text & ~F.coalesce(is_decimal_text(F.try_variant_get(raw, "$", "string")), F.lit(False))
    override = F.exists(F.map_keys(F.coalesce("attrs", F.create_map().cast("map<string,string>"))),
                        lambda k: F.coalesce(F.map_contains_key("dims", k), F.lit(False)))
    return parts.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_if(raw.isNull()).alias("n_value_absent"),
        F.count_if(F.coalesce(F.is_variant_null(raw), F.lit(False))).alias("n_value_null"),
        F.count_if(is_text).alias("n_value_text"),
        F.count_if(unparsed).alias("n_value_unparsed"),
        F.count_if(override).alias("n_override"),
        F.count_if(F.col("attrs").isNull()).alias("n_no_attributes"))


def geo_token(index: int) -> Column:
    """Token ``index`` of the GEO field split on '-' (null when absent)."""
    return F.get(F.split(F.col("fields")["GEO"], "-"), index)


def has_geo_token(token: str) -> Column:
    return F.coalesce(F.array_contains(F.split(F.col("fields")["GEO"], "-"), token), F.lit(False))


def field_is(name: str, value: str) -> Column:
    return F.coalesce(F.col("fields")[name] == value, F.lit(False))


def slice_observations(obs: DataFrame, dataset: str, level: str, filters: dict[str, list[str]]) -> DataFrame:
    """Observations of ``dataset`` at GEO level ``level`` whose fields match every filter."""
    cond = (F.col("dataset") == dataset) & F.coalesce(geo_token(1) == level, F.lit(False))
    for name, allowed in filters.items():
        cond = cond & F.coalesce(F.col("fields")[name].isin(list(allowed)), F.lit(False))
    return obs.where(cond).select("url", "obs_index", "fields", "value")


def observations_as_columns(obs: DataFrame, dataset: str | None = None) -> DataFrame:
    """One column per field name seen in the observations, absent fields null.

    The set of names is found by one distinct job over the map keys (a short
    list of names, not data); the spread itself is a projection. A field named
    ``url``, ``obs_index``, ``dataset`` or ``value`` becomes ``field_<name>``.
    Tables ignore the case of names, so of fields that differ only in case, all
    but the first in code-point order get a number: ``GEO``, ``Geo_2``.
    """
    if dataset is not None:
        obs = obs.where(F.col("dataset") == dataset)
    names = sorted(r[0] for r in obs.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect())
    # A field named like one of the fixed columns is prefixed rather than shadowing it.
    fixed = {"url", "obs_index", "dataset", "value"}
    taken, spread_cols = {*fixed, *(n.lower() for n in names)}, []
    first = {n.lower(): n for n in reversed(names)}
    for n in names:
        column = n
        if n.lower() in fixed or first[n.lower()] != n:
            stem, number = f"field_{n}" if n.lower() in fixed else n, 1 + (first[n.lower()] != n)
            column = stem if number == 1 else f"{stem}_{number}"
            while column.lower() in taken:
                number += 1
                column = f"{stem}_{number}"
            taken.add(column.lower())
        spread_cols.append(F.col("fields")[n].alias(column))
    return obs.select("url", "obs_index", "dataset", *spread_cols, "value")


# --- the same rules in SQL (DuckDB), for checking the jobs ---------------------------

# Valid fetches and the current page of each url.
CHECKED_FETCHES_SQL = """
checked AS (
  SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
                 WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
                 WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
                 WHEN json_type(body, '$.identifier') IS DISTINCT FROM 'VARCHAR'
                   OR json_type(body, '$.title.fr') IS DISTINCT FROM 'VARCHAR'
                   OR json_type(body, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'missing_field' END AS reason
  FROM api_pages)
"""

CURRENT_PAGES_SQL = CHECKED_FETCHES_SQL + """,
valid AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL),
current_pages AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
                 FROM valid) WHERE rn = 1)
"""

_VALUE = "'$.measures.OBS_VALUE_NIVEAU.value'"

# One row per observation of the current pages, with its raw JSON and numeric value.
OBSERVATIONS_SQL = CURRENT_PAGES_SQL + f""",
obs_raw AS (
  SELECT url, dataset, CAST(obs_index AS INTEGER) AS obs_index, o FROM (
    SELECT url, dataset, unnest(json_extract(body, '$.observations[*]')) AS o,
           unnest(range(CAST(json_array_length(body, '$.observations') AS BIGINT))) AS obs_index
    FROM current_pages)),
obs AS (
  SELECT *,
    CASE WHEN json_type(o, {_VALUE}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN CAST(json_extract(o, {_VALUE}) AS DOUBLE)
         WHEN json_type(o, {_VALUE}) = 'VARCHAR'
              AND regexp_full_match(json_extract_string(o, {_VALUE}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(json_extract_string(o, {_VALUE}) AS DOUBLE) END AS value
  FROM obs_raw)
"""


def field_sql(name: str) -> str:
    """SQL for an observation field: the attribute when present, else the dimension."""
    a, d = f"'$.attributes.{name}'", f"'$.dimensions.{name}'"
    return (f"(CASE WHEN json_type(o, '$.attributes') = 'OBJECT' AND json_exists(o, {a}) "
            f"THEN json_extract_string(o, {a}) WHEN json_type(o, '$.dimensions') = 'OBJECT' "
            f"THEN json_extract_string(o, {d}) END)")


LATEST_API_PAGES_SQL = f"""
WITH {CURRENT_PAGES_SQL}
SELECT url, dataset, page, timezone('UTC', fetched_at) AS fetched_at,
       CAST(json_array_length(body, '$.observations') AS INTEGER) AS n_observations
FROM current_pages
"""

QUARANTINE_API_PAGES_SQL = f"""
WITH {CHECKED_FETCHES_SQL}
SELECT url, timezone('UTC', fetched_at) AS fetched_at, http_status, reason FROM checked WHERE reason IS NOT NULL
"""
