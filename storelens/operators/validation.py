"""Per-record validation: cleaning, findings by check family, and record scores.

Every check is a Column expression over one record, so a record's findings are
an array built in a single projection.  Each check family returns its array;
the per-family queries ``inline`` it, and the record score folds the combined
array with ``aggregate`` and ``filter``.  Nothing shuffles: validation cost is
one pass over the records, however they are partitioned.

A finding is (field_name, severity, rule, missing, original_value,
suggested_value); values are text, as in a finding report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.rules import API_MAJOR_PUBLISHERS
from storelens.functions.text import WHITESPACE_CLASS, array_any_contains, is_blank, strip
from storelens.operators.labels import STRIP_SQL

c = F.col

SEVERITY_WEIGHTS = {"INFO": 0.0, "WARNING": 0.2, "ERROR": 0.6, "CRITICAL": 1.0}

# Types a record may declare without a notice.
KNOWN_TYPES = ["game", "dlc", "demo", "advertising", "mod", "video", "software"]

# Starts of release-date text that count as a recognized format.
DATE_PREFIXES = [
    r"\p{Nd}{1,2} [\p{L}\p{N}_]{3}, \p{Nd}{4}",
    r"[\p{L}\p{N}_]{3} \p{Nd}{1,2}, \p{Nd}{4}",
    r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}",
    r"\p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{4}",
]

# Character limits of the record model.
NAME_LIMIT, SHORT_LIMIT, DETAILED_LIMIT = 500, 1000, 50000

def _finding(field: str | Column, severity: str, rule: str, original: Column | None = None,
             suggested: Column | None = None, missing: Column | None = None) -> Column:
    field_col = field if isinstance(field, Column) else F.lit(field)
    return F.struct(
        field_col.alias("field_name"), F.lit(severity).alias("severity"), F.lit(rule).alias("rule"),
        (missing if missing is not None else F.lit(None).cast("array<string>")).alias("missing"),
        (original.cast("string") if original is not None else F.lit(None).cast("string")).alias("original_value"),
        (suggested.cast("string") if suggested is not None else F.lit(None).cast("string")).alias("suggested_value"),
    )


def _when(cond: Column, finding: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), finding)


def _compact(*items: Column) -> Column:
    return F.filter(F.array(*items), lambda x: x.isNotNull())


# ------------------------------------------------------------------ clean list

def _clean_list(arr: Column) -> Column:
    kept = F.filter(F.transform(arr, strip), lambda x: x.isNotNull() & (F.length(x) > 0))
    return F.when(F.size(kept) > 0, kept)


def clean_records(records: DataFrame, key: str = "app_id") -> DataFrame:
    """Strip names and company names, lower-case types, drop blank company entries."""
    return records.select(
        key, strip(c("name")).alias("name"), F.lower(c("type")).alias("type"),
        _clean_list(c("developers")).alias("developers"),
        _clean_list(c("publishers")).alias("publishers"))


# ------------------------------------------------------------------ schema checks

def schema_checks(r=c) -> Column:
    """One 'overall' finding: ERROR if a model constraint fails, else INFO."""
    name = r("name")
    ok = (
        (r("app_id") > 0)
        & name.isNotNull() & (F.length(name) >= 1) & (F.length(name) <= NAME_LIMIT) & ~is_blank(name)
        & r("type").isNotNull()
        & F.coalesce(F.length(r("short_description")) <= SHORT_LIMIT, F.lit(True))
        & F.coalesce(F.length(r("detailed_description")) <= DETAILED_LIMIT, F.lit(True))
        & F.coalesce(r("positive_reviews") >= 0, F.lit(True))
        & F.coalesce(r("negative_reviews") >= 0, F.lit(True))
        & F.coalesce(r("total_reviews") >= 0, F.lit(True))
        & F.coalesce(r("recommendation_score").between(0, 100), F.lit(True))
    )
    return F.array(F.when(F.coalesce(ok, F.lit(False)), _finding("overall", "INFO", "schema"))
                   .otherwise(_finding("overall", "ERROR", "schema")))


def schema_notices(records: DataFrame, key: str = "app_id") -> DataFrame:
    """Unscored notices: symbol-heavy names, unknown types, blank companies, prices, dates, totals."""
    name = c("name")
    symbols = F.length(F.regexp_replace(name, rf"[\p{{L}}\p{{N}}]|{WHITESPACE_CLASS}", ""))
    blank_entry = F.coalesce(F.exists(c("developers"), lambda x: x.isNull() | is_blank(x)), F.lit(False)) | \
        F.coalesce(F.exists(c("publishers"), lambda x: x.isNull() | is_blank(x)), F.lit(False))
    text = c("release_date_text")
    date_ok = F.lit(False)
    for prefix in DATE_PREFIXES:
        date_ok = date_ok | text.rlike(f"^{prefix}")
    p0, n0 = F.coalesce(c("positive_reviews"), F.lit(0)), F.coalesce(c("negative_reviews"), F.lit(0))
    mismatch = (p0 + n0 > 0) & (F.abs(c("total_reviews") - (p0 + n0)) / (p0 + n0) > 0.05)
    notices = _compact(
        F.when(F.coalesce(symbols > F.length(name) / 2, F.lit(False)), F.lit("symbol_name")),
        F.when(F.coalesce(~F.lower(c("type")).isin(*KNOWN_TYPES), F.lit(False)), F.lit("unknown_type")),
        F.when(blank_entry, F.lit("blank_company")),
        F.when(F.coalesce((c("price_initial") < 0) | (c("price_final") < 0), F.lit(False)), F.lit("negative_price")),
        F.when(F.coalesce(c("price_final") > c("price_initial"), F.lit(False)), F.lit("final_above_initial")),
        F.when(F.coalesce((F.length(text) > 0) & ~date_ok, F.lit(False)), F.lit("date_format")),
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("total_mismatch")),
    )
    return records.select(key, F.explode(notices).alias("notice"))


# ------------------------------------------------------------------ completeness checks

def completeness_checks(r=c) -> Column:
    rule = "completeness_check"
    crit = [_when(r(f).isNull(), _finding(f, "CRITICAL", rule)) for f in ("app_id", "name", "type")]

    def empty(arr: Column) -> Column:
        return arr.isNull() | (F.size(arr) == 0)

    missing = _compact(
        F.when(empty(r("developers")), F.lit("developers")),
        F.when(empty(r("publishers")), F.lit("publishers")),
        F.when(empty(r("genres")), F.lit("genres")),
        F.when(r("release_date_text").isNull(), F.lit("release_date")),
    )
    meta = _when(F.size(missing) > 0, _finding("metadata", "WARNING", rule, missing=missing))
    short = [
        _when((F.length(r(f)) > 0) & (F.length(r(f)) < 10),
              _finding(f, "WARNING", rule, original=F.length(r(f))))
        for f in ("detailed_description", "short_description")
    ]
    return _compact(*crit, meta, *short)


# ------------------------------------------------------------------ consistency checks

def consistency_checks(r=c) -> Column:
    rule = "consistency_check"
    p0, n0 = F.coalesce(r("positive_reviews"), F.lit(0)), F.coalesce(r("negative_reviews"), F.lit(0))
    t0 = F.coalesce(r("total_reviews"), F.lit(0))
    lowered = [F.filter(F.transform(r(a), F.lower), lambda x: x.isNotNull()) for a in ("genres", "categories")]
    overlap = (F.size(r("genres")) > 0) & (F.size(r("categories")) > 0) & (
        F.size(F.array_intersect(*lowered)) > 0)
    return _compact(
        _when(r("is_free") & (r("price_final") > 0),
              _finding("pricing", "ERROR", rule, original=r("price_final"))),
        _when(((p0 > 0) | (n0 > 0)) & (t0 != p0 + n0),
              _finding("reviews", "WARNING", rule, original=t0, suggested=p0 + n0)),
        _when(overlap, _finding("classification", "INFO", rule)),
    )


# ------------------------------------------------------------------ year pattern

YEAR_PATTERN = r"(^|[^\p{L}\p{N}_])((19|20)[0-9]{2})([^\p{L}\p{N}_]|$)"


def business_checks(now: datetime, r=c) -> Column:
    rule = "business_rules"
    dollars = r("price_final") / F.lit(100.0)
    text = r("release_date_text")
    year_text = F.regexp_extract(text, YEAR_PATTERN, 2)
    year = F.when((F.length(text) > 0) & (year_text != ""), year_text.cast("int"))
    return _compact(
        _when(array_any_contains(r("publishers"), API_MAJOR_PUBLISHERS),
              _finding("classification", "INFO", rule)),
        _when((r("price_final") > 0) & (dollars > 200), _finding("pricing", "WARNING", rule, original=dollars)),
        _when((r("price_final") > 0) & (dollars <= 200) & (dollars < 0.5),
              _finding("pricing", "INFO", rule, original=dollars)),
        _when((year > now.year + 2) | (year < 1990),
              _finding("release_date", "WARNING", rule, original=year)),
    )


# ------------------------------------------------------------------ anomaly checks

def anomaly_checks(r=c) -> Column:
    rule = "anomaly_detection"
    score = r("recommendation_score")
    long_text = [
        _when(F.length(r(f)) > limit, _finding(f, "WARNING", rule, original=F.length(r(f))))
        for f, limit in (("name", NAME_LIMIT), ("short_description", SHORT_LIMIT),
                         ("detailed_description", DETAILED_LIMIT))
    ]
    return _compact(
        _when(r("total_reviews") > 1000000, _finding("reviews", "INFO", rule, original=r("total_reviews"))),
        _when((score < 0) | (score > 100),
              _finding("recommendation_score", "ERROR", rule, original=score,
                       suggested=F.least(F.lit(100.0), F.greatest(F.lit(0.0), score)))),
        *long_text,
    )


# ------------------------------------------------------------------ findings tables

FAMILIES = ("schema", "completeness", "consistency", "business", "anomaly")


def family_checks(family: str, now: datetime) -> Column:
    return {
        "schema": schema_checks,
        "completeness": completeness_checks,
        "consistency": consistency_checks,
        "business": lambda: business_checks(now),
        "anomaly": anomaly_checks,
    }[family]()


def findings(records: DataFrame, family: str, now: datetime, key: str = "app_id",
             columns: tuple[str, ...] = ("field_name", "severity", "rule", "original_value",
                                         "suggested_value")) -> DataFrame:
    """One row per finding of one check family."""
    exploded = records.select(key, F.inline(family_checks(family, now)))
    return exploded.select(key, *columns)


def all_findings(now: datetime) -> Column:
    """Every scored finding of a record: schema, completeness, consistency, business, anomaly."""
    return F.concat(*[family_checks(f, now) for f in FAMILIES])


def _score_columns(arr: Column) -> list[Column]:
    def n_sev(sev: str) -> Column:
        return F.size(F.filter(arr, lambda f: f["severity"] == sev)).cast("bigint")

    weight = F.aggregate(arr, F.lit(0.0), lambda acc, f: acc + F.coalesce(
        F.element_at(F.create_map(*[x for k, v in SEVERITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))]),
                     f["severity"]), F.lit(0.0)))
    count = F.size(arr).cast("bigint")
    return [
        count.alias("findings"), n_sev("INFO").alias("n_info"), n_sev("WARNING").alias("n_warning"),
        n_sev("ERROR").alias("n_error"), n_sev("CRITICAL").alias("n_critical"),
        F.when(count > 0, F.lit(1.0) - weight / count).alias("score"),
    ]


def _actions(arr: Column) -> Column:
    crit = F.transform(F.filter(arr, lambda f: f["severity"] == "CRITICAL"),
                       lambda f: F.concat(F.lit("fill required field "), f["field_name"]))
    err = F.transform(F.filter(arr, lambda f: f["severity"] == "ERROR"),
                      lambda f: F.concat(F.lit("correct "), f["field_name"], F.lit(" ("), f["rule"], F.lit(")")))
    fields = F.array_distinct(F.transform(arr, lambda f: f["field_name"]))
    busy = F.transform(
        F.filter(fields, lambda x: F.size(F.filter(arr, lambda f: f["field_name"] == x)) >= 3),
        lambda x: F.concat(F.lit("review field "), x, F.lit(" (3 or more findings)")))
    return F.concat(crit, err, busy)


def record_quality(records: DataFrame, now: datetime, key: str = "app_id") -> DataFrame:
    """Per-record score from all scored findings, severity counts, critical fields and actions."""
    arr = records.select(key, all_findings(now).alias("f"))
    critical = F.array_sort(F.transform(F.filter(c("f"), lambda f: f["severity"] == "CRITICAL"),
                                        lambda f: f["field_name"]))
    return arr.select(key, *_score_columns(c("f")), critical.alias("critical_fields"),
                      _actions(c("f")).alias("actions"))


def record_scores_and_findings(records: DataFrame, now: datetime, key: str) -> tuple[DataFrame, DataFrame]:
    """Scores per record and the long findings table, from one projection of the records."""
    arr = records.select(key, "app_id", all_findings(now).alias("f")) if key != "app_id" else \
        records.select(key, all_findings(now).alias("f"))
    scores = arr.select(*([key, "app_id"] if key != "app_id" else [key]), *_score_columns(c("f")))
    long = arr.select(key, F.inline("f")).select(
        key, "field_name", "severity", "rule", "original_value", "suggested_value")
    return scores, long


# ------------------------------------------------------------------ expected results in DuckDB SQL

def _strip_sql(col: str) -> str:
    return STRIP_SQL.format(col)


_MAJORS_SQL = " OR ".join(f"contains(lower(x), '{m}')" for m in API_MAJOR_PUBLISHERS)
_WS_SQL = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"
_YEAR_SQL = r"(^|[^\pL\pN_])((19|20)[0-9]{2})([^\pL\pN_]|$)"


def findings_cte(now: datetime) -> str:
    """All scored findings as (app_id, ord, field_name, severity, rule, missing, original, suggested, family)."""
    cols = "NULL::VARCHAR[] AS missing, NULL::VARCHAR AS original_value, NULL::VARCHAR AS suggested_value"
    p0 = "coalesce(positive_reviews, 0)"
    n0 = "coalesce(negative_reviews, 0)"
    t0 = "coalesce(total_reviews, 0)"
    return f"""findings AS (
SELECT app_id, 0 AS ord, 'overall' AS field_name, CASE WHEN coalesce(app_id > 0 AND name IS NOT NULL
  AND length(name) BETWEEN 1 AND {NAME_LIMIT} AND {_strip_sql('name')} <> '' AND type IS NOT NULL
  AND coalesce(length(short_description) <= {SHORT_LIMIT}, true)
  AND coalesce(length(detailed_description) <= {DETAILED_LIMIT}, true)
  AND coalesce(positive_reviews >= 0, true) AND coalesce(negative_reviews >= 0, true)
  AND coalesce(total_reviews >= 0, true) AND coalesce(recommendation_score BETWEEN 0 AND 100, true), false)
  THEN 'INFO' ELSE 'ERROR' END AS severity, 'schema' AS rule, {cols}, 'schema' AS family FROM src
UNION ALL SELECT app_id, 1, 'app_id', 'CRITICAL', 'completeness_check', {cols}, 'completeness' FROM src WHERE app_id IS NULL
UNION ALL SELECT app_id, 2, 'name', 'CRITICAL', 'completeness_check', {cols}, 'completeness' FROM src WHERE name IS NULL
UNION ALL SELECT app_id, 3, 'type', 'CRITICAL', 'completeness_check', {cols}, 'completeness' FROM src WHERE type IS NULL
UNION ALL SELECT app_id, 4, 'metadata', 'WARNING', 'completeness_check', m, NULL, NULL, 'completeness' FROM (
  SELECT app_id, list_filter([CASE WHEN developers IS NULL OR len(developers) = 0 THEN 'developers' END,
    CASE WHEN publishers IS NULL OR len(publishers) = 0 THEN 'publishers' END,
    CASE WHEN genres IS NULL OR len(genres) = 0 THEN 'genres' END,
    CASE WHEN release_date_text IS NULL THEN 'release_date' END], lambda x: x IS NOT NULL) AS m FROM src) WHERE len(m) > 0
UNION ALL SELECT app_id, 5, 'detailed_description', 'WARNING', 'completeness_check', NULL, length(detailed_description)::VARCHAR, NULL,
  'completeness' FROM src WHERE length(detailed_description) > 0 AND length(detailed_description) < 10
UNION ALL SELECT app_id, 6, 'short_description', 'WARNING', 'completeness_check', NULL, length(short_description)::VARCHAR, NULL,
  'completeness' FROM src WHERE length(short_description) > 0 AND length(short_description) < 10
UNION ALL SELECT app_id, 7, 'pricing', 'ERROR', 'consistency_check', NULL, price_final::VARCHAR, NULL, 'consistency'
  FROM src WHERE is_free AND price_final > 0
UNION ALL SELECT app_id, 8, 'reviews', 'WARNING', 'consistency_check', NULL, {t0}::VARCHAR, ({p0} + {n0})::VARCHAR,
  'consistency' FROM src WHERE ({p0} > 0 OR {n0} > 0) AND {t0} <> {p0} + {n0}
UNION ALL SELECT app_id, 9, 'classification', 'INFO', 'consistency_check', {cols}, 'consistency' FROM src
  WHERE len(genres) > 0 AND len(categories) > 0 AND len(list_intersect(
    list_filter(list_transform(genres, lambda x: lower(x)), lambda x: x IS NOT NULL),
    list_filter(list_transform(categories, lambda x: lower(x)), lambda x: x IS NOT NULL))) > 0
UNION ALL SELECT app_id, 10, 'classification', 'INFO', 'business_rules', {cols}, 'business' FROM src
  WHERE coalesce(len(list_filter(publishers, lambda x: coalesce({_MAJORS_SQL}, false))) > 0, false)
UNION ALL SELECT app_id, 11, 'pricing', 'WARNING', 'business_rules', NULL, (price_final / 100.0)::DOUBLE::VARCHAR, NULL,
  'business' FROM src WHERE price_final > 0 AND price_final / 100.0 > 200
UNION ALL SELECT app_id, 12, 'pricing', 'INFO', 'business_rules', NULL, (price_final / 100.0)::DOUBLE::VARCHAR, NULL,
  'business' FROM src WHERE price_final > 0 AND price_final / 100.0 <= 200 AND price_final / 100.0 < 0.5
UNION ALL SELECT app_id, 13, 'release_date', 'WARNING', 'business_rules', NULL, y::VARCHAR, NULL, 'business' FROM (
  SELECT app_id, CASE WHEN length(release_date_text) > 0
    THEN nullif(regexp_extract(release_date_text, '{_YEAR_SQL}', 2), '')::INT END AS y FROM src)
  WHERE y > {now.year + 2} OR y < 1990
UNION ALL SELECT app_id, 14, 'reviews', 'INFO', 'anomaly_detection', NULL, total_reviews::VARCHAR, NULL, 'anomaly'
  FROM src WHERE total_reviews > 1000000
UNION ALL SELECT app_id, 15, 'recommendation_score', 'ERROR', 'anomaly_detection', NULL, recommendation_score::VARCHAR,
  least(100.0, greatest(0.0, recommendation_score))::DOUBLE::VARCHAR, 'anomaly' FROM src
  WHERE recommendation_score < 0 OR recommendation_score > 100
UNION ALL SELECT app_id, 16, 'name', 'WARNING', 'anomaly_detection', NULL, length(name)::VARCHAR, NULL, 'anomaly'
  FROM src WHERE length(name) > {NAME_LIMIT}
UNION ALL SELECT app_id, 17, 'short_description', 'WARNING', 'anomaly_detection', NULL, length(short_description)::VARCHAR,
  NULL, 'anomaly' FROM src WHERE length(short_description) > {SHORT_LIMIT}
UNION ALL SELECT app_id, 18, 'detailed_description', 'WARNING', 'anomaly_detection', NULL,
  length(detailed_description)::VARCHAR, NULL, 'anomaly' FROM src WHERE length(detailed_description) > {DETAILED_LIMIT})"""


def family_sql(family: str, now: datetime) -> str:
    extra = {"completeness": "missing, original_value", "business": "original_value"}.get(
        family, "original_value, suggested_value")
    if family == "schema":
        return (f"WITH src AS (SELECT * FROM store_games), {findings_cte(now)}\n"
                "SELECT app_id, field_name, rule, severity FROM findings WHERE family = 'schema'")
    return (f"WITH src AS (SELECT * FROM store_games), {findings_cte(now)}\n"
            f"SELECT app_id, field_name, severity, rule, {extra} FROM findings WHERE family = '{family}'")


def record_quality_sql(now: datetime) -> str:
    return f"""WITH src AS (SELECT * FROM store_games), {findings_cte(now)},
w AS (SELECT *, CASE severity WHEN 'WARNING' THEN 0.2 WHEN 'ERROR' THEN 0.6 WHEN 'CRITICAL' THEN 1.0 ELSE 0.0 END AS wt
  FROM findings),
busy AS (SELECT app_id, list('review field ' || field_name || ' (3 or more findings)' ORDER BY first_ord) AS b
  FROM (SELECT app_id, field_name, min(ord) AS first_ord, count(*) AS k FROM w GROUP BY app_id, field_name)
  WHERE k >= 3 GROUP BY app_id),
s AS (SELECT app_id, count(*)::BIGINT AS findings,
  count(*) FILTER (WHERE severity = 'INFO')::BIGINT AS n_info,
  count(*) FILTER (WHERE severity = 'WARNING')::BIGINT AS n_warning,
  count(*) FILTER (WHERE severity = 'ERROR')::BIGINT AS n_error,
  count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS n_critical,
  (1.0 - sum(wt) / count(*))::DOUBLE AS score,
  coalesce(list_sort(list(field_name) FILTER (WHERE severity = 'CRITICAL')), []::VARCHAR[]) AS critical_fields,
  coalesce(list('fill required field ' || field_name ORDER BY ord) FILTER (WHERE severity = 'CRITICAL'), []::VARCHAR[]) AS a1,
  coalesce(list('correct ' || field_name || ' (' || rule || ')' ORDER BY ord) FILTER (WHERE severity = 'ERROR'), []::VARCHAR[]) AS a2
  FROM w GROUP BY app_id)
SELECT s.app_id, findings, n_info, n_warning, n_error, n_critical, score, critical_fields,
  list_concat(list_concat(a1, a2), coalesce(b, []::VARCHAR[])) AS actions
FROM s LEFT JOIN busy USING (app_id)"""


CLEAN_RECORDS_SQL = f"""SELECT app_id, {_strip_sql('name')} AS name, lower(type) AS type,
  CASE WHEN len(list_filter(list_transform(developers, lambda x: {_strip_sql('x')}), lambda x: x IS NOT NULL AND length(x) > 0)) > 0
    THEN list_filter(list_transform(developers, lambda x: {_strip_sql('x')}), lambda x: x IS NOT NULL AND length(x) > 0) END AS developers,
  CASE WHEN len(list_filter(list_transform(publishers, lambda x: {_strip_sql('x')}), lambda x: x IS NOT NULL AND length(x) > 0)) > 0
    THEN list_filter(list_transform(publishers, lambda x: {_strip_sql('x')}), lambda x: x IS NOT NULL AND length(x) > 0) END AS publishers
FROM store_games"""

_DATE_PREFIXES_SQL = [
    r"^[0-9]{1,2} [\pL\pN_]{3}, [0-9]{4}", r"^[\pL\pN_]{3} [0-9]{1,2}, [0-9]{4}",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
]
_DATE_OK_SQL = " OR ".join(f"regexp_matches(release_date_text, '{p}')" for p in _DATE_PREFIXES_SQL)
_P0, _N0 = "coalesce(positive_reviews, 0)", "coalesce(negative_reviews, 0)"

SCHEMA_NOTICES_SQL = f"""SELECT app_id, 'symbol_name' AS notice FROM store_games
  WHERE length(regexp_replace(name, '[\\pL\\pN]|{_WS_SQL}', '', 'g')) > length(name) / 2
UNION ALL SELECT app_id, 'unknown_type' FROM store_games
  WHERE lower(type) NOT IN ('game', 'dlc', 'demo', 'advertising', 'mod', 'video', 'software')
UNION ALL SELECT app_id, 'blank_company' FROM store_games
  WHERE coalesce(len(list_filter(developers, lambda x: x IS NULL OR {_strip_sql('x')} = '')) > 0, false)
     OR coalesce(len(list_filter(publishers, lambda x: x IS NULL OR {_strip_sql('x')} = '')) > 0, false)
UNION ALL SELECT app_id, 'negative_price' FROM store_games WHERE price_initial < 0 OR price_final < 0
UNION ALL SELECT app_id, 'final_above_initial' FROM store_games WHERE price_final > price_initial
UNION ALL SELECT app_id, 'date_format' FROM store_games WHERE length(release_date_text) > 0 AND NOT ({_DATE_OK_SQL})
UNION ALL SELECT app_id, 'total_mismatch' FROM store_games
  WHERE {_P0} + {_N0} > 0 AND abs(total_reviews - ({_P0} + {_N0})) / ({_P0} + {_N0}) > 0.05"""
