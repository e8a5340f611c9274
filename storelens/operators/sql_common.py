"""Shared DuckDB SQL fragments for the statements that state the operators' expected results.

Each operator module states its expected result as SQL over the raw tables
(registered as views under their names).  These common table expressions
restate the catalog rules of ``storelens.functions.rules`` in SQL.
"""

# Distinct-set equality with NULL treated as one more element, as Spark compares arrays.
def same_set_sql(a: str, b: str) -> str:
    return (f"(list_sort(list_distinct({a})) = list_sort(list_distinct({b})) AND "
            f"(len(list_filter({a}, lambda x: x IS NULL)) > 0) = (len(list_filter({b}, lambda x: x IS NULL)) > 0))")


def any_contains_sql(arr: str, needle: str) -> str:
    return f"coalesce(len(list_filter({arr}, lambda x: contains(x, '{needle}'))) > 0, false)"


def first_or_sql(arr: str, default: str) -> str:
    return f"(CASE WHEN len({arr}) > 0 THEN {arr}[1] ELSE '{default}' END)"


PLATFORM_COUNT_SQL = ("(coalesce(platforms_windows, false)::INT + coalesce(platforms_mac, false)::INT"
                      " + coalesce(platforms_linux, false)::INT)")

INDIE_ANALYZER_SQL = (
    f"(CASE WHEN genres IS NULL THEN false ELSE {any_contains_sql('genres', 'Indie')} OR "
    f"coalesce(developers IS NOT NULL AND publishers IS NOT NULL AND len(developers) <= 2 AND "
    f"{same_set_sql('developers', 'publishers')}, false) END)"
)

INDIE_MIGRATION_SQL = (
    "(coalesce(list_contains(genres, 'Indie'), false) OR "
    f"coalesce(len(developers) > 0 AND len(publishers) > 0 AND len(developers) <= 2 AND "
    f"{same_set_sql('developers', 'publishers')}, false))"
)

INDIE_SUBSTRING_SQL = any_contains_sql("genres", "Indie")
INDIE_EXACT_SQL = "coalesce(list_contains(genres, 'Indie'), false)"

TIER_ANALYST_SQL = """(CASE WHEN coalesce(is_free, false) OR price_final = 0 THEN 'Free'
  WHEN price_final < 500 THEN 'Budget ($0-5)' WHEN price_final < 1500 THEN 'Mid-range ($5-15)'
  WHEN price_final < 3000 THEN 'Premium ($15-30)' ELSE 'AAA ($30+)' END)"""

TIER_SIX_BAND_SQL = """(CASE WHEN price_final = 0 THEN 'Free' WHEN price_final <= 500 THEN '$0-$5'
  WHEN price_final <= 1000 THEN '$5-$10' WHEN price_final <= 2000 THEN '$10-$20'
  WHEN price_final <= 3000 THEN '$20-$30' ELSE '$30+' END)"""

SIX_BAND_ORDER_SQL = """(CASE {0} WHEN 'Free' THEN 0 WHEN '$0-$5' THEN 1 WHEN '$5-$10' THEN 2
  WHEN '$10-$20' THEN 3 WHEN '$20-$30' THEN 4 ELSE 5 END)"""

OF_SUM_SQL = ("coalesce(CASE WHEN positive_reviews + negative_reviews = 0 THEN NULL ELSE "
              "positive_reviews::DOUBLE / (positive_reviews + negative_reviews) END, 0.0)")

# G: the games of the catalog.
GAMES_CTE = "g AS (SELECT * FROM store_games WHERE type = 'game')"

# E: G with the enrichment columns (and the raw columns the analyses use).
ENRICHED_CTE = GAMES_CTE + f""",
e AS (SELECT g.*,
  CASE WHEN coalesce(is_free, false) THEN 0 ELSE price_final END AS price_cents,
  CASE WHEN coalesce(is_free, false) THEN 0.0 ELSE price_final::DOUBLE / 100 END AS price_usd,
  {INDIE_ANALYZER_SQL} AS is_indie,
  {first_or_sql('genres', 'Other')} AS primary_genre,
  {first_or_sql('developers', 'Unknown')} AS primary_developer,
  {PLATFORM_COUNT_SQL} AS platform_count,
  {TIER_ANALYST_SQL} AS price_category
FROM g)"""


def _lower_any(arr: str, words: list[str]) -> str:
    test = " OR ".join(f"contains(lower(x), '{w}')" for w in words)
    return f"coalesce(len(list_filter({arr}, lambda x: coalesce({test}, false))) > 0, false)"


def indie_collector_sql(majors: list[str], excluded: list[str]) -> str:
    """The ingest gate over a record with name, type, genres, categories, developers, publishers."""
    name_test = " OR ".join(f"contains(lower(name), '{w}')" for w in excluded)
    return f"""(CASE WHEN name IS NULL OR name = '' THEN false
  WHEN coalesce(len(genres), 0) = 0 THEN false
  WHEN coalesce(len(developers), 0) = 0 AND coalesce(len(genres), 0) < 3 THEN false
  WHEN {name_test} THEN false
  WHEN NOT coalesce(type = 'game', false) THEN false
  WHEN {_lower_any('publishers', majors)} THEN false
  WHEN {_lower_any('genres', ['indie', 'independent'])} OR {_lower_any('categories', ['indie'])} THEN true
  WHEN coalesce(len(developers), 0) > 0 AND coalesce({same_set_sql('developers', 'publishers')}, false) THEN true
  WHEN coalesce(len(developers), 0) <= 2 THEN true ELSE false END)"""


def indie_api_sql(genre_words: list[str], majors: list[str]) -> str:
    return f"""(CASE WHEN {_lower_any('genres', genre_words)} OR {_lower_any('categories', ['indie'])} THEN true
  WHEN {_lower_any('publishers', majors)} THEN false ELSE true END)"""
