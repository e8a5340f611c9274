"""Catalog rules as Column expressions.

The catalog has several competing definitions of the same idea (indie, price
tier, rating, success).  Each definition is a named builder here, so an
analysis states which one it uses.  All builders treat a NULL test as false
where the definition says "false otherwise".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.functions.text import array_any_contains, contains_any

# Publisher substrings that make the ingest gate reject a title (lower case).
COLLECTOR_MAJOR_PUBLISHERS = [
    "valve", "electronic arts", "ea", "activision", "ubisoft", "bethesda", "square enix",
    "capcom", "bandai namco", "sega", "take-two", "nintendo", "sony", "microsoft", "rockstar",
]
# Name substrings that mark a non-game product at the ingest gate (lower case).
COLLECTOR_EXCLUDED_NAME_WORDS = ["demo", "dlc", "soundtrack", "trailer"]

# Genre substrings the permissive client-side rule accepts (lower case).
API_INDIE_GENRE_WORDS = ["indie", "independent", "casual", "adventure"]
# Publisher substrings the permissive client-side rule rejects (lower case).
API_MAJOR_PUBLISHERS = [
    "valve", "activision", "electronic arts", "ubisoft", "bethesda", "square enix",
    "capcom", "bandai namco", "sega", "take-two",
]

# Exact developer names that are not indie in the star schema.
NON_INDIE_DEVELOPERS = [
    "Electronic Arts", "Activision", "Ubisoft", "Sony", "Microsoft", "Nintendo",
    "Take-Two Interactive", "Square Enix", "Capcom", "Konami", "Sega", "Bandai Namco", "Warner Bros",
]
# Exact publisher names flagged as major in the star schema.
MAJOR_PUBLISHER_NAMES = [
    "Electronic Arts", "Activision Blizzard", "Ubisoft", "Sony Interactive Entertainment",
    "Microsoft Studios", "Nintendo", "Take-Two Interactive", "Square Enix", "Capcom", "Konami",
    "Sega", "Bandai Namco Entertainment", "Warner Bros. Games", "Bethesda Softworks",
    "Epic Games", "Valve Corporation",
]

INDIE = "Indie"


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def same_set(a: Column, b: Column) -> Column:
    """Equality of the distinct element sets of two arrays."""
    return F.array_sort(F.array_distinct(a)) == F.array_sort(F.array_distinct(b))


def has_element(arr: Column, value: str) -> Column:
    """True if value is an element of arr; NULL array or no match gives false."""
    return _false_if_null(F.array_contains(arr, value))


def has_substring_element(arr: Column, needle: str) -> Column:
    """True if an element of arr contains needle (case-sensitive)."""
    return array_any_contains(arr, [needle], lower=False)


# ---------------------------------------------------------------- indie rules

def indie_analyzer(genres: Column, developers: Column, publishers: Column) -> Column:
    """Analysis rule: an element contains 'Indie', or a small self-published team."""
    small_team = (
        developers.isNotNull() & publishers.isNotNull()
        & (F.size(developers) <= 2) & same_set(developers, publishers)
    )
    return (
        F.when(genres.isNull(), F.lit(False))
        .otherwise(has_substring_element(genres, INDIE) | _false_if_null(small_team))
    )


def indie_migration(genres: Column, developers: Column, publishers: Column) -> Column:
    """Star-schema rule: 'Indie' is an element, or a small self-published team."""
    small_team = (
        (F.size(developers) > 0) & (F.size(publishers) > 0)
        & (F.size(developers) <= 2) & same_set(developers, publishers)
    )
    return has_element(genres, INDIE) | _false_if_null(small_team)


def indie_substring(genres: Column) -> Column:
    """SQL rule: an element of genres contains 'Indie'."""
    return has_substring_element(genres, INDIE)


def indie_exact(genres: Column) -> Column:
    """Dashboard rule: 'Indie' is an element of genres."""
    return has_element(genres, INDIE)


def indie_collector(name: Column, type_: Column, genres: Column, categories: Column,
                    developers: Column, publishers: Column,
                    majors: list[str] = COLLECTOR_MAJOR_PUBLISHERS,
                    excluded_words: list[str] = COLLECTOR_EXCLUDED_NAME_WORDS) -> Column:
    """The ingest gate: ordered rejections, then acceptance tests.

    Matching is by lower-cased substring, so 'ea' inside any publisher word
    rejects, as the gate has always done.
    """
    n_genres = F.when(genres.isNull(), F.lit(0)).otherwise(F.size(genres))
    n_devs = F.when(developers.isNull(), F.lit(0)).otherwise(F.size(developers))
    lname = F.lower(name)
    major = F.coalesce(
        F.exists(publishers, lambda p: F.coalesce(contains_any(F.lower(p), majors), F.lit(False))),
        F.lit(False))
    indie_tagged = (array_any_contains(genres, ["indie", "independent"])
                    | array_any_contains(categories, ["indie"]))
    self_published = (n_devs > 0) & _false_if_null(same_set(developers, publishers))
    return (
        F.when(name.isNull() | (name == ""), F.lit(False))
        .when(n_genres == 0, F.lit(False))
        .when((n_devs == 0) & (n_genres < 3), F.lit(False))
        .when(contains_any(lname, excluded_words), F.lit(False))
        .when(~_false_if_null(type_ == "game"), F.lit(False))
        .when(major, F.lit(False))
        .when(indie_tagged, F.lit(True))
        .when(self_published, F.lit(True))
        .when(n_devs <= 2, F.lit(True))
        .otherwise(F.lit(False))
    )


def indie_api(genres: Column, categories: Column, publishers: Column,
              genre_words: list[str] = API_INDIE_GENRE_WORDS,
              majors: list[str] = API_MAJOR_PUBLISHERS) -> Column:
    """The permissive client-side rule: genre words accept, major publishers reject."""
    accepted = array_any_contains(genres, genre_words) | array_any_contains(categories, ["indie"])
    rejected = array_any_contains(publishers, majors)
    return F.when(accepted, F.lit(True)).when(rejected, F.lit(False)).otherwise(F.lit(True))


# ---------------------------------------------------------------- price tiers

ANALYST_TIERS = ["Free", "Budget ($0-5)", "Mid-range ($5-15)", "Premium ($15-30)", "AAA ($30+)"]
SIX_BAND_TIERS = ["Free", "$0-$5", "$5-$10", "$10-$20", "$20-$30", "$30+"]
VIEW_TIERS = ["free", "low", "mid", "high", "premium"]
CUT_TIERS = ["$0-5", "$5-10", "$10-20", "$20-50", "$50+"]


def tier_analyst(cents: Column, is_free: Column) -> Column:
    """Free (is_free or zero), then upper edges $5, $15, $30 exclusive."""
    return (
        F.when(_false_if_null(is_free) | (cents == 0), F.lit(ANALYST_TIERS[0]))
        .when(cents < 500, F.lit(ANALYST_TIERS[1]))
        .when(cents < 1500, F.lit(ANALYST_TIERS[2]))
        .when(cents < 3000, F.lit(ANALYST_TIERS[3]))
        .otherwise(F.lit(ANALYST_TIERS[4]))
    )


def tier_six_band(cents: Column) -> Column:
    """Free at zero, then inclusive upper edges $5, $10, $20, $30; is_free ignored."""
    return (
        F.when(cents == 0, F.lit(SIX_BAND_TIERS[0]))
        .when(cents <= 500, F.lit(SIX_BAND_TIERS[1]))
        .when(cents <= 1000, F.lit(SIX_BAND_TIERS[2]))
        .when(cents <= 2000, F.lit(SIX_BAND_TIERS[3]))
        .when(cents <= 3000, F.lit(SIX_BAND_TIERS[4]))
        .otherwise(F.lit(SIX_BAND_TIERS[5]))
    )


def six_band_order(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in SIX_BAND_TIERS]), label).cast("int") - 1


def analyst_order(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in ANALYST_TIERS]), label).cast("int") - 1


def view_order(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in VIEW_TIERS]), label).cast("int") - 1


def _five_tier(free: Column, cents: Column, inclusive: bool) -> Column:
    lo, mid, hi = (cents <= 500, cents <= 1500, cents <= 3000) if inclusive else \
        (cents < 500, cents < 1500, cents < 3000)
    return (
        F.when(_false_if_null(free), F.lit("free"))
        .when(lo, F.lit("low")).when(mid, F.lit("mid")).when(hi, F.lit("high"))
        .otherwise(F.lit("premium"))
    )


def tier_view(cents: Column, is_free: Column) -> Column:
    """Star-schema view tiers: free by is_free, exclusive edges."""
    return _five_tier(is_free, cents, inclusive=False)


def tier_dashboard_sql(cents: Column, is_free: Column) -> Column:
    """Dashboard SQL tiers: free by is_free, inclusive edges."""
    return _five_tier(is_free, cents, inclusive=True)


def tier_dashboard(cents: Column) -> Column:
    """Dashboard tiers: free at price zero, inclusive edges."""
    return _five_tier(cents == 0, cents, inclusive=True)


def tier_cut(cents: Column) -> Column:
    """Paid prices only, inclusive edges up to $100; others NULL."""
    return (
        F.when(~(cents > 0) | cents.isNull(), F.lit(None).cast("string"))
        .when(cents <= 500, F.lit(CUT_TIERS[0]))
        .when(cents <= 1000, F.lit(CUT_TIERS[1]))
        .when(cents <= 2000, F.lit(CUT_TIERS[2]))
        .when(cents <= 5000, F.lit(CUT_TIERS[3]))
        .when(cents <= 10000, F.lit(CUT_TIERS[4]))
    )


# ---------------------------------------------------------------- ratings

def rating_of_total(p: Column, t: Column) -> Column:
    return F.coalesce(ratio(F.coalesce(p, F.lit(0)), F.coalesce(t, F.lit(0))), F.lit(0.0))


def rating_of_sum(p: Column, n: Column) -> Column:
    return F.coalesce(ratio(p, p + n), F.lit(0.0))


def rating_view(p: Column, t: Column) -> Column:
    return ratio(p, t)


def rating_percent_75(p: Column, n: Column) -> Column:
    p0, n0 = F.coalesce(p, F.lit(0)), F.coalesce(n, F.lit(0))
    return F.when(p0 + n0 == 0, F.lit(75.0)).otherwise(F.try_divide(p0 * F.lit(100.0), p0 + n0))


def rating_smoothed(p: Column, n: Column) -> Column:
    return F.try_divide(p * F.lit(100.0), p + n + F.lit(1))


def rating_percent(p: Column, n: Column) -> Column:
    p0, n0 = F.coalesce(p, F.lit(0)), F.coalesce(n, F.lit(0))
    return F.coalesce(F.bround(F.try_divide(p0 * F.lit(100.0), p0 + n0), 1), F.lit(0.0))


# ---------------------------------------------------------------- success

SUCCESS_TIERS = ["Highly Successful", "Successful", "Moderately Successful", "Below Average"]


def success_tier(p: Column, n: Column) -> Column:
    """Tier among games with at least 10 reviews; NULL otherwise."""
    r = rating_of_sum(p, n)
    return (
        F.when(~_false_if_null(p + n >= 10), F.lit(None).cast("string"))
        .when((r >= 0.9) & (p >= 100), F.lit(SUCCESS_TIERS[0]))
        .when((r >= 0.8) & (p >= 50), F.lit(SUCCESS_TIERS[1]))
        .when((r >= 0.7) & (p >= 20), F.lit(SUCCESS_TIERS[2]))
        .otherwise(F.lit(SUCCESS_TIERS[3]))
    )


def success_tier_order(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in SUCCESS_TIERS]), label).cast("int") - 1


def success_flag(p: Column, n: Column) -> Column:
    """Successful (p >= 50 and of_sum >= 0.8) among games with >= 10 reviews."""
    return F.when(_false_if_null(p + n >= 10), (p >= 50) & (rating_of_sum(p, n) >= 0.8))


def success_hit(p: Column, n: Column) -> Column:
    """A hit: smoothed rating of at least 85 with at least 100 reviews."""
    return _false_if_null((rating_smoothed(p, n) >= 85) & (p + n >= 100))


# ---------------------------------------------------------------- platforms

def platform_count(win: Column, mac: Column, linux: Column) -> Column:
    """Number of true platform flags; NULL counts as false."""
    return (_false_if_null(win).cast("int") + _false_if_null(mac).cast("int")
            + _false_if_null(linux).cast("int"))


def platform_strategy(win: Column, mac: Column, linux: Column) -> Column:
    w, m, lx = _false_if_null(win), _false_if_null(mac), _false_if_null(linux)
    return (
        F.when(w & ~m & ~lx, F.lit("Windows Only"))
        .when(w & m & ~lx, F.lit("Windows + Mac"))
        .when(platform_count(win, mac, linux) >= 2, F.lit("Multi-Platform"))
        .otherwise(F.lit("Other"))
    )


# ---------------------------------------------------------------- companies

def developer_is_indie(name: Column) -> Column:
    return ~name.isin(*NON_INDIE_DEVELOPERS)


def publisher_is_major(name: Column) -> Column:
    return name.isin(*MAJOR_PUBLISHER_NAMES)
