"""Star schema: dimensions with stable dense ids, bridges, the fact table and its views.

Dimension ids are dense per dimension in code-point order of the new names,
after the largest id of the earlier run.  A global ``row_number`` would sort
all names in one task, so ids are assigned in two levels: names are
range-partitioned and sorted, the result is checkpointed (so every later read
sees the same partitions), each partition is counted, offsets are prefix sums
over the small per-partition table, and a name's id is offset + its position
in its partition.

Bridges deduplicate names inside each array (``array_distinct`` keeps first
occurrences in order), so no shuffle is needed to find a name's first
position.  Joins to dimensions are left to AQE, which broadcasts a small
dimension after measuring it and splits skewed join partitions.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.dates import parse_release_date
from storelens.operators.labels import RELEASE_DATE_SQL_EXPR, STRIP_SQL
from storelens.operators.sql_common import INDIE_EXACT_SQL, INDIE_MIGRATION_SQL
from storelens.session import checkpoint_dir

c = F.col

# Array column of the catalog -> (dimension, bridge, id column of the bridge).
DIMENSIONS = {
    "genres": ("genres", "game_genres"),
    "categories": ("categories", "game_categories"),
    "developers": ("developers", "game_developers"),
    "publishers": ("publishers", "game_publishers"),
}

FACT_DROPPED = ["developers", "publishers", "genres", "categories", "recommendation_score"]


def dimension_names(catalog: DataFrame) -> DataFrame:
    """Distinct (dimension, name) over the four arrays; NULL and '' names are skipped."""
    entries = [F.transform(F.coalesce(c(col), F.array().cast("array<string>")), partial(_entry, dim)) for col, (dim, _) in DIMENSIONS.items()]
    return catalog.select(F.inline(F.concat(*entries))).where(c("name").isNotNull() & (c("name") != "")).distinct()


def _entry(dimension: str, name: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), name.alias("name"))


def _flag(dimension: Column, name: Column) -> Column:
    return (F.when(dimension == "developers", R.developer_is_indie(name))
            .when(dimension == "publishers", R.publisher_is_major(name)))


def dense_ranks(names: DataFrame, group: str, order: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the 1-based position of ``order`` within ``group``, dense and exact.

    Two-level ranking that never sorts a whole group in one task: range
    partitions are sorted and checkpointed, counted, and offset by prefix sums.
    """
    spark = names.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (names.repartitionByRange(n, group, order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = placed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_pid", group).orderBy(order)))
    sizes = placed.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    return (local.join(offsets.select(group, "_pid", "_off"), [group, "_pid"])
            .withColumn("rank", (c("_off") + c("_pos")).cast("bigint"))
            .drop("_pid", "_pos", "_off"))


def new_dimension_rows(names: DataFrame, prior: DataFrame) -> DataFrame:
    """The names (distinct ``dimension``, ``name``) that ``prior`` lacks, with ids after its largest."""
    new = names.join(prior.select("dimension", "name"), ["dimension", "name"], "left_anti")
    ranked = dense_ranks(new, "dimension", "name")
    base = prior.groupBy("dimension").agg(F.max("id").alias("_base"))
    return (ranked.join(base, "dimension", "left")
            .select("dimension", (F.coalesce(c("_base"), F.lit(0)) + c("rank")).alias("id"), "name",
                    _flag(c("dimension"), c("name")).alias("flag")))


def build_dimension(catalog: DataFrame, prior: DataFrame | None = None, more_names: DataFrame | None = None) -> DataFrame:
    """Prior dimension rows unchanged, plus new names of the catalog (and ``more_names``) with ids after the prior maximum."""
    names = dimension_names(catalog)
    if more_names is not None:
        names = names.unionByName(more_names.select("dimension", "name")).distinct()
    if prior is None:
        prior = names.sparkSession.createDataFrame([], "dimension string, id bigint, name string, flag boolean")
    prior = prior.select("dimension", c("id").cast("bigint").alias("id"), "name", "flag")
    fresh = new_dimension_rows(names, prior)
    # The dimensions feed every bridge and view; materialize them once.
    return prior.unionByName(fresh).checkpoint(eager=True)


def build_bridge(catalog: DataFrame, dims: DataFrame) -> DataFrame:
    """(bridge, game_id, dim_id, is_primary) per game and distinct non-blank name.

    Each array meets its own dimension, so the links of a very common genre aren't shuffled
    only because there are many developers.
    """
    parts = []
    for col, (dim, bridge) in DIMENSIONS.items():
        links = catalog.select(c("app_id").alias("game_id"), F.posexplode(F.array_distinct(col)).alias("_pos", "name")).where(
            c("name").isNotNull() & (c("name") != ""))
        primary = c("_pos") == 0 if bridge != "game_categories" else F.lit(None).cast("boolean")
        parts.append(links.join(dims.where(c("dimension") == dim).select("name", c("id").alias("dim_id")), "name").select(
            F.lit(bridge).alias("bridge"), "game_id", "dim_id", primary.alias("is_primary")))
    return reduce(DataFrame.unionByName, parts)


def normalize_facts(catalog: DataFrame) -> DataFrame:
    """Catalog rows without arrays, with a parsed release date and the migration indie flag."""
    keep = [x for x in catalog.columns if x not in FACT_DROPPED]
    return catalog.select(
        *keep,
        parse_release_date(c("release_date_text")).alias("release_date"),
        R.indie_migration(c("genres"), c("developers"), c("publishers")).alias("is_indie"),
    )


def game_measures(facts: DataFrame) -> DataFrame:
    """Price, rating and platforms of every game: what the analysis view takes from the facts alone."""
    flags = [c("platforms_windows"), c("platforms_mac"), c("platforms_linux")]
    platform_count = F.when(flags[0].isNull() | flags[1].isNull() | flags[2].isNull(), F.lit(None)) \
        .otherwise(sum((f.cast("int") for f in flags[1:]), flags[0].cast("int")))
    cents = c("price_final")
    return facts.where(c("type") == "game").select(
        "app_id", "name", "is_free", (cents / F.lit(100.0)).alias("price_usd"),
        platform_count.cast("int").alias("platform_count"), "total_reviews",
        F.when(c("total_reviews") > 0, c("positive_reviews") / c("total_reviews")).alias("rating"),
        "is_indie", R.tier_view(cents, c("is_free")).alias("price_category"),
    )


def game_analysis(facts: DataFrame, bridges: DataFrame, dims: DataFrame) -> DataFrame:
    """The analysis view: games with primary genre, developer and publisher names.

    Primary links of the three dimensions are pivoted into one row per game
    with one aggregate, so the facts join a single table on app_id.
    """
    primary = (bridges.where(c("is_primary") == F.lit(True))
               .join(dims.select(
                   F.when(c("dimension") == "genres", "game_genres")
                   .when(c("dimension") == "developers", "game_developers")
                   .when(c("dimension") == "publishers", "game_publishers").alias("bridge"),
                   c("id").alias("dim_id"), "name", "flag"), ["bridge", "dim_id"]))
    per_game = primary.groupBy("game_id").agg(
        F.first(F.when(c("bridge") == "game_genres", c("name")), ignorenulls=True).alias("primary_genre"),
        F.first(F.when(c("bridge") == "game_developers", c("name")), ignorenulls=True).alias("primary_developer"),
        F.first(F.when(c("bridge") == "game_developers", c("flag")), ignorenulls=True).alias("developer_is_indie"),
        F.first(F.when(c("bridge") == "game_publishers", c("name")), ignorenulls=True).alias("primary_publisher"),
    )
    return game_measures(facts).join(per_game, c("app_id") == c("game_id"), "left").select(
        "app_id", "name", "is_free", "price_usd", "platform_count", "total_reviews", "rating", "is_indie",
        "primary_genre", "primary_developer", "developer_is_indie", "primary_publisher", "price_category")


def genre_stats(dims: DataFrame, bridges: DataFrame, analysis: DataFrame) -> DataFrame:
    genres = dims.where(c("dimension") == "genres").select(c("id").alias("dim_id"), c("name").alias("genre_name"))
    links = bridges.where(c("bridge") == "game_genres").select("game_id", "dim_id")
    a = analysis.select(c("app_id").alias("game_id"), "is_indie", "is_free", "price_usd", "rating",
                        "total_reviews")
    joined = links.join(genres, "dim_id").join(a, "game_id", "left")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.count_if(F.coalesce(c("is_indie"), F.lit(False))).alias("indie_count"),
        F.avg(F.when(c("is_free") == F.lit(False), c("price_usd"))).alias("avg_price"),
        F.avg("rating").alias("avg_rating"),
        F.avg("total_reviews").alias("avg_reviews"),
    )


def market_stats(measures: DataFrame) -> DataFrame:
    """Totals and means over the rows of ``game_measures``."""
    return measures.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.coalesce(c("is_indie"), F.lit(False))).alias("indie_games"),
        F.count_if(F.coalesce(c("is_free"), F.lit(False))).alias("free_games"),
        F.avg(F.when(c("is_free") == F.lit(False), c("price_usd"))).alias("avg_price"),
        F.avg("total_reviews").alias("avg_reviews"),
        F.avg("rating").alias("avg_rating"),
    )


def orphans(bridges: DataFrame, facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Bridge rows whose game or dimension row is missing (what foreign keys would reject)."""
    bridge_dim = (F.when(c("bridge") == "game_genres", "genres").when(c("bridge") == "game_categories", "categories")
                  .when(c("bridge") == "game_developers", "developers").otherwise("publishers"))
    games = facts.select(c("app_id").alias("game_id")).distinct().withColumn("_g", F.lit(True))
    ids = dims.select("dimension", c("id").alias("dim_id")).distinct().withColumn("_d", F.lit(True))
    b = bridges.withColumn("dimension", bridge_dim)
    joined = b.join(games, "game_id", "left").join(ids, ["dimension", "dim_id"], "left")
    missing = (F.when(c("_g").isNull() & c("_d").isNull(), F.lit("both"))
               .when(c("_g").isNull(), F.lit("game")).when(c("_d").isNull(), F.lit("dimension")))
    return joined.select("bridge", "game_id", "dim_id", missing.alias("missing")).where(c("missing").isNotNull())


def table_counts(catalog: DataFrame | None, facts: DataFrame, dims: DataFrame, bridges: DataFrame) -> DataFrame:
    """Row counts of the star tables (and of the catalog when given), plus the indie count."""
    spark = facts.sparkSession
    dim_counts = dims.groupBy(c("dimension").alias("table_name")).agg(F.count(F.lit(1)).alias("row_count"))
    bridge_counts = bridges.groupBy(c("bridge").alias("table_name")).agg(F.count(F.lit(1)).alias("row_count"))
    fact_counts = facts.agg(F.count(F.lit(1)).alias("games_normalized"),
                            F.count_if(F.coalesce(c("is_indie"), F.lit(False))).alias("indie_games"))
    parts = [fact_counts.select(F.lit("games_normalized").alias("table_name"), c("games_normalized").alias("row_count")),
             fact_counts.select(F.lit("indie_games").alias("table_name"), c("indie_games").alias("row_count")),
             dim_counts, bridge_counts]
    if catalog is not None:
        parts.insert(0, catalog.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("games").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Dimensions and bridges with no rows still get a row with count 0.
    names = ["genres", "developers", "publishers", "categories", "game_genres", "game_developers",
             "game_publishers", "game_categories"]
    zeros = spark.createDataFrame([(n, 0) for n in names], "table_name string, row_count bigint")
    return out.unionByName(zeros).groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def reconcile(counts: DataFrame) -> DataFrame:
    """Counts with matches_source set for the fact table (equal to the catalog count).

    The count table has a dozen rows, so a window over all of it is cheap.
    """
    everything = Window.partitionBy()
    src = F.max(F.when(c("table_name") == "games", c("row_count"))).over(everything)
    return counts.select("table_name", "row_count",
                         F.when(c("table_name") == "games_normalized", c("row_count") == src)
                         .alias("matches_source"))


# ------------------------------------------------------------------ expected results in DuckDB SQL

def _names_sql(source: str) -> str:
    return " UNION ".join(
        f"SELECT DISTINCT '{dim}' AS dimension, unnest({col}) AS name FROM {source}"
        for col, (dim, _) in DIMENSIONS.items())


_DEV_LIST = ", ".join(f"'{x}'" for x in R.NON_INDIE_DEVELOPERS)
_PUB_LIST = ", ".join(f"'{x}'" for x in R.MAJOR_PUBLISHER_NAMES)
_FLAG_SQL = (f"CASE WHEN dimension = 'developers' THEN name NOT IN ({_DEV_LIST}) "
             f"WHEN dimension = 'publishers' THEN name IN ({_PUB_LIST}) END")


def dims_cte(source: str = "store_games", with_prior: bool = True) -> str:
    prior = "SELECT dimension, id, name, flag FROM prior_dimensions" if with_prior else \
        "SELECT NULL::VARCHAR AS dimension, NULL::BIGINT AS id, NULL::VARCHAR AS name, NULL::BOOLEAN AS flag WHERE false"
    return f"""pr AS ({prior}),
nm AS (SELECT * FROM ({_names_sql(source)}) WHERE name IS NOT NULL AND name <> ''),
nw AS (SELECT dimension, name FROM nm WHERE (dimension, name) NOT IN (SELECT (dimension, name) FROM pr)),
base AS (SELECT dimension, max(id) AS b FROM pr GROUP BY dimension),
dims AS (SELECT dimension, id::BIGINT AS id, name, flag FROM pr
  UNION ALL SELECT nw.dimension, (coalesce(b, 0) + row_number() OVER (PARTITION BY nw.dimension ORDER BY name))::BIGINT,
    name, {_FLAG_SQL} FROM nw LEFT JOIN base USING (dimension))"""


def bridges_cte(source: str = "store_games") -> str:
    parts = []
    for col, (dim, bridge) in DIMENSIONS.items():
        prim = "NULL::BOOLEAN" if bridge == "game_categories" else "f.pos = 1"
        parts.append(f"""SELECT '{bridge}' AS bridge, '{dim}' AS dimension, f.app_id AS game_id, d.id AS dim_id,
    {prim} AS is_primary
  FROM (SELECT app_id, name, min(pos) AS pos FROM (
      SELECT app_id, unnest({col}) AS name, unnest(range(1, len({col}) + 1)) AS pos FROM {source})
    WHERE name IS NOT NULL AND name <> '' GROUP BY app_id, name) f
  JOIN dims d ON d.dimension = '{dim}' AND d.name = f.name""")
    return "bridges AS (" + "\nUNION ALL ".join(parts) + ")"


def facts_cte(source: str = "store_games") -> str:
    return f"""fs AS (SELECT *, {STRIP_SQL.format('release_date_text')} AS t FROM {source}),
facts AS (SELECT app_id, name, type, is_free, detailed_description, short_description, price_currency,
  price_initial, price_final, price_discount_percent, release_date_text, release_date_coming_soon,
  platforms_windows, platforms_mac, platforms_linux, positive_reviews, negative_reviews, total_reviews,
  created_at, updated_at, {RELEASE_DATE_SQL_EXPR} AS release_date, {INDIE_MIGRATION_SQL} AS is_indie FROM fs)"""


def analysis_cte() -> str:
    return """pg AS (SELECT b.game_id,
    max(CASE WHEN b.bridge = 'game_genres' THEN d.name END) AS primary_genre,
    max(CASE WHEN b.bridge = 'game_developers' THEN d.name END) AS primary_developer,
    bool_or(CASE WHEN b.bridge = 'game_developers' THEN d.flag END) AS developer_is_indie,
    max(CASE WHEN b.bridge = 'game_publishers' THEN d.name END) AS primary_publisher
  FROM bridges b JOIN dims d ON d.dimension = b.dimension AND d.id = b.dim_id
  WHERE b.is_primary GROUP BY b.game_id),
analysis AS (SELECT app_id, name, is_free, price_final / 100.0 AS price_usd,
  CASE WHEN platforms_windows IS NULL OR platforms_mac IS NULL OR platforms_linux IS NULL THEN NULL
    ELSE platforms_windows::INT + platforms_mac::INT + platforms_linux::INT END::INT AS platform_count,
  total_reviews, CASE WHEN total_reviews > 0 THEN positive_reviews::DOUBLE / total_reviews END AS rating,
  is_indie, primary_genre, primary_developer, developer_is_indie, primary_publisher,
  CASE WHEN is_free THEN 'free' WHEN price_final < 500 THEN 'low' WHEN price_final < 1500 THEN 'mid'
    WHEN price_final < 3000 THEN 'high' ELSE 'premium' END AS price_category
  FROM facts LEFT JOIN pg ON pg.game_id = facts.app_id WHERE type = 'game')"""


def star_cte(source: str = "store_games", with_prior: bool = True) -> str:
    return ",\n".join([dims_cte(source, with_prior), bridges_cte(source), facts_cte(source), analysis_cte()])


NORMALIZE_FACTS_SQL = f"WITH {facts_cte()} SELECT * FROM facts"

BUILD_DIMENSION_SQL = f"WITH {dims_cte()} SELECT dimension, id, name, flag FROM dims"

BUILD_BRIDGE_SQL = f"WITH {dims_cte()}, {bridges_cte()} SELECT bridge, game_id, dim_id, is_primary FROM bridges"

GAME_ANALYSIS_SQL = f"""WITH {star_cte()}
SELECT app_id, name, is_free, price_usd::DOUBLE AS price_usd, platform_count, total_reviews, rating, is_indie,
  primary_genre, primary_developer, developer_is_indie, primary_publisher, price_category FROM analysis"""

GENRE_STATS_SQL = f"""WITH {star_cte()}
SELECT d.name AS genre_name, count(*)::BIGINT AS game_count,
  count(*) FILTER (WHERE a.is_indie)::BIGINT AS indie_count,
  avg(a.price_usd) FILTER (WHERE NOT a.is_free)::DOUBLE AS avg_price,
  avg(a.rating)::DOUBLE AS avg_rating, avg(a.total_reviews)::DOUBLE AS avg_reviews
FROM bridges b JOIN dims d ON d.dimension = 'genres' AND d.id = b.dim_id
LEFT JOIN analysis a ON a.app_id = b.game_id
WHERE b.bridge = 'game_genres' GROUP BY d.name"""

MARKET_STATS_SQL = f"""WITH {star_cte()}
SELECT count(*)::BIGINT AS total_games, count(*) FILTER (WHERE is_indie)::BIGINT AS indie_games,
  count(*) FILTER (WHERE is_free)::BIGINT AS free_games,
  avg(price_usd) FILTER (WHERE NOT is_free)::DOUBLE AS avg_price,
  avg(total_reviews)::DOUBLE AS avg_reviews, avg(rating)::DOUBLE AS avg_rating FROM analysis"""

ORPHANS_SQL = f"""WITH {star_cte()}
SELECT bridge, game_id, dim_id, CASE WHEN g IS NULL AND dd IS NULL THEN 'both' WHEN g IS NULL THEN 'game'
  ELSE 'dimension' END AS missing
FROM (SELECT b.*, (SELECT true FROM facts f WHERE f.app_id = b.game_id LIMIT 1) AS g,
  (SELECT true FROM dims d WHERE d.dimension = b.dimension AND d.id = b.dim_id LIMIT 1) AS dd FROM bridges b)
WHERE g IS NULL OR dd IS NULL"""


def counts_sql(source: str, with_prior: bool, include_games: bool) -> str:
    games = f"SELECT 'games' AS table_name, count(*)::BIGINT AS row_count FROM store_games UNION ALL " \
        if include_games else ""
    return f"""WITH {star_cte(source, with_prior)},
names AS (SELECT unnest(['genres', 'developers', 'publishers', 'categories']) AS table_name),
bnames AS (SELECT unnest(['game_genres', 'game_developers', 'game_publishers', 'game_categories']) AS table_name)
{games}SELECT 'games_normalized' AS table_name, count(*)::BIGINT AS row_count FROM facts
UNION ALL SELECT 'indie_games', count(*) FILTER (WHERE is_indie)::BIGINT FROM facts
UNION ALL SELECT n.table_name, count(d.id)::BIGINT FROM names n LEFT JOIN dims d ON d.dimension = n.table_name GROUP BY n.table_name
UNION ALL SELECT n.table_name, count(b.game_id)::BIGINT FROM bnames n LEFT JOIN bridges b ON b.bridge = n.table_name GROUP BY n.table_name"""


MIGRATE_STAR_SCHEMA_SQL = counts_sql("store_games", True, True)

RECONCILE_SQL = f"""WITH cnt AS ({MIGRATE_STAR_SCHEMA_SQL})
SELECT table_name, row_count, CASE WHEN table_name = 'games_normalized'
  THEN row_count = (SELECT row_count FROM cnt WHERE table_name = 'games') END AS matches_source FROM cnt"""

REBUILD_STAR_SCHEMA_SQL = (
    f"WITH src AS (SELECT * FROM store_games WHERE type = 'game' AND {INDIE_EXACT_SQL}), "
    + counts_sql("src", False, False)[len("WITH "):])
