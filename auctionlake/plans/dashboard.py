"""Dashboard jobs over the stored catalog and details tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators import search, stats
from auctionlake.sources.tables import read_table

DEFAULT_WORDS = ("tanah", "rumah", "ruko")
# Link base of the dashboard's pop-ups: the public auction portal's lot detail path.
DEFAULT_BASE_URL = ""


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_lots"), read_table(spark, data_dir, "lot_details")


def located_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows: every catalog-detail pair whose detail has both coordinates."""
    return search.located_lots(*_store(spark, data_dir))


def listing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display address of each catalog-detail pair."""
    return search.listing_address(*_store(spark, data_dir))


def search_lots(spark: SparkSession, data_dir: str, words: Sequence[str] | None = None,
                min_price: int | None = None, max_price: int | None = None,
                province: str | None = None, city: str | None = None) -> DataFrame:
    """Located lots filtered by title words, price range and seller province and city."""
    return search.search_lots(*_store(spark, data_dir), words=words, min_price=min_price,
                              max_price=max_price, province=province, city=city)


def keyword_filter(spark: SparkSession, data_dir: str,
                   words: Sequence[str] | None = None) -> DataFrame:
    catalog = read_table(spark, data_dir, "catalog_lots")
    return search.keyword_filter(catalog, words).select("id", "title")


def price_range_filter(spark: SparkSession, data_dir: str, min_price: int | None = None,
                       max_price: int | None = None) -> DataFrame:
    catalog = read_table(spark, data_dir, "catalog_lots")
    return search.price_range_filter(catalog, min_price, max_price).select("id", "price")


def seller_location_filter(spark: SparkSession, data_dir: str, province: str | None = None,
                           city: str | None = None) -> DataFrame:
    details = read_table(spark, data_dir, "lot_details")
    return search.seller_location_filter(details, province, city).select(
        "id", "lot_id", "seller_province", "seller_city")


def listing_cards(spark: SparkSession, data_dir: str,
                  base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return search.listing_cards(search.located_lots(*_store(spark, data_dir)), base_url)


def format_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.format_prices(read_table(spark, data_dir, "catalog_lots"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.status_breakdown(read_table(spark, data_dir, "catalog_lots"))


def location_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.location_facets(read_table(spark, data_dir, "lot_details"))


def map_clusters(spark: SparkSession, data_dir: str, zoom: int = 10,
                 cell_px: int = 64) -> DataFrame:
    return stats.map_clusters(search.located_lots(*_store(spark, data_dir)), zoom, cell_px)


def cluster_tiles(spark: SparkSession, data_dir: str, zooms: Iterable[int] = range(3, 16),
                  cell_px: int = 64) -> DataFrame:
    return stats.cluster_tiles(search.located_lots(*_store(spark, data_dir)), zooms, cell_px)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, details = _store(spark, data_dir)
    return stats.row_counts(catalog, details, search.located_lots(catalog, details))


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.store_stats(*_store(spark, data_dir))


def office_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.office_activity(*_store(spark, data_dir))


def price_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_quantiles_by_province(*_store(spark, data_dir))


def distinct_sellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_sellers_approx(read_table(spark, data_dir, "lot_details"))


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller organisation: details, lots, located details and total limit price."""
    return stats.seller_activity(*_store(spark, data_dir))


def geocode_coverage_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller province: details, located details and the located share."""
    return stats.geocode_coverage_by_province(read_table(spark, data_dir, "lot_details"))


def office_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions per office and start day, with the number of bid methods used."""
    return stats.office_schedule(read_table(spark, data_dir, "catalog_lots"))


def deadline_watch(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Lots whose deposit deadline falls within `days` days of as_of (default: the day of the
    catalog's latest load time, one scalar read from the table)."""
    catalog = read_table(spark, data_dir, "catalog_lots")
    if as_of is None:
        as_of = catalog.agg(F.max(F.to_date("scraped_at"))).first()[0]
    return stats.deadline_watch(catalog, as_of, days)


def deposit_ratio_check(spark: SparkSession, data_dir: str, low: float = 0.05,
                        high: float = 0.5) -> DataFrame:
    """Catalog lots whose deposit is not a plausible share of the limit price."""
    return stats.deposit_ratio_check(read_table(spark, data_dir, "catalog_lots"), low, high)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return with their default parameters.
_ADDRESS_SQL = ("CASE WHEN json_valid(d.items_json) AND json_type(d.items_json, '$[0].alamat') = 'VARCHAR' "
                "THEN json_extract_string(d.items_json, '$[0].alamat') ELSE c.location END")

LOCATED_LOTS_SQL = f"""
SELECT c.lot_id, c.title, c.price, c.status, {_ADDRESS_SQL} AS address,
       d.latitude AS lat, d.longitude AS lng
FROM catalog_lots c JOIN lot_details d ON c.lot_id = d.lot_id
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
"""

LISTING_ADDRESS_SQL = f"""
SELECT c.id, d.id AS detail_id, {_ADDRESS_SQL} AS address
FROM catalog_lots c JOIN lot_details d ON c.lot_id = d.lot_id
"""

KEYWORD_FILTER_SQL = "SELECT id, title FROM catalog_lots"
PRICE_RANGE_FILTER_SQL = "SELECT id, price FROM catalog_lots"
SELLER_LOCATION_FILTER_SQL = "SELECT id, lot_id, seller_province, seller_city FROM lot_details"

_PRICE_LABEL_SQL = "'Rp ' || replace(format('{:,}', price), ',', '.')"

FORMAT_PRICES_SQL = f"SELECT id, price, {_PRICE_LABEL_SQL} AS price_label FROM catalog_lots"

STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS lots,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank
FROM catalog_lots GROUP BY status
"""

LOCATION_FACETS_SQL = """
WITH v AS (
  SELECT DISTINCT 'province' AS facet, seller_province AS value FROM lot_details
  WHERE seller_province IS NOT NULL AND seller_province <> ''
  UNION ALL
  SELECT DISTINCT 'city', seller_city FROM lot_details WHERE seller_city IS NOT NULL AND seller_city <> '')
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS rank FROM v
"""

ROW_COUNTS_SQL = f"""
SELECT 'catalog' AS name, count(*) AS rows FROM catalog_lots
UNION ALL SELECT 'details', count(*) FROM lot_details
UNION ALL SELECT 'located', count(*) FROM ({LOCATED_LOTS_SQL})
"""

STORE_STATS_SQL = """
SELECT 'table' AS section, 'catalog' AS label, count(*) AS n, CAST(NULL AS INTEGER) AS rank FROM catalog_lots
UNION ALL SELECT 'table', 'details', count(*), NULL FROM lot_details
UNION ALL SELECT 'status', status, count(*),
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) FROM catalog_lots GROUP BY status
"""

OFFICE_ACTIVITY_SQL = """
WITH f AS (SELECT lot_id, max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS located
           FROM lot_details GROUP BY lot_id)
SELECT c.office_id, count(*) AS lots, count(*) FILTER (WHERE c.price > 0) AS priced_lots,
       coalesce(sum(c.price) FILTER (WHERE c.price > 0), 0) AS total_price, max(c.price) AS max_price,
       count(f.lot_id) AS detailed_lots, count(*) FILTER (WHERE f.located = 1) AS located_lots
FROM catalog_lots c LEFT JOIN f ON c.lot_id = f.lot_id GROUP BY c.office_id
"""

LISTING_CARDS_SQL = f"""
SELECT lot_id, title,
       CASE WHEN status IS NULL OR status = '' THEN 'UNKNOWN' ELSE status END AS status_label,
       CASE WHEN address IS NULL OR address = '' THEN 'No Address' ELSE address END AS address_label,
       'Rp ' || replace(format('{{:,}}', price), ',', '.') AS price_label,
       '{DEFAULT_BASE_URL}' || lot_id AS detail_url
FROM ({LOCATED_LOTS_SQL})
"""

SELLER_ACTIVITY_SQL = """
WITH d AS (SELECT * FROM lot_details WHERE seller_org <> ''),
p AS (SELECT l.seller_org, sum(c.price) AS total_price
      FROM (SELECT DISTINCT seller_org, lot_id FROM d) l JOIN catalog_lots c ON c.lot_id = l.lot_id
      GROUP BY l.seller_org)
SELECT d.seller_org, count(*) AS details, count(DISTINCT d.lot_id) AS lots,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_details,
       CAST(coalesce(max(p.total_price), 0) AS BIGINT) AS total_price
FROM d LEFT JOIN p ON d.seller_org = p.seller_org GROUP BY d.seller_org
"""

DEPOSIT_RATIO_CHECK_SQL = """
SELECT * FROM (
  SELECT id, lot_id, price, deposit, CASE WHEN price > 0 THEN deposit / price END AS ratio,
         CASE WHEN price <= 0 THEN 'no_price' WHEN deposit <= 0 THEN 'no_deposit'
              WHEN deposit / price < 0.05 THEN 'low' WHEN deposit / price > 0.5 THEN 'high' END AS issue
  FROM catalog_lots) WHERE issue IS NOT NULL
"""

GEOCODE_COVERAGE_BY_PROVINCE_SQL = """
SELECT seller_province AS province, count(*) AS details,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       round(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) / count(*), 6) AS share
FROM lot_details WHERE seller_province <> '' GROUP BY seller_province
"""

OFFICE_SCHEDULE_SQL = """
SELECT office_id, TRY_CAST(substr(starts_at, 1, 10) AS DATE) AS day, count(*) AS lots,
       count(DISTINCT bid_method) AS bid_methods
FROM catalog_lots GROUP BY 1, 2
"""

DEADLINE_WATCH_SQL = """
WITH a AS (SELECT max(CAST(scraped_at AS DATE)) AS as_of FROM catalog_lots),
d AS (SELECT id, lot_id, title, TRY_CAST(substr(deposit_deadline, 1, 10) AS DATE) AS deposit_deadline
      FROM catalog_lots)
SELECT d.id, d.lot_id, d.title, d.deposit_deadline,
       CAST(date_diff('day', a.as_of, d.deposit_deadline) AS INTEGER) AS days_left
FROM d, a WHERE date_diff('day', a.as_of, d.deposit_deadline) BETWEEN 0 AND 7
"""
