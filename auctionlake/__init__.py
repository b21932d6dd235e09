"""Spark-native processing of property-auction listings.

From landed catalog and detail API responses, geocoder answers and fetched
website pages, the package decodes and cleans listings, merges them into keyed
Parquet tables, charges geocoding to a monthly quota, and answers the
dashboard's search, facet, statistics and map-cluster queries. Every operator
is a function of DataFrames that returns a DataFrame.
"""

__version__ = "0.1.0"
