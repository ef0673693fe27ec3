"""shelfline: a Spark engine that turns captured supplier pages and API responses into one catalog.

The input is what a crawl already stored: fetch attempts with their HTML or JSON bodies
(``captures``), the raw item records extracted from them (``raw_items``), the links found on
pages (``links``) and browser-paged listings (``listing_pages``), plus two small lookup tables
(``sources``, ``category_mapping``).  Every job here is a DataFrame plan over those tables:
extraction, link graphs, deduplication, validation into one eleven-field record, rejects,
reports, CSV / JSON Lines exports and Structured Streaming ingestion.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
