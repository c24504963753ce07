"""shopstar: a PySpark warehouse engine for raw online-shop exports.

It cleans catalogue, people and order exports with native Spark expressions,
deduplicates them deterministically, reports data-quality problems as tables and
builds product, campaign, merchant, staff, user, order and date dimensions around
a product-sale fact table.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
