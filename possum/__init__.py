"""possum: point-of-sale summaries on Spark.

Reports on convenience-store receipt lines (when segments such as sweets and
new goods are bought, spend per receipt and category, daily revenue, average
payment by buyer group, drinks bought with sweets), plus loading of raw export
files, data-quality checks, streaming variants and a few models. Every
operator is a DataFrame function built from Spark built-ins.
"""

__version__ = "0.1.0"
