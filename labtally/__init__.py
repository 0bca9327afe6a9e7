"""labtally: monthly laboratory result counts on Spark.

Raw laboratory feeds are normalised and classified against reference
ranges, merged into one fact history, counted per month, test, practice
and result category, and published with small counts suppressed.
"""

__version__ = "0.1.0"
