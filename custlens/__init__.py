"""custlens: customer analytics for marketplace extracts on Spark.

Raw order, customer, item, payment and review extracts are cleaned into
key-unique silver tables, checked with reusable data-quality rules, and
turned into a one-row-per-customer feature table (recency, frequency and
monetary scores, review behaviour, basket size and payment mix) plus
summary reports.  Every step is a DataFrame transformation; nothing is
pulled through the driver except counts and check results.
"""

__version__ = "0.1.0"
