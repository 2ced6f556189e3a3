"""Property-tax roll analytics on Spark.

Reads yearly tax rolls, address lists and saved totals from delimited text
(or from landed line tables), totals tax per property (folio), joins totals
to addresses, and writes sorted reports, with the DataFrame API and Spark SQL
so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
