"""Relations of the property-tax domain.

A *folio* is a property's account number.  It looks numeric but is text
everywhere: leading zeros, spaces and case are part of the key, and keys are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional fields of a tax-roll line, in file order.
TAX_FIELDS = [
    ("pid", T.StringType()),
    ("legal_type", T.StringType()),
    ("folio", T.StringType()),
    ("land_coordinate", T.StringType()),
    ("zone_name", T.StringType()),
    ("zone_category", T.StringType()),
    ("plan", T.StringType()),
    ("current_land_value", T.DoubleType()),
    ("tax_assessment_year", T.IntegerType()),
    ("tax_paid", T.DoubleType()),
]
TAX_COLUMNS = [name for name, _ in TAX_FIELDS]
TAX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TAX_FIELDS])

# The typed roll table adds where each row came from.
ROLL_COLUMNS = TAX_COLUMNS + ["source_file", "received_at"]

# The three positional fields of an address line.
ADDRESS_COLUMNS = ["folio", "street_name", "postal_code"]
ADDRESS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ADDRESS_COLUMNS])

# Raw lines of delivered files, as a collector lands them.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
