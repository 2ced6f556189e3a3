"""Writers of plain delimited text reports."""
