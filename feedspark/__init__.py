"""feedspark: mainframe feed ingestion and payables analytics on Spark.

Fixed-length EBCDIC records described by a COBOL-style record layout are
decoded with native Spark column expressions, reshaped with declarative
column rules, written to hourly-partitioned ORC tables with per-partition
save modes, and tracked through an audit work log.

Sub-packages:

* ``functions`` - ``Column -> Column`` decoders and path/time helpers.
* ``sources``   - record scans over byte slices or raw files, file listings.
* ``operators`` - column rules, checked joins, connected components.
* ``sinks``     - partitioned writes with per-partition save modes.
* ``plans``     - end-to-end jobs and reports over the feed tables.
* ``streaming`` - Structured Streaming versions of the feed aggregations.
"""

from feedspark.layout import Layout, load_layout, parse_picture
from feedspark.sources.records import scan_records

__all__ = ["Layout", "load_layout", "parse_picture", "scan_records"]
