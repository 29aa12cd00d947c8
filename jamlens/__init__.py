"""jamlens: PySpark analytics over the raw dumps of a music-sharing site.

Users post songs ("jams"), like jams and follow each other. The raw data
arrives as tab-separated text files; jamlens ingests them as line tables
``(file, line_no, value)`` and builds every report as a lazy Spark
DataFrame plan: parsing and cleaning, rankings, pair similarity, follow
graph analytics, approximate sketches, models and streaming ingestion.

Layout:

* ``jamlens.sources``   - readers for line tables and raw text files, report sinks
* ``jamlens.functions`` - column expressions (case folding, field splitting, keys)
* ``jamlens.operators`` - DataFrame -> DataFrame building blocks
* ``jamlens.plans``     - end-to-end jobs taking ``(spark, base_dir)``
* ``jamlens.streaming`` - incremental and streaming jobs
"""

__version__ = "0.1.0"
