"""crashlens: road-crash analytics on Spark.

The library loads the crash tables (units, primary_person, charges, damages,
endorsements, restrictions) and answers questions about them as lazy
DataFrame plans: crash counts per gender, top alcohol-related zip codes,
makes charged with speeding, data-quality profiles, incremental merges and
streaming versions of the main answers.

Layout:

* ``sources``   - reading tables (parquet folders, CSV with a manifest).
* ``functions`` - column-level helpers (missing-value tokens, numeric codes,
  UTC day arithmetic).
* ``operators`` - reusable DataFrame operators (top-n, rank bands, latest
  version per key, whole-row duplicate counts).
* ``plans``     - the analyses, profiles, report and merge jobs.
* ``streaming`` - Structured Streaming versions of the analyses.
"""

__version__ = "0.1.0"
