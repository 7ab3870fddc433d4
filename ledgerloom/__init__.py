"""ledgerloom: batch and streaming analytics over messy text records, built on Spark SQL.

The package turns raw exports (delimited, quoted and fixed-width lines, catalogue
and rating feeds, change logs) into typed tables and reports.  Everything is a
lazy DataFrame transformation; Catalyst plans the joins and aggregations and the
work runs distributed on the executors.

Layout:

* ``functions``  - column expressions: strict number, date and text parsing.
* ``sources``    - readers for line files and tables, writers for text folders
                   and catalog tables.
* ``operators``  - reusable table operators: filters, bands, joins, grouped
                   statistics, per-group winners, sketches, cell merging.
* ``plans``      - the jobs: each binds operators to one domain's input tables
                   and is called as ``job(spark, input_dir)``.
* ``streaming``  - Structured Streaming and incremental jobs with restartable
                   progress.

``python -m ledgerloom JOB INPUT_DIR`` runs one job from the command line.
"""

__version__ = "0.1.0"
