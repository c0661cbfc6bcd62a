"""tessera: Spark jobs for ingesting, cleaning and summarising Q&A posts, user records and job runs.

Every operator is a plain function over Spark DataFrames, so Catalyst plans the
whole job: filters and projections reach the Parquet scans, aggregations run
partially before each shuffle, and joins are chosen at run time by adaptive
execution from measured sizes.

Subpackages:

* ``functions``  column expressions: cleaning, dates, JSON payloads.
* ``operators``  DataFrame-to-DataFrame steps: counting, joins, checks, routing.
* ``sources``    readers: CSV dialects, document collections, HTTP, files, archives.
* ``sinks``      writers: CSV exports, validated table appends.
* ``streaming``  incremental jobs with checkpoints.
* ``plans``      whole jobs over a folder of tables, one function per job.

``python -m tessera <job> <folder>`` runs one job from the command line
(see ``tessera.jobs``).
"""

__version__ = "0.1.0"
