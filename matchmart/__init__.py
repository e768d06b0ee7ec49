"""matchmart: a Spark-native warehouse for competition data.

Landed API pages are flattened into append-only raw tables; staging keeps the
latest row per key; dimensions, facts and reporting marts are derived from
staging and checked by a suite of data tests.  Every step is a DataFrame
function so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
