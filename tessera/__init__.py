"""tessera: search, recommendation and clinical-event analytics as Spark jobs.

The package is a set of ``DataFrame -> DataFrame`` operators (``tessera.operators``),
column expressions (``tessera.functions``), readers and writers (``tessera.sources``),
streaming jobs (``tessera.streaming``) and ready-made jobs over a folder of tables
(``tessera.plans``).  Everything is planned by Catalyst; Python runs only inside the
neural regressor, in Arrow batches.
"""

__version__ = "0.1.0"
