"""tabreg: regression on wide categorical/continuous claim tables, built on Spark.

The package is organised by layer:

* ``tabreg.sources``    reading and writing tables: delivery text lines, snapshots,
                        prediction files, the trial ledger and raw trial logs.
* ``tabreg.functions``  column expressions: seeded hashing, subset/mask arrays.
* ``tabreg.operators``  DataFrame operators: profiling, vocabularies and encoders,
                        feature vectors, sampling, surrogate models over the ledger.
* ``tabreg.plans``      end-to-end jobs: model fitting, cross-validation, feature-subset
                        search, scoring and the data-parallel neural regressor.
* ``tabreg.streaming``  Structured Streaming versions of ingest, ledger upkeep and scoring.
"""

from tabreg.spec import CLAIMS, TableSpec

__all__ = ["CLAIMS", "TableSpec"]
