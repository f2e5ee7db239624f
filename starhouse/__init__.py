"""starhouse: build and audit star-schema warehouses with Spark DataFrames.

Tables are declared as data (:mod:`starhouse.spec`), read by format
(:mod:`starhouse.sources`), shaped by plain ``DataFrame -> DataFrame`` steps
(:mod:`starhouse.operators`, :mod:`starhouse.functions`) and published as
Parquet. :mod:`starhouse.plans` holds the worked arrivals warehouse, its
audits and its reporting marts; :mod:`starhouse.streaming` holds the
continuous loads.
"""

__version__ = "0.1.0"
