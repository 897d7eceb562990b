"""panelfit: group-wise Bayesian analysis of retail sales panels on Spark.

The library turns a snowflake of sales observations, products and brands into
one model input per (category, brand), runs a user-supplied model over many
seeded chains in parallel, and reduces the draws to credible intervals per
brand and per product.  Every stage is a DataFrame-to-DataFrame function, so
stages chain with ``DataFrame.transform`` and run as ordinary Spark jobs.

Sub-packages:

* ``panelfit.sources``   readers and writers (tables, R-dump files, chain output, work lists)
* ``panelfit.functions`` Column-expression helpers (names, paths, durations, R-dump text)
* ``panelfit.operators`` the relational operators of the three stages
* ``panelfit.plans``     end-to-end jobs that read a folder of tables
* ``panelfit.streaming`` incremental versions of the run report, draw pooling and validation
"""

from panelfit.schemas import FIT, Rules

__all__ = ["FIT", "Rules"]
