"""tablelab: table wrangling, text features, scaling, PCA, resampling and
Bayesian group-effect models as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   - CSV and Parquet readers, a named-table catalog.
* ``functions`` - ``Column -> Column`` helpers (text cleaning, dates, hashed
  random numbers, normal distribution functions).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (global row
  numbering, dictionary codes, scaling, PCA, SMOTE, bootstrap, densities,
  grid posteriors, draw diagnostics).
* ``plans``     - end-to-end jobs over the field-survey, childcare/election,
  storm, squirrel, hot-sauce and sampler-draw tables.
* ``streaming`` - Structured Streaming versions of the counting jobs and
  batch merges (upsert, record history).
"""

__version__ = "0.1.0"
