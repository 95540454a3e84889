"""genocall: re-calling SNP-array genotypes from low-input DNA on Spark.

The package cleans genotyping-array call exports, joins every low-input call
to the same person's high-input (50 ng) call, derives intensity and quality
features, trains classifiers with Spark ML and compares their calls with the
array software's own, returning every report as a DataFrame.

Layout:

* ``sources``   - reading and writing tables (call exports, probe manifest,
  feature store, prediction and report files).
* ``functions`` - column expressions (genotype codes, polar features, Phred
  scores, GC content).
* ``operators`` - DataFrame-to-DataFrame steps (truth join, features,
  metrics, ROC analysis, ranking, sampling, filters).
* ``models``    - estimators and scoring (logistic regression, boosted trees,
  a small neural network, Platt calibration, cross-validation and search).
* ``plans``     - whole jobs that take ``(spark, data_dir)`` and return a
  DataFrame, including the end-to-end experiments.
* ``streaming`` - Structured Streaming versions of ingestion and run QC.
"""

__version__ = "0.1.0"
