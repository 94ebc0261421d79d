"""traitlens: personality-impression modelling from vlog transcripts on Apache Spark.

The package turns raw transcript lines and per-vlog side tables into word-usage
and lexicon-based sentiment features, selects features by correlation, fits one
least-squares model per personality trait and writes predictions in long form.
Every step is a DataFrame job, so the same code runs on a laptop and on a
cluster.

Layout:

- ``sources``   declared schemas, table readers, transcript ingestion, lexicons
- ``functions`` column expressions (tokeniser pattern, path parsing, safe ratios)
  and small numeric helpers used on feature-sized results
- ``operators`` the DataFrame transformations: tokens, word usage, sentiment,
  feature table, correlations, regression, quality reports
- ``plans``     jobs that read a folder of tables, run a chain of operators and
  write the tables a data team keeps
- ``streaming`` Structured Streaming versions of the ingestion and word-usage jobs
"""

from traitlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
