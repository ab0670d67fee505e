"""faultline: Spark jobs that turn coded incident records into evaluated text classifiers.

Subpackages:

- ``functions``: column expressions (missing tokens, blanks, numeric text, scores).
- ``sources``: table, CSV, split-folder, JSON and model reads and writes.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, profiling, splits, metrics,
  tokenization, training).
- ``plans``: end-to-end jobs that read a folder of tables and compose the operators.
- ``streaming``: the cleaning job as a Structured Streaming query.
"""

__version__ = "0.1.0"
