"""Ready jobs taking ``(spark, tables_dir)``, with reference SQL beside those whose result SQL can state.

``market``, ``calendar``, ``messages`` and ``feed_quality`` hold batch jobs; ``streams`` replays tables as
streams and returns the results it maintained.  ``python -m tidemark.run --list`` lists them all.
"""
