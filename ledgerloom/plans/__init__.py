"""Jobs: read the tables under a source folder, run operators, write outputs.

Every job takes ``(spark, source)`` plus optional parameters and returns the
report or outcome DataFrame. Jobs that change data write a new version under
a fresh run folder and never overwrite what they read.
"""
