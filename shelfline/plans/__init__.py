"""Runnable jobs: each reads its inputs, applies the operators and returns a DataFrame.

Every job takes ``(spark, source)``, where ``source`` is a directory of input tables or a loaded
warehouse. Jobs that persist output also take a ``warehouse``; without one they write to a new
scratch warehouse in the cluster's shared directory.
"""
