"""Named jobs: each reads a data folder and returns one result DataFrame.

Every function here takes ``(spark, folder)`` and composes operators from
``flowtier.operators``; none holds logic of its own beyond choosing inputs.
"""
