"""Named jobs: each binds operators to a folder of catalog tables.

A job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs with side
effects (writes, streams) put their output below the session's checkpoint
folder and return what they wrote, read back.
"""
