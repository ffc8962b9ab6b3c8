"""Named queries and jobs over a folder of store and feed tables.

Every function here takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a lazy DataFrame (or, for jobs, writes tables and returns
their audit rows).
"""
