"""Named jobs: each function takes ``(spark, root)``, reads its tables from ``root`` and
returns a DataFrame.  SQL constants beside them state the same result in plain SQL over
tables registered under their own names; the tests compare the two.
"""
