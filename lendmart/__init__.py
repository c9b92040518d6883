"""A data mart for lending libraries, built on PySpark.

Each domain package contains DataFrame transformations and a ``jobs`` module that connects them to
storage. A job takes ``(spark, source)``, where ``source`` is the location of the input tables. Jobs
that write output also take a ``target`` directory, which defaults to a scratch directory.
"""

__version__ = "0.1.0"
