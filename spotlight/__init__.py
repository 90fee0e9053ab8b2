"""spotlight: media and marketing data cleaning, matching and reporting on Spark.

Every public job is a function ``job(spark, base_dir, ...) -> DataFrame`` that reads the
input tables under ``base_dir`` and returns a lazy DataFrame; building blocks are
``DataFrame -> DataFrame`` functions and column expressions that compose with
``df.transform``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
