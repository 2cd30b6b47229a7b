"""Film-catalog and user-rating analytics on Spark.

The package turns landed JSON-lines files of film records and user ratings into
count and mean-popularity reports, rating rankings, load audits and quarantine
tables, and publishes reports to destination tables.  Every operator is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so Catalyst
plans the whole job and the work runs distributed.
"""

__all__ = ["schema"]
