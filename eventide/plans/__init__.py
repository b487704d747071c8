"""Ready-made jobs over the event logs, each callable as ``job(spark, base)``."""
