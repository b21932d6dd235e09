"""Jobs: each reads the tables it needs from a data folder and returns its result.

Every job has the signature job(spark, data_dir, **parameters) -> DataFrame.
"""
