"""lattica: image, matrix, vector-ordering and classifier jobs as Spark DataFrame plans.

Every operator is a function from DataFrames to DataFrames. The ``plans`` package holds the
end-to-end jobs, each a function of ``(spark, table_dir)`` that reads the raw tables of a
folder and returns its result as a DataFrame.
"""

__version__ = "0.1.0"
