"""``pyspark.ml`` stages that support ``Pipeline``, copy, save and load like the built-in ones."""
