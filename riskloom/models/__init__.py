"""Feature preparation, classifiers, cross-validation and tuning on ``pyspark.ml``."""
