"""End-to-end jobs.  Each takes a SparkSession and the folder holding the corpus tables,
writes its reports under the shared work folder and returns its result DataFrame."""
