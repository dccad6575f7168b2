"""Jobs: each public function of the form ``job(spark, data_dir)`` reads the input
tables under ``data_dir`` and returns its result as a DataFrame.
"""
