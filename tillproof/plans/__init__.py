"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory in the shared scratch
space.
"""
