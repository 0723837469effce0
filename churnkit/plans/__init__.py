"""Named jobs over the project's tables.

Each job takes a SparkSession and the folder holding the tables (and optional
parameters) and returns a DataFrame; jobs with side outputs write them when
given an output folder.
"""
