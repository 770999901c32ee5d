"""provflow: record-level provenance capture and reduction on Spark.

Counting jobs report which records each step used and generated; graph
reduction turns those edges into direct links from every result to the input
records behind it; statistics report graph size and throughput.  Every job is
a DataFrame-in, DataFrame-out Spark job over tables or streams.
"""
