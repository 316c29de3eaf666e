"""Predefined Spark jobs.

Each job takes a session and the folder containing the input tables, and returns a DataFrame. Jobs that
write tables also accept an `output_folder`, which defaults to a new folder under
`spark.checkpoint.dir`. Jobs that depend on the cutoff, the reward amounts or the price floor accept
`terms`. The `sql` folder contains plain SQL reference implementations of the same results.
"""
