"""tessera: graph, sparse-matrix and point-clustering jobs on Spark DataFrames.

The library reads edge lists, adjacency lists, coordinate-list matrices and
2-D point sets, and computes degree statistics, multi-source BFS partitions,
connected components, sparse matrix products and Lloyd's k-means.  Every job
is a DataFrame plan: parsing, joins, aggregations and loops of small plans
all run on the executors; only loop-control scalars reach the driver.

Sub-packages
------------
sources    readers for text lines, edge and adjacency lists, matrices, points,
           catalog tables and the text/snapshot sinks
functions  Column expressions shared by the readers and operators
operators  DataFrame-in, DataFrame-out building blocks
plans      end-to-end jobs that take paths, plus runners over a table folder
streaming  Structured Streaming jobs over the edge log and point feeds
"""

__version__ = "0.1.0"
