"""Streaming jobs that incrementally update a stored result as input files arrive.

Rows reach the tariff database a year or more late, and none may be dropped, so no watermark could
ever expire state. The jobs therefore keep their state in the stored tables instead of on the
executors, and write only each micro-batch's changes. This also gives them the partial aggregation
and skew handling of batch queries, which stateful streaming joins lack.

Every job takes the same options. `target` holds the result and the stream's checkpoint; rerunning
with the same target resumes the stream. `files_per_batch` limits the micro-batch size. By default
a job processes all available data and returns the stored result. Given a trigger `interval` such as
"1 minute", it keeps polling until its query is stopped.
"""
