"""Structured Streaming ingestion and continuously maintained aggregates.

Every stream reads new files from a landing folder with a declared schema and
a durable checkpoint (offsets and commits), so a stopped job resumes where it
left off.  Output is written per micro-batch with ``foreachBatch`` into
folders keyed by the batch id and replaced on rewrite: if a batch is replayed
after a failure it overwrites exactly its own output, which makes the
at-least-once batch delivery exactly-once in the tables.

Aggregates are kept as per-batch partial aggregates (mergeable: counts, sums,
maxima, and the distinct (day, user) pairs that exact visitor counts need).
The current result is the merge of all partials.  Nothing is dropped for
arriving late: a row hours or days behind its event time updates its own day.
"""
