"""Structured Streaming versions of the loading and report jobs.

Raw rows arrive as files in landing folders. Each micro-batch is merged into a
table kept by employee number (``keyed``), typed with the same expressions as
the batch jobs, so a later version that sends an employee to the quarantine, or
a later assignment that changes the kept department, corrects the table. Reports
and scores then read those tables. Progress lives in checkpoints under the
cluster's ``spark.checkpoint.dir``; a restart resumes from them.
"""
