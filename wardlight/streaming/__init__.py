"""Structured Streaming jobs over the encounter feed and the facility landing folder.

All jobs accept these options:

* ``schema`` holds the job's tables and checkpoint. Rerunning with the same schema resumes the job.
* ``landing`` is the folder in which files arrive. If omitted, the matching table of ``source`` is replayed,
  and later runs process any rows added to it since.
* ``every`` is a trigger interval, such as ``"5 minutes"``, that keeps the job running. By default the job
  processes the available data and returns.

Late rows must never be dropped, so no watermark can be used to bound Spark's state store. Jobs instead persist
their state in tables that apply each batch exactly once.
"""
