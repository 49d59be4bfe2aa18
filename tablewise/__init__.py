"""tablewise: filter, aggregate, rate and top-k queries, cleaning, profiling and
model training over tables and streams, written on Spark's DataFrame, SQL,
Structured Streaming and MLlib APIs.

The same transform serves a batch table and a stream; only the source and the
runner differ. See README.md for the list of jobs.
"""

from tablewise.session import build_session, shared_dir, new_run_dir

__all__ = ["build_session", "shared_dir", "new_run_dir"]
