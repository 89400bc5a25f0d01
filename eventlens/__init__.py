"""eventlens: e-commerce event-log analytics on Apache Spark.

Each job is a plain function from DataFrames to DataFrames, built from the
DataFrame API so Catalyst can prune columns, push filters into the Parquet
scan and plan partial aggregation.  Path-level wrappers in ``eventlens.plans``
read the standard tables from a folder and run one job each.
"""

from eventlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
