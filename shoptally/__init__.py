"""Order and payment analytics on Spark: event archive, mergeable per-minute metrics and reports."""
