"""Column-level building blocks: geometry, time buckets, feed value coercion, labels."""
