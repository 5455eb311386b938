"""DataFrame-level operations: batching, delivery and the write paths built on them."""
