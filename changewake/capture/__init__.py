"""Change data capture from source databases to topics: envelopes, snapshots and messages."""
