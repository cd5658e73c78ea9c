"""Join and ordering strategies that keep partitions balanced under key skew."""
