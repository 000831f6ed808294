"""Benchmark untuned and tuned workloads to measure each optimization and verify that results are unchanged."""
