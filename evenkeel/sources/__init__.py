"""Sources and sinks: input tables, synthetic data, shared storage and the no-op sink."""
