"""Column expressions that use only built-in Spark functions, so that no Python runs on executors."""
