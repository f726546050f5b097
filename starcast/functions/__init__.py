"""Column expressions and a few numeric routines that run on executors."""
