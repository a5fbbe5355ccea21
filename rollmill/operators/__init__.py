"""Generic DataFrame operators used by the mill's jobs."""
